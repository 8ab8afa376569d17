"""Hiring funnel metrics: drop-off, stage backlog and time-to-signing survival curves."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, inline, product

from hireledger.domain import MILESTONES, STAGES
from hireledger.functions.arithmetic import percent
from hireledger.functions.times import period_literals, time_literal
from hireledger.operators.applications import with_candidate

# Application status after each of the first four milestones.
WAITING_STAGES = ("applied", "shortlisted", "interviewed", "offered")


def stage_dropoff(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count applications that entered and dropped off at each stage, per department."""

    def build_stage_counts_sql(index: int) -> str:
        stage = STAGES[index]
        later_milestones = ", ".join(MILESTONES[index + 1 :])
        return (
            f"named_struct('position', {index}, 'step', '{stage.name}',"
            f" 'entered', count({stage.start}),"
            f" 'lost', count_if({stage.start} IS NOT NULL AND coalesce({later_milestones}) IS NULL))"
        )

    dropoff_window = (
        "(PARTITION BY department ORDER BY lost_pct DESC NULLS LAST, position)"
    )
    return (
        with_candidate(events, candidates, "department")
        .groupBy("department")
        .agg(
            expr(
                f"array({', '.join(map(build_stage_counts_sql, range(len(STAGES))))}) AS steps"
            )
        )
        .select("department", inline("steps"))
        .withColumn("lost_pct", percent("lost", "entered"))
        .withColumn(
            "is_worst", expr(f"lost > 0 AND row_number() OVER {dropoff_window} = 1")
        )
        .drop("position")
    )


def daily_stage_backlog(
    events: DataFrame,
    candidates: DataFrame,
    start_date: date,
    end_date: date,
    stall_days: int = 30,
) -> DataFrame:
    """Count waiting and stalled applications per department, stage and day in a date range.

    Each stage interval is converted to a few +1/-1 deltas, and a running sum turns these into
    daily counts. This avoids exploding each application into one row per day.
    """
    start_sql, end_sql = period_literals(start_date, end_date)

    def build_interval_sql(index: int) -> str:
        later_dates = ", ".join(
            f"DATE({milestone})" for milestone in MILESTONES[index + 1 :]
        )
        return f"'{WAITING_STAGES[index]}', DATE({MILESTONES[index]}), least({later_dates}, {end_sql} + 1)"

    intervals = (
        with_candidate(events, candidates, "department")
        .selectExpr(
            "department",
            f"stack(4, {', '.join(map(build_interval_sql, range(4)))}) AS (stage, reached, moved_on)",
        )
        .filter(f"reached < moved_on AND {start_sql} < moved_on")
    )
    deltas = (
        intervals.selectExpr(
            "department",
            "stage",
            f"stack(3, greatest(reached, {start_sql}), 1, 0,"
            f" least(greatest(reached + {stall_days + 1}, {start_sql}), moved_on), 0, 1,"
            " moved_on, -1, -1) AS (day, waiting, stalled)",
        )
        .groupBy("department", "stage", "day")
        .agg(expr("sum(waiting) AS waiting"), expr("sum(stalled) AS stalled"))
    )
    day_window = "(PARTITION BY department, stage ORDER BY day)"
    return (
        deltas.selectExpr(
            "department",
            "stage",
            "day",
            f"lead(day) OVER {day_window} AS next_day",
            f"sum(waiting) OVER {day_window} AS waiting",
            f"sum(stalled) OVER {day_window} AS stalled",
        )
        .filter("waiting > 0")
        .selectExpr(
            "explode(sequence(day, next_day - 1)) AS backlog_date",
            "department",
            "stage",
            "waiting",
            "stalled",
        )
    )


def signing_survival(
    events: DataFrame, candidates: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier share of applications still unsigned, per department and day.

    Open applications are right-censored at `as_of` and count as at risk until then.
    """
    as_of_sql = time_literal(as_of)
    observed = events.filter(
        f"application_time <= {as_of_sql} AND nvl(offer_signed_time >= application_time, true)"
    ).selectExpr(
        "candidate_id",
        f"extract(DAY FROM least(offer_signed_time, {as_of_sql}) - application_time) AS day_no",
        f"offer_signed_time <= {as_of_sql} AS has_signed",
    )
    department_window = Window.partitionBy("department")
    return (
        with_candidate(observed, candidates, "department")
        .groupBy("department", "day_no")
        .agg(expr("count(*) AS endings"), expr("count_if(has_signed) AS signings"))
        .withColumn(
            "at_risk", F.sum("endings").over(department_window.orderBy(desc("day_no")))
        )
        .filter("signings > 0")
        .select(
            "department",
            "day_no",
            "at_risk",
            "signings",
            product(expr("(at_risk - signings) / at_risk"))
            .over(department_window.orderBy("day_no"))
            .alias("unsigned_share"),
        )
    )
