"""Hiring trends over time.

Rows are first aggregated by day or week, so subsequent window functions process at most one row
per calendar period, regardless of how many hires a department or job has.
"""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_sub, explode, expr, inline, lag, lead

from hireledger.domain import SLA_HOURS
from hireledger.functions.arithmetic import exact_sum, percent, round_ratio_half_even
from hireledger.functions.durations import (
    MICROS_PER_HOUR,
    elapsed_centihours,
    micros_to_hours,
    mean_hours,
)
from hireledger.functions.times import period_literals, time_literal, week_start
from hireledger.operators.applications import (
    IS_HIRE,
    hires,
    with_candidate,
    with_tth_micros,
)
from hireledger.operators.kpis import hour_stats
from hireledger.scaling.quantiles import with_counts_below
from hireledger.sources.literals import create_literal_df
from hireledger.sources.scratch import materialize


def weekly_totals(events: DataFrame, key: str) -> DataFrame:
    """Counts and summed time-to-hire per `key` and week of application. They add up over loads."""
    return (
        with_tth_micros(events)
        .groupBy(key, week_start("application_time").alias("week_start"))
        .agg(
            expr("count(*) AS applications"),
            expr("count(offer_signed_time) AS offers_signed"),
            expr("count(tth) AS hires"),
            exact_sum("tth").alias("tth_micros"),
        )
    )


def weekly_velocity(
    events: DataFrame, candidates: DataFrame, window_weeks: int = 4
) -> DataFrame:
    """Each department's weekly mean time-to-hire, its change and a moving mean; no week skipped."""
    week_window = Window.partitionBy("department").orderBy("week_start")
    moving_window = week_window.rowsBetween(1 - window_weeks, Window.currentRow)
    gap_fill_weeks = (
        "sequence(week_start, nvl(next_week - 7, week_start), INTERVAL 7 DAYS)"
    )
    hired = with_candidate(events.filter(IS_HIRE), candidates, "department")
    return (
        weekly_totals(hired, "department")
        .withColumn("next_week", lead("week_start").over(week_window))
        .withColumn("week", explode(expr(gap_fill_weeks)))
        .selectExpr(
            "department",
            "if(week = week_start, hires, 0) AS hires",
            "if(week = week_start, tth_micros, NULL) AS tth_micros",
            "week AS week_start",
        )
        .withColumn("avg_tth_hours", mean_hours("tth_micros", "hires"))
        .withColumns(
            {
                "previous_mean": lag("avg_tth_hours").over(week_window),
                "recent_micros": F.sum("tth_micros").over(moving_window),
                "recent_hires": F.sum("hires").over(moving_window),
            }
        )
        .select(
            "department",
            "week_start",
            "hires",
            "avg_tth_hours",
            expr("avg_tth_hours - previous_mean AS change_hours"),
            mean_hours("recent_micros", "recent_hires").alias("moving_avg_hours"),
        )
    )


def sla_breach_streaks(events: DataFrame, sla_hours: int = SLA_HOURS) -> DataFrame:
    """The unbroken runs of weeks in which a job's mean time-to-hire missed the target."""
    row_number = F.row_number().over(Window.partitionBy("job_id").orderBy("week_start"))
    return (
        weekly_totals(events.filter(IS_HIRE), "job_id")
        .filter(f"tth_micros > hires * {sla_hours * MICROS_PER_HOUR}BD")
        .withColumn("streak", date_sub("week_start", row_number * 7))
        .groupBy("job_id", "streak")
        .agg(
            expr("min(week_start) AS first_week"),
            expr("max(week_start) AS last_week"),
            expr("INT(count(*)) AS weeks"),
            expr("sum(hires) AS hires"),
            mean_hours("sum(tth_micros)", "sum(hires)").alias("avg_tth_hours"),
        )
        .drop("streak")
    )


def cohort_signing_rates(
    events: DataFrame, as_of: datetime, horizons: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Compute the share of each weekly cohort that signed within each horizon, given in days.

    Only applications whose full horizon has elapsed count, so recent cohorts are not penalised.
    """

    def build_horizon_sql(days: int) -> str:
        deadline = f"application_time + INTERVAL {days} DAYS"
        is_mature = f"{deadline} <= {time_literal(as_of)}"
        return (
            f"named_struct('horizon_days', {days}, 'matured', count_if({is_mature}),"
            f" 'signed', count_if({is_mature} AND offer_signed_time <= {deadline}))"
        )

    return (
        events.filter("application_time IS NOT NULL")
        .groupBy(week_start("application_time").alias("week_start"))
        .agg(expr(f"array({', '.join(map(build_horizon_sql, horizons))}) AS horizons"))
        .select("week_start", inline("horizons"))
        .withColumn("signed_pct", percent("signed", "matured"))
    )


def daily_kpi_history(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the headline KPIs as of the end of each day in a date range."""
    start_sql, end_sql = period_literals(start_date, end_date)
    applications = events.filter(
        f"application_time < CAST({end_sql} + 1 AS TIMESTAMP_NTZ)"
    )
    seed_row = events.sparkSession.sql(f"SELECT {start_sql} AS day, 0L AS applications")
    volume = (
        applications.groupBy(
            expr(f"greatest(DATE(application_time), {start_sql}) AS day")
        )
        .agg(expr("count(*) AS applications"))
        .union(seed_row)
        .selectExpr(
            f"explode(sequence(day, {end_sql})) AS snapshot_date", "applications"
        )
        .groupBy("snapshot_date")
        .agg(expr("sum(applications) AS total_candidates"))
    )
    frequencies = materialize(
        applications.filter(f"offer_signed_time < CAST({end_sql} + 1 AS TIMESTAMP_NTZ)")
        .groupBy(
            expr(
                f"greatest(DATE(application_time), DATE(offer_signed_time), {start_sql}) AS day"
            ),
            elapsed_centihours("application_time", "offer_signed_time").alias("centi"),
        )
        .agg(expr("count(*) AS frequency"))
    )
    return volume.join(
        _cumulative_totals(frequencies, end_sql), "snapshot_date", "left"
    ).select(
        "snapshot_date",
        "total_candidates",
        expr("nvl(n, 0) AS signed_count"),
        round_ratio_half_even("nvl(n, 0) * 100", "total_candidates").alias(
            "signed_pct"
        ),
        *hour_stats(),
    )


def _cumulative_totals(frequencies: DataFrame, end_sql: str) -> DataFrame:
    """Compute the inputs to `hour_stats` for each date from all frequencies up to that date.

    Replicating every value for every later date would multiply the work by the number of days.
    Instead, running counts per value bucket (`band`) locate each date's median, and only that
    bucket's individual values are read.
    """
    frequencies = frequencies.withColumn("band", expr("shiftright(centi, 8)"))
    band_window = "(PARTITION BY band ORDER BY day)"
    bands = (
        frequencies.groupBy("band", "day")
        .agg(
            expr("sum(frequency) AS size"),
            expr("sum(CAST(centi AS DECIMAL(12, 0)) * frequency) AS total"),
            expr("min(centi) AS low"),
            expr("max(centi) AS high"),
        )
        .selectExpr(
            "band",
            f"sequence(day, lead(day - 1, 1, {end_sql}) OVER {band_window}) AS dates",
            f"sum(size) OVER {band_window} AS size",
            f"sum(total) OVER {band_window} AS total",
            f"min(low) OVER {band_window} AS low",
            f"max(high) OVER {band_window} AS high",
        )
        .selectExpr("* EXCEPT (dates)", "explode(dates) AS snapshot_date")
    )
    # At most two rows per date in the range, so this is safe to broadcast.
    median_bands = (
        with_counts_below(bands, ["snapshot_date"], "band", "size")
        .selectExpr(
            "snapshot_date",
            "band",
            "size",
            "(n - 1) DIV 2 - _below AS low_rank",
            "n DIV 2 - _below AS high_rank",
            "n AS hires",
            "sum(total) OVER (PARTITION BY snapshot_date) AS centi_total",
            "min(low) OVER (PARTITION BY snapshot_date) AS least_centi",
            "max(high) OVER (PARTITION BY snapshot_date) AS greatest_centi",
        )
        .filter("high_rank >= 0 AND low_rank < size")
    )
    value_counts = (
        frequencies.join(broadcast(median_bands), "band")
        .filter("day <= snapshot_date")
        .groupBy(*median_bands.columns, "centi")
        .agg(expr("sum(frequency) AS frequency"))
    )
    median_terms = [
        f"max(if(_below <= {rank}, centi, NULL))" for rank in ("low_rank", "high_rank")
    ]
    return (
        with_counts_below(value_counts, ["snapshot_date", "band"], "centi", "frequency")
        .groupBy("snapshot_date", "centi_total", "least_centi", "greatest_centi")
        .agg(expr("max(hires) AS n"), expr(f"{' + '.join(median_terms)} AS middle_two"))
    )


def hires_against_snapshot(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each hire beside the mean time-to-hire last published when its offer was signed.

    This as-of join lists each snapshot under the days it was current on, and joins on the day.
    Hires are not sorted, and are not shuffled at all while the snapshot history is small.
    """
    valid_snapshots = snapshots.filter(
        "snapshot_time IS NOT NULL AND abs(avg_tth_hours) < DOUBLE('inf')"
    ).withColumn("taken_on", expr("unix_date(DATE(snapshot_time))"))
    # Collects only one row per calendar day that has a snapshot.
    first_snapshot_time = expr("STRING(min(snapshot_time))")
    daily_first_times = sorted(
        valid_snapshots.groupBy("taken_on").agg(first_snapshot_time).collect()
    )
    last_day = daily_first_times[-1][0] if daily_first_times else 0
    next_first_times = create_literal_df(
        events.sparkSession,
        [(row[0], next_row[1]) for row, next_row in pairwise(daily_first_times)],
        "taken_on INT, next_opening STRING",
    )
    day_window = "(PARTITION BY taken_on ORDER BY snapshot_time, snapshot_id)"
    next_time_in_day = f"lead(snapshot_time) OVER {day_window}"
    validity_periods = (
        valid_snapshots.join(next_first_times, "taken_on", "left")
        .selectExpr(
            "snapshot_id",
            "avg_tth_hours",
            "snapshot_time",
            f"nvl({next_time_in_day}, CAST(next_opening AS TIMESTAMP_NTZ)) AS replaced_at",
        )
        .filter("NOT replaced_at <=> snapshot_time")
    )
    effective_days = (
        "sequence(DATE(snapshot_time), DATE(nvl(replaced_at, snapshot_time)))"
    )
    snapshots_by_day = materialize(
        validity_periods.selectExpr("*", f"explode({effective_days}) AS day")
    )
    join_condition = expr(
        f"day = least(DATE(offer_signed_time), date_from_unix_date({last_day}))"
        " AND snapshot_time <= offer_signed_time AND nvl(offer_signed_time < replaced_at, true)"
    )
    return (
        hires(events)
        .withColumn("tth_hours", micros_to_hours("tth"))
        .join(snapshots_by_day, join_condition, "left")
        .selectExpr(
            "event_id",
            "tth_hours",
            "snapshot_id",
            "avg_tth_hours AS published_avg_hours",
            "tth_hours > avg_tth_hours AS slower",
        )
    )
