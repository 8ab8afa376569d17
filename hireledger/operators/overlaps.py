"""Find candidates with overlapping applications for different jobs.

A self-join on candidate would take quadratic time even when nothing overlaps. Instead, a
sweep-line pass numbers the applications by start time, so each one pairs with exactly the
subsequent applications that start before it ends. Consecutive applications for the same job form
a run that is skipped as a whole, so the cost is linear in the applications plus the output pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.domain import MILESTONES
from hireledger.functions.durations import elapsed_hours
from hireledger.scaling.groups import (
    PrecedingAggregate,
    Groups,
    repartition_across_cores,
)
from hireledger.sources.scratch import materialize

# Long ranges are exploded in chunks of this size so the work can be distributed across tasks.
_CHUNK_SIZE = 10_000


def overlapping_applications(events: DataFrame) -> DataFrame:
    """Return pairs of a candidate's applications for different jobs whose active periods overlap.

    An application is active from its application time to its latest milestone, both inclusive.
    """
    periods = events.filter("application_time IS NOT NULL").selectExpr(
        "candidate_id",
        "event_id",
        "job_id",
        "application_time AS opens",
        f"greatest({', '.join(MILESTONES)}) AS closes",
        "offer_signed_time IS NOT NULL AS signed",
    )
    by_candidate = Groups(periods, ["candidate_id"])
    with_jobs = by_candidate.with_totals(
        periods, first_job="min(job_id)", last_job="max(job_id)"
    )
    multi_job_periods = with_jobs.filter("first_job != last_job").select(
        *periods.columns
    )
    numbered = materialize(by_candidate.in_order(multi_job_periods, _sweep_periods))

    runs = materialize(
        numbered.groupBy(
            "candidate_id", expr("run AS other_run"), expr("job_id AS other_job")
        ).agg(expr("min(number) AS run_first"), expr("max(number) AS run_last"))
    )
    overlapping_runs = (
        _explode_range(
            numbered.filter("last_run > run"), "run + 1", "last_run", "other_run"
        )
        .join(runs, ["candidate_id", "other_run"])
        .filter("job_id != other_job")
    )
    other_periods = numbered.selectExpr(
        "candidate_id",
        "number AS other_number",
        "struct(event_id, opens, closes, signed) AS other",
    )
    return (
        _explode_range(
            overlapping_runs,
            "run_first",
            "least(run_last, last_number)",
            "other_number",
        )
        .join(other_periods, ["candidate_id", "other_number"])
        .select(
            expr("least(event_id, other.event_id) AS event_id_a"),
            expr("greatest(event_id, other.event_id) AS event_id_b"),
            "candidate_id",
            elapsed_hours("other.opens", "least(closes, other.closes)").alias(
                "overlap_hours"
            ),
            expr("signed AND other.signed AS both_signed"),
        )
    )


def _sweep_periods(periods: DataFrame, running: Callable[..., DataFrame]) -> DataFrame:
    """Add each period's `number` and `run`, plus those of the last period to start by its end."""
    sort_keys = ["moment", "is_closing", "job_id", "event_id"]
    endpoints = periods.selectExpr(
        "*", "stack(2, opens, false, closes, true) AS (moment, is_closing)"
    )
    endpoints = running(
        endpoints,
        sort_keys,
        opened=PrecedingAggregate("sum", "if(is_closing, 0, 1)"),
        latest=PrecedingAggregate(
            "max", "if(is_closing, NULL, struct(moment, job_id))"
        ),
    ).withColumn("starts_run", expr("if(is_closing OR latest.job_id <=> job_id, 0, 1)"))
    endpoints = running(
        endpoints, sort_keys, runs=PrecedingAggregate("sum", "starts_run")
    )
    return endpoints.groupBy(*periods.columns).agg(
        expr("min(nvl(opened, 0)) + 1 AS number"),
        expr("min(nvl(runs, 0) + starts_run) AS run"),
        expr("max(opened) AS last_number"),
        expr("max(runs) AS last_run"),
    )


def _explode_range(
    df: DataFrame, start: str, end: str, output_column: str
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end`, inclusive."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({start}, {end}, {_CHUNK_SIZE})) AS piece"
    )
    chunk_range = f"sequence(piece, least(piece + {_CHUNK_SIZE - 1}, {end}))"
    repartitioned = repartition_across_cores(chunks, "event_id", "piece")
    return repartitioned.selectExpr(
        "* EXCEPT (piece)", f"explode({chunk_range}) AS {output_column}"
    )
