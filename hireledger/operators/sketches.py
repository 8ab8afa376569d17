"""Approximate metrics from mergeable sketches, computed in one pass with fixed memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from hireledger.domain import MILESTONES, STAGES, TIME_TO_HIRE
from hireledger.functions.durations import elapsed_hours
from hireledger.operators.applications import with_candidate

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

_SKETCHES_PER_MERGE = 1000


def approx_stage_percentiles(
    events: DataFrame, candidates: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 hours for each stage and for time-to-hire, per department."""
    spans = (*STAGES, TIME_TO_HIRE)
    durations = events.withColumns(
        {s.hours_column: elapsed_hours(s.start, s.end) for s in spans}
    )
    summaries = ", ".join(
        f"named_struct('measure', '{name}', 'n', count({name}),"
        f" 'p', approx_percentile({name}, array(0.5, 0.9, 0.99), {round(1 / rank_error)}))"
        for name in (span.hours_column for span in spans)
    )
    return (
        with_candidate(durations, candidates, "department")
        .groupBy("department")
        .agg(expr(f"array({summaries}) AS summaries"))
        .select("department", inline("summaries"))
        .filter("n > 0")
        .selectExpr(
            "department", "measure", "n", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_rolling_applicants(events: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct candidates with a milestone per day and over the trailing `window_days`.

    Each day gets one HyperLogLog sketch, and only the sketches are replicated across the window.
    """
    # Hash the id first so that empty ids are counted; the sketch would otherwise ignore them.
    daily_sketches = (
        events.selectExpr(
            "xxhash64(candidate_id) AS candidate",
            f"explode(array({', '.join(MILESTONES)})) AS at",
        )
        .filter("at IS NOT NULL")
        .groupBy(expr("DATE(at) AS day"))
        .agg(
            expr("count(*) AS milestones"),
            expr(f"hll_sketch_agg(candidate, {_HLL_BITS}) AS sketch"),
        )
    )

    def build_estimate_sql(sketch: str) -> str:
        # After a union, the estimate depends only on the registers and not on insertion order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(day, day + {window_days - 1})) AS activity_date"
        )
        .groupBy("activity_date")
        .agg(
            expr("max(if(day = activity_date, milestones, NULL)) AS milestones"),
            expr("hll_union_agg(if(day = activity_date, sketch, NULL)) AS own"),
            expr("hll_union_agg(sketch) AS period"),
        )
        .filter("milestones IS NOT NULL")
        .selectExpr(
            "activity_date",
            "milestones",
            f"{build_estimate_sql('own')} AS active_day",
            f"{build_estimate_sql('period')} AS active_{window_days}_days",
        )
    )


def approx_busy_jobs(events: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return jobs whose estimated share of all applications is at least `min_share`.

    A frequent-items sketch tracks a fixed number of jobs, which avoids a shuffle by job. The error
    in its counts is less than a third of `min_share` times the total number of applications.
    """
    top_k = int(2 / min_share)
    max_tracked = int(9 / min_share)
    # Merge in two stages so that no single task reads the sketches of all input files.
    return (
        events.selectExpr(
            "job_id", f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS merger"
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(job_id, {max_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
        # Group by a constant: on empty input, a global aggregate would combine no sketches and fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(n) AS total_applications"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (job_id, applications)",
            "total_applications",
        )
        .filter(f"applications >= {min_share} * total_applications")
    )
