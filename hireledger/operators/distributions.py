"""How time-to-hire is distributed, and which hires lie at its ends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number, struct

from hireledger.domain import SLOW_HIRE_HOURS, STAGES
from hireledger.functions.durations import (
    MICROS_PER_HOUR,
    elapsed_centihours,
    elapsed_micros,
    micros_to_hours,
)
from hireledger.operators.applications import (
    IS_COMPLETE,
    IS_HIRE,
    STAGE_HOURS,
    hires,
    with_candidate,
    with_tth_micros,
)
from hireledger.operators.kpis import centi_hour_totals, hour_stats
from hireledger.operators.tallies import centi, aggregate_counts
from hireledger.scaling.groups import join_summary
from hireledger.scaling.numbering import with_rank
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.scratch import materialize


def tth_histogram(events: DataFrame, bins: int = 20) -> DataFrame:
    """Hires in equal bins of time-to-hire, empty bins included, with the mean and median.

    The last bin includes its upper bound. A single value is given half an hour either way.
    """
    return histogram_from_aggregates(
        aggregate_counts(events.filter(IS_HIRE), centi(), counted=[]), bins
    )


def histogram_from_aggregates(aggregates: DataFrame, bins: int = 20) -> DataFrame:
    """Build the histogram from pre-aggregated counts whose grouping keys include `centi`."""
    if bins < 1:
        raise ValueError(f"bins must be positive, not {bins}")
    frequencies = aggregates.filter("centi IS NOT NULL").select("centi", "frequency")
    padding_sql = "if(least_centi = greatest_centi, 50, 0)"
    global_stats = frequencies.agg(*centi_hour_totals()).select(
        struct(
            expr(f"least_centi - {padding_sql} AS low"),
            expr(f"greatest_centi - least_centi + 2 * {padding_sql} AS width"),
            *hour_stats()[:2],
        )
    )
    bin_counts_sql = ", ".join(
        f"sum(if(slot = {index}, frequency, 0))" for index in range(bins)
    )
    return (
        frequencies.withColumn("overall", global_stats.scalar())
        .select("overall.*", "centi", "frequency")
        .withColumn(
            "slot", expr(f"least((centi - low) * {bins} DIV width, {bins - 1})")
        )
        .groupBy("low", "width", "avg_tth_hours", "median_tth_hours")
        .agg(expr(f"array({bin_counts_sql}) AS per_bin"))
        .selectExpr("*", "posexplode(per_bin) AS (slot, hires)")
        .selectExpr(
            "slot + 1 AS bin",
            f"(low * {bins} + width * slot) / {bins * 100} AS lower_hours",
            f"(low * {bins} + width * (slot + 1)) / {bins * 100} AS upper_hours",
            "hires",
            "avg_tth_hours AS mean_hours",
            "median_tth_hours AS median_hours",
        )
    )


def stage_box_stats(events: DataFrame) -> DataFrame:
    """Compute box plot statistics per stage for applications that have all five milestones.

    After the initial scan, all work runs on a frequency table of durations in hundredths of an
    hour, whose size does not grow with the number of hires.
    """
    frequencies = (
        events.filter(IS_COMPLETE)
        .select(
            *[elapsed_centihours(s.start, s.end).alias(s.hours_column) for s in STAGES]
        )
        .unpivot([], STAGE_HOURS, "stage", "centi")
        .groupBy("stage", "centi")
        .agg(expr("count(*) AS frequency"))
    )
    stage_quartiles = frequencies.groupBy("stage").agg(
        expr("percentile(centi, array(0.25, 0.5, 0.75), frequency) AS q")
    )
    is_inlier = (
        "centi BETWEEN q[0] - 1.5 * (q[2] - q[0]) AND q[2] + 1.5 * (q[2] - q[0])"
    )
    total_sql = "DOUBLE(sum(CAST(centi AS DECIMAL(12, 0)) * frequency))"
    return (
        frequencies.join(
            broadcast(stage_quartiles), "stage"
        )  # Broadcasts at most four rows.
        .groupBy("stage")
        .agg(
            expr("sum(frequency) AS hires"),
            expr(f"{total_sql} / sum(frequency) / 100 AS mean_hours"),
            expr("max(q[0]) / 100 AS q1"),
            expr("max(q[1]) / 100 AS median_hours"),
            expr("max(q[2]) / 100 AS q3"),
            expr(f"min(if({is_inlier}, centi, NULL)) / 100 AS lower_whisker"),
            expr(f"max(if({is_inlier}, centi, NULL)) / 100 AS upper_whisker"),
            expr(f"sum(if({is_inlier}, 0, frequency)) AS outliers"),
        )
    )


def extreme_hires(
    events: DataFrame, candidates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each department's `top_n` fastest and slowest hires, breaking ties by lowest event_id.

    Spark applies the limit within each task before the shuffle, so a large department shuffles
    only `top_n` rows per task for each of the two rankings.
    """
    stacked = with_candidate(hires(events), candidates, "department").selectExpr(
        "*", "stack(2, 'fastest', tth, 'slowest', -tth) AS (side, extremity)"
    )
    rank_window = Window.partitionBy("department", "side").orderBy(
        "extremity", "event_id"
    )
    return (
        stacked.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .withColumn("tth_hours", micros_to_hours("tth"))
        .select(
            "department",
            "side",
            "place",
            "event_id",
            "candidate_id",
            "job_id",
            "tth_hours",
        )
    )


def hire_rank_in_job(events: DataFrame) -> DataFrame:
    """Rank hires by time-to-hire within each job."""
    ranked = with_rank(
        hires(events).select("event_id", "job_id", "tth"), ["job_id"], "tth"
    )
    return ranked.withColumn("tth_hours", micros_to_hours("tth")).selectExpr(
        "event_id",
        "job_id",
        "tth_hours",
        "group_size AS job_hires",
        "rank AS speed_rank",
        "nvl(try_divide(rank - 1, group_size - 1), 0) AS faster_share",
    )


def slow_hire_bottlenecks(
    events: DataFrame, candidates: DataFrame, threshold_hours: int = SLOW_HIRE_HOURS
) -> DataFrame:
    """Return the longest stage of each slow hire, with the department's median for that stage."""
    stage_names = [stage.name for stage in STAGES]
    durations = with_tth_micros(events).withColumns(
        {stage.name: elapsed_micros(stage.start, stage.end) for stage in STAGES}
    )
    durations = materialize(
        with_candidate(durations, candidates, "department").select(
            "event_id", "department", "tth", *stage_names
        )
    )
    keys = ["department", "slowest_stage"]
    medians = exact_quantiles(
        durations.unpivot("department", stage_names, "slowest_stage", "micros"),
        keys,
        "micros",
        median=0.5,
    )
    max_duration_sql = f"greatest({', '.join(stage_names)})"
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in stage_names)
    slow_hires = durations.filter(
        f"tth > {threshold_hours * MICROS_PER_HOUR}"
    ).selectExpr(
        "*",
        f"{max_duration_sql} AS longest",
        f"CASE {max_duration_sql} {when_clauses} END AS slowest_stage",
    )
    return join_summary(slow_hires, medians, keys, "left").select(
        "event_id",
        "department",
        micros_to_hours("tth").alias("tth_hours"),
        "slowest_stage",
        micros_to_hours("longest").alias("stage_hours"),
        micros_to_hours("median").alias("department_median_hours"),
    )
