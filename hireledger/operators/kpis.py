"""Headline hiring KPIs, breakdowns and alerts.

Two rounding rules apply. Headline duration KPIs aggregate hours that are already rounded to two
decimals, and round half to even. Weekly and department means aggregate exact durations, and
round half away from zero.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from hireledger import domain
from hireledger.functions.arithmetic import (
    exact_sum,
    percent,
    round_ratio_half_up,
    round_ratio_half_even,
)
from hireledger.functions.durations import (
    MICROS_PER_HOUR,
    elapsed_hours,
    micros_to_hours,
    mean_hours,
)
from hireledger.functions.joins import join_null_safe
from hireledger.functions.times import week_label
from hireledger.operators.applications import (
    IS_FLAGGED,
    IS_VERIFIED,
    hires,
    with_candidate,
    with_tth_micros,
)
from hireledger.operators.quality import hours_since
from hireledger.operators.tallies import centi, first_day, hire_totals, aggregate_counts
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.scratch import materialize

# Count column for each funnel stage. Stages are independent, so a later count may be higher.
FUNNEL = {
    "Applied": "frequency",
    "Shortlisted": "with_shortlist_time",
    "Interviewed": "with_interview_time",
    "Offer Generated": "with_offer_generated_time",
    "Offer Signed": "with_offer_signed_time",
    "Offer Verified": "verified",
}

CATALOGED_METRICS = (
    "avg_tth_hours",
    "median_tth_hours",
    "signed_pct",
    "verified_pct",
    "tampered_count",
    "fastest_hrs",
    "slowest_hrs",
)


class AlertRule(NamedTuple):
    """A rule that triggers an alert while `metric <comparison> threshold` is true."""

    metric: str
    comparison: str
    threshold: float | None


ALERT_RULES = (
    AlertRule("avg_tth_hours", ">", domain.SLA_HOURS),
    AlertRule("slowest_hrs", ">", domain.SLOW_HIRE_HOURS),
    AlertRule("signed_pct", "<", domain.MIN_SIGNED_PCT),
    AlertRule("verified_pct", "<", domain.MIN_VERIFIED_PCT),
    AlertRule("tampered_count", ">", 0),
    AlertRule("hours_since", ">=", domain.FRESHNESS_HOURS),
    AlertRule("mean_median_gap", ">", None),
)


def centi_hour_totals() -> list[Column]:
    """Return the aggregates that `hour_stats` needs from a (`centi`, `frequency`) frequency table.

    The table has one row per distinct duration in hundredths of an hour. Its size, and the memory
    used by the exact median, scales with the range of durations rather than the number of hires.
    """
    return [
        expr("sum(frequency) FILTER (WHERE centi IS NOT NULL) AS n"),
        expr("sum(CAST(centi AS DECIMAL(12, 0)) * frequency) AS centi_total"),
        expr("BIGINT(2 * percentile(centi, 0.5, frequency)) AS middle_two"),
        expr("min(centi) AS least_centi"),
        expr("max(centi) AS greatest_centi"),
    ]


def hour_stats() -> list[Column]:
    """Return mean, median, minimum and maximum time-to-hire in hours, rounded to one decimal."""
    return [
        round_ratio_half_even("centi_total", "n * 100").alias("avg_tth_hours"),
        round_ratio_half_even("middle_two", "200").alias("median_tth_hours"),
        round_ratio_half_even("least_centi", "100").alias("fastest_hrs"),
        round_ratio_half_even("greatest_centi", "100").alias("slowest_hrs"),
    ]


def kpi_summary(events: DataFrame) -> DataFrame:
    """Compute the ten headline KPIs in one scan. `total_candidates` counts applications."""
    return kpis_from_aggregates(_aggregate_by_duration(events))


def kpis_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute the headline KPIs from aggregates whose grouping keys include `centi`."""
    return _compute_headline_kpis(aggregates).drop("latest_event")


def _aggregate_by_duration(events: DataFrame) -> DataFrame:
    return aggregate_counts(events, centi(), counted=["offer_signed_time"])


def _compute_headline_kpis(frequencies: DataFrame) -> DataFrame:
    totals = frequencies.agg(
        expr("nvl(sum(frequency), 0) AS total_candidates"),
        expr("nvl(sum(with_offer_signed_time), 0) AS signed_count"),
        expr("nvl(sum(verified), 0) AS verified_count"),
        expr("nvl(sum(tampered), 0) AS tampered_count"),
        expr("max(latest) AS latest_event"),
        *centi_hour_totals(),
    )
    return totals.select(
        "total_candidates",
        "signed_count",
        "verified_count",
        "tampered_count",
        round_ratio_half_even("signed_count * 100", "total_candidates").alias(
            "signed_pct"
        ),
        round_ratio_half_even("verified_count * 100", "total_candidates").alias(
            "verified_pct"
        ),
        *hour_stats(),
        "latest_event",
    )


def kpi_alerts(
    events: DataFrame, as_of: datetime, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return each alert rule's metric, current value, threshold and whether it is triggered."""
    metrics = _compute_headline_kpis(_aggregate_by_duration(events)).withColumns(
        {
            "hours_since": hours_since("latest_event", as_of),
            "mean_median_gap": expr("round(avg_tth_hours - median_tth_hours, 1)"),
        }
    )

    def build_alert_sql(rule: AlertRule) -> str:
        threshold = f"DOUBLE({'NULL' if rule.threshold is None else rule.threshold})"
        is_triggered = f"nvl({rule.metric} {rule.comparison} {threshold}, false)"
        return f"'{rule.metric}', DOUBLE({rule.metric}), {threshold}, {is_triggered}"

    return metrics.selectExpr(
        f"stack({len(rules)}, {', '.join(map(build_alert_sql, rules))})"
        " AS (metric, current_value, threshold, triggered)"
    )


def metric_catalog(definitions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the current value to each metric definition, or null if the metric name is unknown."""
    stack_args = ", ".join(
        f"'{metric}', DOUBLE({metric})" for metric in CATALOGED_METRICS
    )
    current_values = kpi_summary(events).selectExpr(
        f"stack({len(CATALOGED_METRICS)}, {stack_args}) AS (metric_name, current_value)"
    )
    return definitions.join(broadcast(current_values), "metric_name", "left")


def trust_summary(events: DataFrame) -> DataFrame:
    """Count tampered, verified and unsigned offers using their stored labels."""
    return events.selectExpr(
        f"count_if({IS_FLAGGED}) AS tampered_count",
        f"count_if({IS_VERIFIED}) AS verified_count",
        "count_if(offer_signed_time IS NULL) AS unsigned_count",
        f"count_if({IS_FLAGGED}) > 0 AS any_tampering",
    )


def hiring_funnel(events: DataFrame) -> DataFrame:
    """Return the count and percentage of applications that reached each stage."""
    return funnel_from_aggregates(
        aggregate_counts(events, counted=domain.MILESTONES[1:])
    )


def funnel_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute the hiring funnel from aggregates with any grouping keys."""
    sums_sql = ", ".join(
        f"nvl(sum({count_column}), 0)" for count_column in FUNNEL.values()
    )
    counts = aggregates.selectExpr(f"array({sums_sql}) AS counts")
    stack_args = ", ".join(
        f"{i + 1}, '{stage}', counts[{i}]" for i, stage in enumerate(FUNNEL)
    )
    return (
        counts.selectExpr(
            f"stack({len(FUNNEL)}, {stack_args}) AS (stage_order, stage, stage_count)",
            "counts",
        )
        .withColumn("pct_of_applied", percent("stage_count", "counts[0]"))
        .drop("counts")
    )


def weekly_trend(events: DataFrame) -> DataFrame:
    """Applications, signed offers and mean time-to-hire per week of application."""
    return _format_weekly_trend(_aggregate_volume_and_tth(events, first_day()))


def weekly_trend_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute the weekly trend from aggregates with hire totals and a `first_day` grouping key."""
    totals = aggregates.groupBy("first_day").agg(
        expr("sum(frequency) AS total"),
        expr("sum(with_offer_signed_time) AS signed"),
        expr("sum(hires) AS hires"),
        expr("sum(micros) AS micros"),
    )
    return _format_weekly_trend(_with_mean_hours(totals))


def _format_weekly_trend(weekly_totals: DataFrame) -> DataFrame:
    return weekly_totals.select(
        week_label("first_day").alias("week"),
        expr("total AS applications"),
        expr("signed AS offers_signed"),
        "avg_tth_hours",
    ).orderBy("week")


def weeks_with_hires(trend: DataFrame) -> DataFrame:
    """Filter a weekly trend to weeks with a non-null mean time-to-hire, for plotting."""
    return trend.filter("avg_tth_hours IS NOT NULL")


def department_breakdown(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Applications, signed offers and mean time-to-hire per department, fastest first."""
    return department_totals(with_candidate(events, candidates, "department"))


def department_totals(events: DataFrame) -> DataFrame:
    """Compute the department breakdown for applications that already have a `department` column."""
    return _aggregate_volume_and_tth(events, "department").orderBy(
        "avg_tth_hours", "department"
    )


def _aggregate_volume_and_tth(events: DataFrame, group_key: Column | str) -> DataFrame:
    totals = (
        with_tth_micros(events)
        .groupBy(group_key)
        .agg(
            expr("count(*) AS total"),
            expr("count(offer_signed_time) AS signed"),
            *hire_totals(),
        )
    )
    return _with_mean_hours(totals)


def _with_mean_hours(totals: DataFrame) -> DataFrame:
    mean = round_ratio_half_up("micros", f"hires * {MICROS_PER_HOUR}BD")
    return totals.withColumn("avg_tth_hours", mean).drop("hires", "micros")


def kpi_rollup(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute KPIs by department and job title, with department subtotals and a grand total."""
    keys = ["department", "job_title"]
    applications = materialize(
        with_candidate(with_tth_micros(events), candidates, *keys).selectExpr(
            *keys,
            "candidate_id",
            "tth",
            "offer_signed_time IS NOT NULL AS is_signed",
            f"{IS_FLAGGED} AS is_flagged",
        )
    )
    # Each candidate has one job title, so even distinct counts are additive across rollup levels.
    count_columns = ["applications", "applicants", "signed", "tampered", "over_sla"]
    title_totals = applications.groupBy(*keys).agg(
        expr("count(*) AS applications"),
        expr("count(DISTINCT candidate_id) AS applicants"),
        expr("count_if(is_signed) AS signed"),
        expr("count_if(is_flagged) AS tampered"),
        expr(f"count_if(tth > {domain.SLA_HOURS * MICROS_PER_HOUR}) AS over_sla"),
        exact_sum("tth").alias("micros"),
    )

    def expand_rollup_levels(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            "stack(3, 'title', department, job_title, 'department', department, NULL,"
            " 'total', NULL, NULL) AS (level, department, job_title)",
            *columns,
        )

    rollup_keys = ["level", *keys]
    totals = (
        expand_rollup_levels(title_totals, *count_columns, "micros")
        .groupBy(*rollup_keys)
        .agg(
            *[
                expr(f"sum({column}) AS {column}")
                for column in (*count_columns, "micros")
            ]
        )
    )
    quantiles = exact_quantiles(
        expand_rollup_levels(applications, "tth"),
        rollup_keys,
        "tth",
        median=0.5,
        p90=0.9,
    )
    return join_null_safe(totals, quantiles, rollup_keys, "left").select(
        *rollup_keys,
        *count_columns,
        mean_hours("micros", "n").alias("avg_tth_hours"),
        micros_to_hours("median").alias("median_tth_hours"),
        micros_to_hours("p90").alias("p90_tth_hours"),
    )


def job_scorecard(events: DataFrame) -> DataFrame:
    """Per job: volume, offer acceptance, hours to the first signature and median time-to-hire."""
    totals = events.groupBy("job_id").agg(
        expr("count(*) AS applications"),
        expr("count(DISTINCT candidate_id) AS applicants"),
        expr("count(offer_generated_time) AS offers"),
        expr(f"count_if({IS_FLAGGED}) AS tampered"),
        expr("count(offer_generated_time, offer_signed_time) AS accepted"),
        expr("min(application_time) AS opened_at"),
        expr("min(offer_signed_time) AS filled_at"),
    )
    medians = exact_quantiles(
        hires(events), ["job_id"], "tth", many_groups=True, median=0.5
    )
    return totals.join(medians, "job_id", "left").select(
        "job_id",
        "applications",
        "applicants",
        "offers",
        "tampered",
        percent("accepted", "offers").alias("acceptance_pct"),
        "opened_at",
        elapsed_hours("opened_at", "filled_at").alias("hours_to_fill"),
        micros_to_hours("median").alias("median_tth_hours"),
    )
