"""Data quality checks on stored applications. Checks report problems and never raise."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit

from hireledger.domain import (
    APPLICATION_KEY,
    FRESHNESS_HOURS,
    LATE_HOURS,
    MILESTONES,
    STAGES,
)
from hireledger.functions.arithmetic import round_ratio_half_up
from hireledger.functions.durations import elapsed_hours, rounded_hours
from hireledger.functions.joins import join_null_safe
from hireledger.functions.times import time_literal, time_bucket
from hireledger.operators.applications import IS_MISORDERED, with_candidate
from hireledger.operators.tallies import aggregate_counts

# Maps each null check's label to the column it checks.
NULL_CHECKS = {
    "null_application_time": "application_time",
    "null_shortlist_time": "shortlist_time",
    "null_interview_time": "interview_time",
    "null_offer_generated": "offer_generated_time",
    "null_offer_signed": "offer_signed_time",
    "null_offer_hash": "offer_hash",
    "null_verification_status": "verification_status",
}

# Row-level checks, each a SQL predicate that is true for a failing application.
ROW_QUALITY_CHECKS = {
    "undated": "application_time IS NULL",
    "misordered": IS_MISORDERED,
    "skipped": " OR ".join(
        f"({s.start} IS NULL AND {s.end} IS NOT NULL)" for s in STAGES
    ),
    "unhashed": "offer_signed_time IS NOT NULL AND offer_hash IS NULL",
    "late": f"created_at - application_time > INTERVAL {LATE_HOURS} HOURS",
}

# Sentinel age reported when no application has an application time.
NO_DATA_HOURS = 9999.0


def null_profile(
    events: DataFrame, checks: Mapping[str, str] = NULL_CHECKS
) -> DataFrame:
    """Count the nulls in each checked column, flagging nonzero counts as WARNING."""
    return null_profile_from_aggregates(
        aggregate_counts(events, counted=set(checks.values())), checks
    )


def null_profile_from_aggregates(
    aggregates: DataFrame, checks: Mapping[str, str] = NULL_CHECKS
) -> DataFrame:
    """Compute the null profile from aggregates that include counts for the checked columns."""
    map_entries = ", ".join(
        f"'{label}', nvl(sum(frequency - with_{column}), 0)"
        for label, column in checks.items()
    )
    return (
        aggregates.selectExpr(f"map({map_entries}) AS nulls")
        .selectExpr("explode(nulls) AS (check_label, null_count)")
        .withColumn("status", expr("if(null_count > 0, 'WARNING', 'OK')"))
    )


def duplicate_candidates(events: DataFrame) -> DataFrame:
    """Return candidates with more than one application, for the same job or different jobs."""
    return events.groupBy("candidate_id").agg(expr("count(*) AS cnt")).filter("cnt > 1")


def stage_order_violations(events: DataFrame) -> DataFrame:
    """Return applications with adjacent milestones out of order. Nulls can mask a violation."""
    return events.filter(IS_MISORDERED).select("event_id", "candidate_id", *MILESTONES)


def hours_since(latest: str, as_of: datetime) -> Column:
    """Return the age of the data in hours, rounded to one decimal place."""
    return coalesce(rounded_hours(latest, time_literal(as_of), 1), lit(NO_DATA_HOURS))


def data_freshness(
    events: DataFrame, as_of: datetime, threshold_hours: int = FRESHNESS_HOURS
) -> DataFrame:
    """Report the age of the latest application, marked STALE once it reaches the threshold."""
    return freshness_from_aggregates(
        aggregate_counts(events, counted=[]), as_of, threshold_hours
    )


def freshness_from_aggregates(
    aggregates: DataFrame, as_of: datetime, threshold_hours: int = FRESHNESS_HOURS
) -> DataFrame:
    """Compute data freshness from aggregated counts with any grouping keys."""
    return (
        aggregates.selectExpr("max(latest) AS latest_event")
        .withColumn("hours_since", hours_since("latest_event", as_of))
        .selectExpr(
            "*",
            f"if(hours_since < {threshold_hours}, 'FRESH', 'STALE') AS status",
            f"{threshold_hours} AS threshold_hrs",
        )
    )


def status_share(events: DataFrame) -> DataFrame:
    """Return the count and share of each stored status, including null, most frequent first."""
    return status_shares_from_aggregates(
        aggregate_counts(events, "verification_status", counted=[])
    )


def status_shares_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute status shares from aggregates whose grouping keys include the status."""
    counts = aggregates.groupBy("verification_status").agg(
        expr("sum(frequency) AS status_count")
    )
    return (
        counts.withColumn("total", counts.selectExpr("sum(status_count)").scalar())
        .withColumn("pct", round_ratio_half_up("status_count * 100", "total"))
        .drop("total")
        .orderBy(desc("status_count"), "verification_status")
    )


def quality_by_load_day(events: DataFrame) -> DataFrame:
    """Count failing rows per load date, to trace violations to the loads that introduced them."""
    loaded = events.withColumn("load_date", expr("DATE(created_at)"))
    violation_counts = loaded.groupBy("load_date").agg(
        expr("count(*) AS row_count"),
        *[
            expr(f"count_if({condition}) AS {check}")
            for check, condition in ROW_QUALITY_CHECKS.items()
        ],
    )
    # Every row after an application's first is a duplicate, and an aggregate can find the first.
    original_counts = (
        loaded.groupBy(*APPLICATION_KEY)
        .agg(expr("min_by(load_date, event_id) AS load_date"))
        .groupBy("load_date")
        .agg(expr("count(*) AS originals"))
    )
    return join_null_safe(
        violation_counts, original_counts, ["load_date"], "left"
    ).selectExpr(*violation_counts.columns, "row_count - nvl(originals, 0) AS repeated")


def freshness_outages(
    events: DataFrame,
    candidates: DataFrame,
    as_of: datetime,
    threshold_hours: int = FRESHNESS_HOURS,
) -> DataFrame:
    """Find gaps of at least `threshold_hours` in which a department received no applications.

    Such a gap cannot fit inside a time bucket of that width, so only the earliest and latest
    timestamps of each bucket are kept.
    """
    now = time_literal(as_of)
    gap_end = f"nvl(next_application, {now})"
    return (
        with_candidate(
            events.filter(f"application_time <= {now}"), candidates, "department"
        )
        .groupBy(
            "department",
            time_bucket("application_time", threshold_hours * 3600).alias("slot"),
        )
        .agg(
            expr("min(application_time) AS earliest"),
            expr("max(application_time) AS latest"),
        )
        .selectExpr(
            "department",
            "latest AS last_application",
            "lead(earliest) OVER (PARTITION BY department ORDER BY slot) AS next_application",
        )
        .filter(f"{gap_end} - last_application >= INTERVAL {threshold_hours} HOURS")
        .withColumn("gap_hours", elapsed_hours("last_application", gap_end))
    )
