"""Data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import feed, intake, quality
from hireledger.plans import quality as quality_job
from hireledger.queries import AS_OF
from hireledger.sources.inputs import (
    read_events,
    read_events_and_candidates,
    read_table,
    read_tables,
)
from hireledger.sources.store import Store


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all six checks and return their issue counts. Hash check results are also logged."""
    store = Store.copy_of(spark, data_dir, ["hiring_events", "verification_log"])
    return quality_job.quality_report(store, as_of)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the milestone, offer hash and status columns."""
    return quality.null_profile(read_events(spark, data_dir))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates with more than one application."""
    return quality.duplicate_candidates(read_events(spark, data_dir))


def stage_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications with a milestone dated before the preceding milestone."""
    return quality.stage_order_violations(read_events(spark, data_dir))


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest application and whether it meets the freshness threshold."""
    return quality.data_freshness(read_events(spark, data_dir), as_of)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of applications per stored status."""
    return quality.status_share(read_events(spark, data_dir))


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues by load date."""
    return quality.quality_by_load_day(read_events(spark, data_dir))


def freshness_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of 48 hours or more in which a department received no applications."""
    return quality.freshness_outages(
        *read_events_and_candidates(spark, data_dir), as_of
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late, duplicate and out-of-order milestone messages per day."""
    return feed.feed_lateness(read_table(spark, data_dir, "milestone_feed"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of declared constraints in staged and stored rows."""
    intake_tables = read_tables(spark, data_dir, "candidate_intake", "event_intake")
    stored_tables = read_tables(
        spark, data_dir, "candidates", "hiring_events", "verification_log"
    )
    return intake.constraint_violations(*intake_tables, *stored_tables)
