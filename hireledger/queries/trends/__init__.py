"""Hiring trends over time."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import feed, flow, sketches, trends
from hireledger.plans import metrics
from hireledger.queries import AS_OF, FIRST_DAY, LAST_DAY
from hireledger.sources.inputs import (
    read_events,
    read_events_and_candidates,
    read_table,
    read_tables,
)
from hireledger.sources.store import Store


def weekly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week change in hiring speed per department, with a 4-week moving average."""
    return trends.weekly_velocity(*read_events_and_candidates(spark, data_dir))


def sla_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken runs of weeks in which a job missed the time-to-hire target."""
    return trends.sla_breach_streaks(read_events(spark, data_dir))


def cohort_signing_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the 7-, 14- and 30-day signing rates of each weekly cohort."""
    return trends.cohort_signing_rates(read_events(spark, data_dir), as_of)


def signing_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each department's survival curve: the probability of remaining unsigned by day."""
    return flow.signing_survival(*read_events_and_candidates(spark, data_dir), as_of)


def daily_stage_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count pending and stalled applications per stage, day and department."""
    events, candidates = read_events_and_candidates(spark, data_dir)
    return flow.daily_stage_backlog(events, candidates, first_day, last_day)


def backfill_kpi_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill daily KPI snapshots from milestone timestamps."""
    store = Store.copy_of(spark, data_dir, ["hiring_events"])
    return metrics.backfill_kpi_snapshots(store, first_day, last_day)


def hires_against_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hire's time-to-hire with the latest published mean as of its signing time."""
    events, snapshots = read_tables(
        spark, data_dir, "hiring_events", "metric_snapshots"
    )
    return trends.hires_against_snapshot(events, snapshots)


def milestone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed milestone sequences of applications and the duration of each."""
    return feed.milestone_paths(read_table(spark, data_dir, "milestone_feed"))


def approx_rolling_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active candidates per day and over a trailing 28-day window."""
    return sketches.approx_rolling_applicants(read_events(spark, data_dir))
