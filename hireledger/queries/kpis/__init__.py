"""Summary KPIs and their breakdowns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import flow, kpis, sketches
from hireledger.queries import AS_OF
from hireledger.sources.inputs import read_events, read_events_and_candidates


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, signed and verified shares, and mean, median, fastest and slowest time-to-hire."""
    return kpis.kpi_summary(read_events(spark, data_dir))


def kpi_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare current KPIs with their alert thresholds."""
    return kpis.kpi_alerts(read_events(spark, data_dir), as_of)


def trust_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tampered, verified and unsigned offers based on their stored labels."""
    return kpis.trust_summary(read_events(spark, data_dir))


def hiring_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of applications that reached each of the six stages."""
    return kpis.hiring_funnel(read_events(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, signed offers and mean time-to-hire per week of application."""
    return kpis.weekly_trend(read_events(spark, data_dir))


def weeks_with_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly trend, excluding weeks with no hires."""
    return kpis.weeks_with_hires(weekly_trend(spark, data_dir))


def department_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, signed offers and mean time-to-hire per department."""
    return kpis.department_breakdown(*read_events_and_candidates(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per job title, with department subtotals and a grand total."""
    return kpis.kpi_rollup(*read_events_and_candidates(spark, data_dir))


def job_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize application volume, offer acceptance and hiring speed per job posting."""
    return kpis.job_scorecard(read_events(spark, data_dir))


def stage_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-off per funnel step and department, identifying the step with the most."""
    return flow.stage_dropoff(*read_events_and_candidates(spark, data_dir))


def approx_busy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: job postings that receive a large share of all applications."""
    return sketches.approx_busy_jobs(read_events(spark, data_dir))
