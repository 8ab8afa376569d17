"""The spread of time-to-hire and of its stages."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import distributions, sketches
from hireledger.sources.inputs import read_events, read_events_and_candidates


def tth_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Hires in equal bins of time-to-hire, with mean and median markers."""
    return distributions.tth_histogram(read_events(spark, data_dir), bins)


def stage_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, mean, whiskers and outlier counts of each stage's duration in hours."""
    return distributions.stage_box_stats(read_events(spark, data_dir))


def extreme_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest and ten slowest hires per department."""
    return distributions.extreme_hires(*read_events_and_candidates(spark, data_dir))


def hire_rank_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hires by time-to-hire within each job."""
    return distributions.hire_rank_in_job(read_events(spark, data_dir))


def slow_hire_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the bottleneck stage of each hire that took over 30 days."""
    return distributions.slow_hire_bottlenecks(
        *read_events_and_candidates(spark, data_dir)
    )


def approx_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of hours per stage and department."""
    return sketches.approx_stage_percentiles(
        *read_events_and_candidates(spark, data_dir)
    )
