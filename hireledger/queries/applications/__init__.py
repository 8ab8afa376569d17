"""Application-level detail queries."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import applications
from hireledger.sources.inputs import read_events, read_events_and_candidates


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its candidate, stage durations and total duration in hours."""
    return applications.time_to_hire(*read_events_and_candidates(spark, data_dir))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage durations in hours for all applications, with or without a matching candidate."""
    return applications.stage_durations(read_events(spark, data_dir))


def signed_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of all signed applications, regardless of status."""
    return applications.signed_hires(time_to_hire(spark, data_dir))


def complete_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage durations for hires where all four are non-null."""
    return applications.complete_stage_durations(time_to_hire(spark, data_dir))


def hire_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hire as a point of time-to-hire over application time."""
    return applications.hire_points(time_to_hire(spark, data_dir))


def application_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all applications by ascending time-to-hire, with a row number for pagination."""
    return applications.application_listing(time_to_hire(spark, data_dir))


def signed_offer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all signed, hashed offers by candidate name."""
    return applications.signed_offer_roster(
        *read_events_and_candidates(spark, data_dir)
    )


def offer_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its offer payload and candidate details."""
    return applications.offer_events(*read_events_and_candidates(spark, data_dir))
