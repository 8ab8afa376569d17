"""Entity resolution and deduplication for candidates and applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from hireledger.operators import identity, overlaps
from hireledger.plans import maintenance
from hireledger.sources.inputs import read_events, read_table
from hireledger.sources.store import Store


def dedupe_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated applications, each with its row count before deduplication."""
    store = Store.copy_of(spark, data_dir, ["hiring_events"])
    duplicates = maintenance.dedupe_applications(store).groupBy(
        expr("kept_event_id AS event_id")
    )
    return (
        store.events.read()
        .join(duplicates.agg(expr("count(*) AS removed")), "event_id", "left")
        .selectExpr(
            "event_id",
            "candidate_id",
            "job_id",
            "application_time",
            "offer_signed_time",
            "verification_status",
            "nvl(removed, 0) + 1 AS copies",
        )
    )


def overlapping_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates with active applications for two jobs at the same time."""
    return overlaps.overlapping_applications(read_events(spark, data_dir))


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses that differ by a single typo."""
    return identity.near_duplicate_emails(read_table(spark, data_dir, "candidates"))


def candidate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidate records that belong to the same person, using exact matches."""
    return identity.candidate_identity_clusters(
        read_table(spark, data_dir, "candidates")
    )
