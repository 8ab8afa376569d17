"""Queries that run each streaming job until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.queries import AS_OF
from hireledger.sources.inputs import stream_table
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.store import Store
from hireledger.streaming import applications, ingest, offers, verification


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated milestone messages, each either accepted or with a quarantine reason."""
    store = Store.copy_of(spark, data_dir, ["candidates"])
    feed = stream_table(spark, data_dir, "milestone_feed")
    ingest.start_feed_ingest(store, feed).awaitTermination()
    return ingest.ingested_messages(store)


def stream_milestone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time messages per milestone in sliding 24-hour windows."""
    store = _new_store(spark)
    feed = stream_table(spark, data_dir, "milestone_feed")
    ingest.start_milestone_windows(store, feed).awaitTermination()
    return store.table(ingest.MILESTONE_WINDOWS).read()


def stream_application_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per application in the feed, with its current stage."""
    store = _new_store(spark)
    feed = stream_table(spark, data_dir, "milestone_feed")
    applications.start_application_state(store, feed).awaitTermination()
    return store.table(applications.LIVE_APPLICATIONS).read()


def stream_sla_timeouts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return active SLA alerts for applications that were unsigned at their deadline."""
    store = _new_store(spark)
    feed = stream_table(spark, data_dir, "milestone_feed")
    applications.start_sla_timeouts(store, feed, as_of).awaitTermination()
    return store.table(applications.SLA_ALERTS).read()


def stream_offer_signings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each offer in the feed as signed within 72 hours, lapsed or open."""
    store = _new_store(spark)
    feed = stream_table(spark, data_dir, "milestone_feed")
    offers.start_offer_signings(store, feed, as_of).awaitTermination()
    return store.table(offers.OFFER_OUTCOMES).read()


def stream_department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's funnel, mean time-to-hire and alert, from streamed applications."""
    store = Store.copy_of(spark, data_dir, ["candidates"])
    events = stream_table(spark, data_dir, "hiring_events")
    applications.start_department_kpis(store, events).awaitTermination()
    return applications.department_kpis(store)


def stream_verify_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one logged verification result per signed, hashed offer in the stream."""
    store = _new_store(spark)
    events = stream_table(spark, data_dir, "hiring_events")
    verification.start_offer_checks(store, events).awaitTermination()
    return store.table(verification.OFFER_CHECKS).read()


def stream_latest_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verification result per offer from the audit log stream."""
    store = _new_store(spark)
    log = stream_table(spark, data_dir, "verification_log")
    verification.start_latest_verifications(store, log).awaitTermination()
    return store.table(verification.LATEST_VERIFICATIONS).read()


def stream_verification_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verification runs per job from the audit log stream."""
    store = _new_store(spark)
    log = stream_table(spark, data_dir, "verification_log")
    verification.start_verification_runs(store, log).awaitTermination()
    return store.table(verification.VERIFICATION_RUNS).read()


def _new_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))
