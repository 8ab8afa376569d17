"""Audit log queries and offer sampling for manual audits."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import audit_log, forensics
from hireledger.plans import log_coverage, log_sealing, verification
from hireledger.queries import AS_OF
from hireledger.sources.inputs import (
    read_days,
    read_events,
    read_events_and_candidates,
    read_newest,
    read_table,
)
from hireledger.sources.store import Store


def recent_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent audit log entries."""
    log = read_newest(
        spark, data_dir, "verification_log", audit_log.RECENT_ENTRIES_LIMIT
    )
    return audit_log.recent_verifications(log)


def verification_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Summarize verifications, failures and log ids per day, optionally within a date range."""
    log = read_days(spark, data_dir, "verification_log", first_day, last_day)
    return audit_log.verification_days(log)


def log_seals(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute one digest per log id range for each completed day of the audit log."""
    store = Store.copy_of(spark, data_dir, ["verification_log"])
    return log_sealing.seal_log(store, store.table("log_seals"), as_of.date())


def covered_seals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer hash that has a result in the audit log, with its first log entry."""
    return log_coverage.refresh_covered_seals(
        Store.copy_of(spark, data_dir, ["verification_log"])
    )


def verification_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the audit log into intervals of unchanged state per offer."""
    return verification.condense_log(
        Store.copy_of(spark, data_dir, ["verification_log"])
    )


def tamper_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time window in which each failing offer must have been modified."""
    return audit_log.tamper_windows(read_table(spark, data_dir, "verification_log"))


def vanished_seals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged offer hashes that have since been overwritten or removed."""
    log = read_table(spark, data_dir, "verification_log")
    return audit_log.vanished_seals(log, read_events(spark, data_dir))


def verification_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count signed offers per department as recently checked, stale, unchecked or unverifiable."""
    log = read_table(spark, data_dir, "verification_log")
    return audit_log.verification_coverage(
        *read_events_and_candidates(spark, data_dir), log, as_of
    )


def audit_sample(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a deterministic sample of 25 signed offers per department, seeded by month."""
    events, candidates = read_events_and_candidates(spark, data_dir)
    return forensics.audit_sample(events, candidates, draw=f"audit-{as_of:%Y-%m}")
