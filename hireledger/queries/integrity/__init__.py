"""Offer hashing, verification and failure analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import forensics, integrity, labels
from hireledger.operators.applications import IS_VERIFIABLE
from hireledger.plans import escalation, reconciliation, verification
from hireledger.queries import AS_OF
from hireledger.sources.inputs import (
    read_events,
    read_events_and_candidates,
    read_table,
    read_tables,
)
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.store import Store


def seal_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offer payloads from drafts and hash the signed ones."""
    store = Store.copy_of(spark, data_dir, ["candidates"])
    outputs = verification.seal_drafts(
        store, read_table(spark, data_dir, "offer_drafts")
    )
    return outputs["sealed_offers"].select(
        "draft_id",
        "candidate_id",
        "job_id",
        "offer_payload",
        "offer_hash",
        "verification_status",
    )


def record_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's outcome and the offer now stored on its application."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    outcomes = verification.record_offers(
        store, read_table(spark, data_dir, "offer_drafts")
    )
    stored_offers = store.events.read().select("event_id", *integrity.OFFER_COLUMNS)
    return outcomes.filter("event_id IS NULL").unionByName(
        outcomes.join(stored_offers, "event_id"), allowMissingColumns=True
    )


def verifiable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash and payload of every offer that is both signed and hashed."""
    offers = read_events(spark, data_dir).filter(IS_VERIFIABLE)
    return offers.select(
        "event_id", "candidate_id", "job_id", "offer_hash", "offer_payload"
    )


def verify_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify signed, hashed offers, returning stored and recomputed hashes. Nothing is logged."""
    return integrity.verify_offers(read_events(spark, data_dir))


def failed_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose payload no longer matches the stored hash."""
    return integrity.failed_verifications(read_events(spark, data_dir))


def verification_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify offers and count the passes and failures."""
    return integrity.verify_and_count(read_events(spark, data_dir))


def verify_selected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer terms with stored and recomputed hashes for the requested candidates."""
    requests = read_table(spark, data_dir, "verification_requests")
    return integrity.verify_selected_offers(
        requests, *read_events_and_candidates(spark, data_dir)
    )


def verification_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full verification and return the rows appended to the audit log."""
    store = Store.copy_of(spark, data_dir, ["hiring_events", "verification_log"])
    return verification.verification_run(store, as_of)


def incremental_verification(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Verify offers not yet covered by the audit log, then log and return the results."""
    store = Store.copy_of(spark, data_dir, ["hiring_events", "verification_log"])
    return verification.incremental_verification(store, as_of)


def reconcile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status labels after re-verification, with a `changed` flag."""
    store = Store.copy_of(spark, data_dir, ["hiring_events"])
    corrected = reconciliation.reconcile_status(store).selectExpr(
        "event_id", "true AS changed"
    )
    return (
        store.events.read()
        .select("event_id", "verification_status", "tamper_detected")
        .join(corrected, "event_id", "left")
        .fillna({"changed": False})
    )


def reconciliation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run reconciliation, reporting changes and the number of rows to rewrite per load week."""
    return labels.reconciliation_plan(read_events(spark, data_dir))


def label_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the reconciliation audit trail: old labels, new labels and reason per changed offer."""
    store = Store.copy_of(spark, data_dir, ["hiring_events"])
    reconciliation.reconcile_status(store, as_of=as_of)
    return store.label_changes.read()


def labels_behind_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose stored labels contradict their latest logged verification."""
    tables = read_tables(spark, data_dir, "hiring_events", "verification_log")
    return labels.labels_behind_log(*tables)


def escalate_tampered_offers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ensure every failing or flagged offer has a case, and return the table of frozen offers."""
    store = Store.copy_of(
        spark, data_dir, ["candidates", "hiring_events", "verification_log"]
    )
    return escalation.escalate_tampered_offers(
        store, scratch_folder(spark, "notice"), as_of
    )


def status_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored status labels with recomputed verification results."""
    return integrity.status_label_audit(read_events(spark, data_dir))


def payload_row_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload fields that do not match their application row."""
    return forensics.payload_row_mismatches(
        *read_events_and_candidates(spark, data_dir)
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types at every nesting level."""
    return forensics.payload_key_profile(read_events(spark, data_dir))


def payload_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads with a non-standard layout per load week."""
    return forensics.payload_layouts(read_events(spark, data_dir))


def recover_sealed_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each failing offer's original salary where a common raise explains the mismatch."""
    return forensics.recover_sealed_salary(read_events(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose salary is an outlier for the job title."""
    return forensics.salary_outliers(*read_events_and_candidates(spark, data_dir))
