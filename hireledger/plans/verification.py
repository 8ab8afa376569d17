"""Jobs that hash offers, verify them and maintain the audit log."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from hireledger.domain import DEFAULT_ISSUER
from hireledger.functions.times import time_literal
from hireledger.operators import audit_log, integrity
from hireledger.operators.applications import IS_VERIFIABLE
from hireledger.plans.log_coverage import refresh_covered_seals
from hireledger.plans.parallel import run_in_parallel
from hireledger.scaling.numbering import with_new_ids
from hireledger.sources.markers import Receipt
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store

# Values of the audit log's `notes` column for each verification result.
PASS_NOTE = "Hash match"
FAIL_NOTE = "TAMPER DETECTED — payload mutated post-sign"


def seal_drafts(
    store: Store, drafts: DataFrame, issuer: str = DEFAULT_ISSUER
) -> dict[str, DataFrame]:
    """Add valid drafts to `sealed_offers` and write incomplete ones to `unsealable_drafts`.

    Existing seals are preserved, and resubmitting an unchanged draft is a no-op. Returns both tables.
    """
    validated = materialize(integrity.validate_drafts(drafts, store.candidates.read()))
    offers = integrity.seal_offers(
        validated.filter("obstacle IS NULL").drop("obstacle"), issuer
    )
    invalid_drafts = validated.filter("obstacle IS NOT NULL")
    writes = {
        "sealed_offers": lambda: store.add_missing("sealed_offers", offers),
        "unsealable_drafts": lambda: store.table("unsealable_drafts").replace(
            invalid_drafts
        ),
    }
    return run_in_parallel(store.spark, writes)


def record_offers(
    store: Store, drafts: DataFrame, issuer: str = DEFAULT_ISSUER
) -> DataFrame:
    """Upsert draft offers and their hashes into the stored applications in a single commit.

    Signed or hashed offers are never overwritten. Returns each draft's `outcome` and, if recorded,
    its `event_id`. Drafts that were not recorded are also written to `unrecorded_drafts`.
    """
    with store.transaction() as txn:
        events, candidates = txn.read("hiring_events", "candidates")
        validated = materialize(integrity.validate_drafts(drafts, candidates))
        outcomes = materialize(integrity.draft_outcomes(validated, events))
        offers = integrity.seal_offers(outcomes.filter("outcome = 'recorded'"), issuer)
        updated_events = integrity.with_offers(events, offers)
        unrecorded = outcomes.filter("outcome != 'recorded'").drop(
            "event_id", "job_title"
        )
        writes = {
            "events": lambda: txn.events.upsert(updated_events, ["event_id"]),
            "report": lambda: txn.table("unrecorded_drafts").replace(unrecorded),
        }
        run_in_parallel(store.spark, writes)
    return outcomes.select("draft_id", "outcome", "event_id")


def log_checks(
    store: Store, checks: DataFrame, as_of: datetime, receipt: Receipt | None = None
) -> DataFrame:
    """Append materialized hash checks to the audit log in a single commit and return the new rows."""
    with store.transaction() as txn:
        return _append_to_log(txn, _with_log_ids(txn, checks), as_of, receipt)


def verification_run(
    store: Store,
    as_of: datetime,
    receipt: Receipt | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Verify signed, hashed offers and log the results without modifying the applications.

    `first_day` and `last_day` filter applications by load date (inclusive). New rows are appended
    to the log's `as_of` partition, with ids above the high-water mark stored in its marker. A run
    therefore needs no shuffle and no scan of the log, regardless of the log's size.
    """
    with store.transaction() as txn:
        offers = txn.events.read_days(first_day, last_day).filter(IS_VERIFIABLE)
        checks = integrity.with_hash_check(_with_log_ids(txn, offers))
        return _append_to_log(txn, checks, as_of, receipt)


def _with_log_ids(store: Store, df: DataFrame) -> DataFrame:
    return with_new_ids(df, "event_id", "log_id", store.log.highest_id())


def _append_to_log(
    store: Store, checks: DataFrame, as_of: datetime, receipt: Receipt | None
) -> DataFrame:
    note = when(expr("result = 'PASS'"), PASS_NOTE).otherwise(FAIL_NOTE)
    entries = checks.withColumns(
        {"verified_at": expr(time_literal(as_of)), "notes": note}
    )
    return store.log.append(entries, receipt)


def incremental_verification(
    store: Store,
    as_of: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Verify and log only the offers not yet covered by the audit log, and return the results.

    `first_day` and `last_day` filter applications by load date (inclusive). Only log entries added
    since the start of the previous incremental run are read.
    """
    covered = refresh_covered_seals(store)
    pending = audit_log.offers_pending_verification(
        store.events.read_days(first_day, last_day), covered
    )
    checks = materialize(integrity.verify_offers(materialize(pending)))
    log_checks(store, checks, as_of)
    return checks


def condense_log(store: Store) -> DataFrame:
    """Overwrite `verification_history` with intervals of unchanged state. The log is not modified."""
    history = audit_log.verification_state_history(store.log.read())
    return store.table("verification_history").replace(history)
