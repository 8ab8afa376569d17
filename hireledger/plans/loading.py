"""Load staged candidates, staged applications and exports from other offices."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.functions.times import time_literal
from hireledger.operators import intake, integrity, reloads
from hireledger.plans.load_audit import LoadRejectedError, append_audited
from hireledger.plans.parallel import run_in_parallel
from hireledger.plans.reports import export_offer_events
from hireledger.plans.verification import log_checks
from hireledger.scaling.numbering import with_new_ids
from hireledger.sources.markers import Receipt
from hireledger.sources.schemas import SCHEMAS
from hireledger.sources.scratch import materialize
from hireledger.sources.store import STORE_TABLES, AUXILIARY_LAYOUTS, Store

SKIPPED_LINES = "skipped_lines"
AT_RISK_SEALS = "endangered_seals"


def load_candidates(
    store: Store, staged_candidates: DataFrame, as_of: datetime
) -> DataFrame:
    """Insert the first complete row for each new candidate ID, and return the inserted rows."""
    new_candidates = intake.deduplicate_candidates(staged_candidates).join(
        store.candidates.read(), "candidate_id", "left_anti"
    )
    return store.candidates.append(
        _with_created_at(new_candidates, "candidates", as_of)
    )


def append_event_batches(
    store: Store,
    staged_candidates: DataFrame,
    staged_events: DataFrame,
    as_of: datetime,
    receipt: Receipt | None = None,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Append the candidates and all valid batches in one commit, and return the new events.

    Applications are not deduplicated, so pass a `receipt` if the input may be replayed. If `limits`
    is given, even as an empty mapping, the load is audited and may be rejected: see
    `append_audited`.
    """
    with store.transaction() as txn:
        load_candidates(txn, staged_candidates, as_of)
        events = _validated_events(txn, staged_events, as_of)
        if limits is None:
            return txn.events.append(events, receipt)
        return append_audited(txn, events, as_of, limits, receipt)


def preview_reload(
    store: Store, staged_candidates: DataFrame, staged_events: DataFrame
) -> DataFrame:
    """Return the effect `full_reload` would have on each application, without writing."""
    existing = store.read("hiring_events", "verification_log")
    return reloads.reload_effects(*existing, staged_candidates, staged_events)


def full_reload(
    store: Store,
    staged_candidates: DataFrame,
    staged_events: DataFrame,
    export_dir: str,
    as_of: datetime,
    limits: Mapping[str, float] | None = None,
    keep_seals: bool = False,
) -> DataFrame:
    """Overwrite the store with the staged data, and export the loaded offers as CSV.

    The audit log and snapshots are truncated. All four tables are committed atomically after the
    input is validated and written, so readers see either the old store or the new one.

    Raises `LoadRejectedError`, leaving those tables and the export unchanged, if the input exceeds
    one of the `limits`, or if `keep_seals` is set and a stored hash would be lost. In the latter
    case, the affected applications are written to `endangered_seals`.
    """
    staged = staged_candidates, staged_events
    with store.transaction() as txn:
        txn.initialise()
        if keep_seals:
            _check_no_seals_lost(txn, preview_reload(txn, *staged))
        for table in map(txn.table, STORE_TABLES):
            table.clear()
        # IDs restart at 1, so the auxiliary tables would reference the wrong rows.
        for auxiliary_table in map(txn.table, AUXILIARY_LAYOUTS):
            if auxiliary_table.exists():
                auxiliary_table.clear()
        events = append_event_batches(txn, *staged, as_of, limits=limits)
    return export_offer_events(events, txn.candidates.read(), export_dir)


def import_offer_csv(store: Store, lines: DataFrame) -> dict[str, DataFrame]:
    """Append valid records to `imported_offers` and raw invalid lines to `quarantined_lines`.

    Previous imports are preserved, and a line already imported with the same file name and line
    number is skipped. Returns both tables.
    """
    parsed = materialize(intake.parse_offer_lines(lines))
    outputs = {
        "imported_offers": parsed.filter("outcome = 'ok'").drop("line_text", "outcome"),
        "quarantined_lines": parsed.filter("outcome != 'ok'").selectExpr(
            "line_no", "file_name", "line_text", "outcome AS reason"
        ),
    }
    writes = {
        name: partial(store.add_missing, name, df) for name, df in outputs.items()
    }
    return run_in_parallel(store.spark, writes)


def consolidate_offer_exports(
    store: Store, lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Ingest other offices' exports, and return the verification results for the new offers.

    New candidates are inserted from their first complete record. Applications not already in the
    store are inserted and their seals verified. Candidates, applications and the log are committed
    atomically, so a retry after a failure neither skips nor repeats a verification. Lines that this
    load could not parse or did not accept are written to `skipped_lines` with a `reason`.
    """
    parsed = materialize(intake.parse_offer_lines(lines))
    records = parsed.filter("outcome = 'ok'").drop("outcome")
    with store.transaction() as txn:
        load_candidates(txn, records.withColumnRenamed("line_no", "row_no"), as_of)
        existing = txn.read("candidates", "hiring_events")
        classified = materialize(intake.with_skip_reason(records, *existing))
        accepted = classified.filter("reason IS NULL").fillna({"tamper_detected": 0})
        accepted = with_new_ids(
            accepted, "line_no", "event_id", txn.events.highest_id()
        )
        inserted = txn.events.append(_with_created_at(accepted, "hiring_events", as_of))
        checks = materialize(integrity.verify_offers(inserted))

        malformed = parsed.filter("outcome != 'ok'").withColumnRenamed(
            "outcome", "reason"
        )
        skipped = malformed.unionByName(classified.filter("reason IS NOT NULL")).select(
            "file_name", "line_no", "reason", "candidate_id", "job_id", "line_text"
        )
        writes = {
            "log": lambda: log_checks(txn, checks, as_of),
            "report": lambda: txn.table(SKIPPED_LINES).replace(skipped),
        }
        run_in_parallel(store.spark, writes)
    return checks


def _check_no_seals_lost(store: Store, effects: DataFrame) -> None:
    report = store.table(AT_RISK_SEALS)
    if num_at_risk := report.replace(effects.filter("seals_lost > 0")).count():
        raise LoadRejectedError(
            f"{num_at_risk} applications would lose a seal: {report.location}"
        )


def _validated_events(
    store: Store, staged_events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rows from valid batches with new IDs assigned, ready to append.

    Invalid batches are recorded in `rejected_batches`, and their violations in `rejected_rows`.
    """
    violations = intake.find_application_violations(
        staged_events, store.candidates.read()
    )
    violations = store.table("rejected_rows").replace(violations)
    rejected_batches = store.table("rejected_batches").replace(
        violations.groupBy("batch_id").agg(expr("count(*) AS faults"))
    )
    events_with_ids = with_new_ids(
        staged_events, "row_no", "event_id", store.events.highest_id()
    )
    valid_events = events_with_ids.join(rejected_batches, "batch_id", "left_anti")
    return _with_created_at(
        intake.cast_applications(valid_events), "hiring_events", as_of
    )


def _with_created_at(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    return df.withColumn("created_at", expr(time_literal(as_of))).select(
        *SCHEMAS[table].names
    )
