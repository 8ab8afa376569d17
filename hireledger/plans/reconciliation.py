"""Jobs that correct stored offer labels.

A correction overwrites an offer's previous labels, which may themselves be evidence. Each one is
therefore recorded in `label_changes` in the same commit, and can be rolled back from there.

All jobs rewrite only the partitions that contain changed rows. If another job modifies the
applications concurrently, they fail instead of overwriting its changes.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hireledger.functions.times import time_literal, utc_now
from hireledger.operators import integrity, labels
from hireledger.sources.markers import Receipt
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store

_RUNS = "label-runs"


def reconcile_status(
    store: Store,
    first_day: date | None = None,
    last_day: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Re-verify offers, update their stored labels to match, and return the changed rows.

    `first_day` and `last_day` restrict the check to applications loaded in that inclusive date
    range. All other partitions are pruned.
    """
    with store.transaction() as txn:
        corrections = integrity.status_corrections(
            txn.events.read_days(first_day, last_day)
        )
        return _relabel(txn, corrections, as_of)


def reconcile_logged(
    store: Store,
    first_day: date | None = None,
    last_day: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reconcile only offers whose labels conflict with checks logged in an inclusive date range.

    The log only selects which offers to re-verify, so a stale PASS never clears a label.
    Payloads are read only from the partitions that contain a selected offer.
    """
    with store.transaction() as txn:
        log = txn.log.read_days(first_day, last_day)
        mismatched = materialize(labels.labels_behind_log(txn.events.read(), log))
        offers = txn.events.read_near(mismatched).join(
            mismatched, "event_id", "left_semi"
        )
        return _relabel(txn, integrity.status_corrections(offers), as_of)


def restore_labels(store: Store, run: int, as_of: datetime | None = None) -> DataFrame:
    """Roll back the label changes recorded for `run`, and return the changed rows.

    Offers whose labels or hash differ from what that run left are skipped. The rollback is
    recorded as a new run, so the change log retains the full history.
    """
    with store.transaction() as txn:
        if not 1 <= run <= last_run(txn):
            raise ValueError(f"{txn.label_changes.location} has no run {run}")
        changes = txn.label_changes.read().filter(col("run") == run)
        return _relabel(
            txn,
            labels.build_rollback_corrections(txn.events.read_near(changes), changes),
            as_of,
        )


def last_run(store: Store) -> int:
    """Return the 1-based number of the latest run that changed a label, or 0 if there is none."""
    return store.label_changes.current().receipts.get(_RUNS, 0)


def _relabel(store: Store, corrections: DataFrame, as_of: datetime | None) -> DataFrame:
    corrections = materialize(corrections)
    run = last_run(store) + 1
    metadata_exprs = (
        f"{run}L AS run",
        f"{time_literal(as_of or utc_now())} AS changed_at",
    )
    entries = labels.label_changes(corrections).selectExpr(*metadata_exprs, "*")
    change_log = store.label_changes.declare(entries.schema)
    if not entries.isEmpty():
        change_log.append(entries, Receipt(_RUNS, run))
    return store.events.upsert(corrections, ["event_id"])
