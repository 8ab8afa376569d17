"""Incrementally track which seals the audit log covers, avoiding a full scan.

The log grows by one row per offer per run, while `covered_seals` has one row per seal ever checked.
Log IDs increase monotonically, so the table stores a high-water mark and reads only the entries
above it. Parquet statistics then let the scan skip all earlier row groups.
"""

from pyspark.sql import DataFrame

from hireledger.operators import audit_log
from hireledger.sources.markers import Receipt
from hireledger.sources.store import Store

_LOG_IDS = "log-ids"


def refresh_covered_seals(store: Store) -> DataFrame:
    """Append the seals newly covered by the log, and return all covered seals.

    New rows are appended in the same commit as the log ID high-water mark, so retries create no
    duplicates and backdated entries are still processed.
    """
    with store.transaction() as txn:
        table = txn.covered_seals
        max_log_id = txn.log.highest_id()
        if (last_id_covered(txn) or 0) > max_log_id:
            # The log was reset, so the coverage from the previous log is stale.
            table.clear()
        seals = audit_log.covered_seals(uncovered_log_entries(txn))
        new_seals = seals.join(
            table.declare(seals.schema).read(), audit_log.SEAL_KEY, "left_anti"
        )
        table.append(new_seals, Receipt(_LOG_IDS, max_log_id))
    return store.covered_seals.read()


def last_id_covered(store: Store) -> int | None:
    """Return the maximum log ID at the last refresh, or None if there has been no refresh."""
    return store.covered_seals.current().receipts.get(_LOG_IDS)


def uncovered_log_entries(store: Store) -> DataFrame:
    """Return the log entries not yet processed by a refresh."""
    log = store.log.read()
    last_id = last_id_covered(store)
    return log if last_id is None else log.filter(f"log_id > {last_id}L")
