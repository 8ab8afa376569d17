"""Jobs that seal completed days of the audit log and verify the log against those seals.

Seals are stored in a separate table, which should not be writable by the store's writers.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from hireledger.operators.log_seals import seal_findings, segment_seals
from hireledger.sources.markers import Receipt, Version
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.store import Store
from hireledger.sources.table import Table

_SEALED_DAYS = "sealed-days"
_BY_YEAR = TimePartitioning("day", "year")


def seal_log(store: Store, seals: Table, today: date) -> DataFrame:
    """Seal all unsealed days before `today`, and return the new seals.

    Only those days' partitions are read. A day is never resealed, even if it had no entries, so a
    later run cannot mask tampering. The first run also seals entries with a null timestamp.
    """
    sealed_until = _sealed_until(seals.current())
    yesterday = today - timedelta(1)
    if sealed_until:
        entries = store.log.read_days(sealed_until + timedelta(1), yesterday)
    else:
        entries = store.log.read().filter(
            f"(DATE(verified_at) >= DATE'{today}') IS NOT TRUE"
        )
    new_seals = segment_seals(entries)
    version = seals.declare(new_seals.schema, _BY_YEAR).current()
    if _sealed_until(version) != sealed_until:
        raise FileExistsError(f"{seals.name} has been changed by another writer")
    if version.has(receipt := Receipt(_SEALED_DAYS, yesterday.toordinal())):
        return seals.read(version).limit(0)
    return seals.swap(version, [], new_seals, receipt)


def audit_log_seals(
    store: Store,
    seals: Table,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return `seal_findings` for the whole log, or for partitions in an inclusive date range."""
    version = seals.current()
    if not (sealed_until := _sealed_until(version)):
        raise FileNotFoundError(f"no seals at {seals.location}")
    stored_seals = _BY_YEAR.within(seals.read(version), first_day, last_day)
    return seal_findings(
        store.log.read_days(first_day, last_day), stored_seals, sealed_until
    )


def _sealed_until(version: Version) -> date | None:
    day_ordinal = version.receipts.get(_SEALED_DAYS)
    return date.fromordinal(day_ordinal) if day_ordinal else None
