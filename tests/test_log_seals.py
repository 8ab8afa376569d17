"""Tests for audit log seals, using synthetic log entries and simulated tampering."""

from datetime import date, datetime

import pytest

from hireledger.operators.log_seals import SEGMENT_BITS, segment_seals
from hireledger.plans import compaction
from hireledger.plans.log_sealing import audit_log_seals, seal_log
from hireledger.sources.store import Store
from hireledger.sources.table import Table, period_of
from tests.building import make_dataframe
from tests.comparing import records
from tests.inspecting import unreadable


def make_march_date(day):
    return day and date(2025, 3, day)


def entry(log_id, day, **overrides):
    timestamp = day and datetime(2025, 3, day, 23, 59, 59)
    keys = {
        "log_id": log_id,
        "candidate_id": "ann",
        "job_id": "JOB-1",
        "verified_at": timestamp,
    }
    return keys | {"result": "FAIL"} | overrides


def findings(store, seals, *date_range):
    audit_rows = records(audit_log_seals(store, seals, *date_range))
    return {
        (row["day"] and row["day"].day, row["segment"]): row["finding"]
        for row in audit_rows
    }


@pytest.fixture
def logged(spark, tmp_path):
    """Return a store with one undated log entry and two entries per day for March 1-5."""
    store = Store(spark, str(tmp_path / "logged")).initialise()
    entries = [entry(log_id, (log_id + 1) // 2 or None) for log_id in range(11)]
    store.log.append(make_dataframe(spark, "verification_log", entries))
    return store


@pytest.fixture
def seals(spark, tmp_path):
    return Table(spark, str(tmp_path / "vault" / "seals"))


def test_audit_detects_all_tampering_types_even_after_resealing(spark, logged, seals):
    seal_log(logged, seals, make_march_date(7))
    unchanged = [
        row for row in records(logged.log.read()) if row["log_id"] not in (1, 3, 5, 6)
    ]
    forged = [
        entry(1, 1, result="PASS"),
        entry(7, 4),
        entry(20, 6),
        entry(2**SEGMENT_BITS, None),
    ]
    logged.log.replace(
        make_dataframe(spark, "verification_log", [*unchanged, *forged, entry(21, 7)])
    )
    expected = {
        (None, 0): "intact",
        (None, 1): "backdated",
        (1, 0): "altered",
        (2, 0): "shrunk",
        (3, 0): "missing",
        (4, 0): "grown",
        (5, 0): "intact",
        (6, 0): "backdated",
        (7, 0): "open",
    }
    assert findings(logged, seals) == expected
    seal_log(logged, seals, make_march_date(8))
    assert findings(logged, seals) == expected | {(7, 0): "intact"}


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    value_pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("-", None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    log_dfs = [
        make_dataframe(spark, "verification_log", [entry(1, 1, result=r, notes=n)])
        for r, n in value_pairs
    ]
    assert len({segment_seals(log_df).first().digest for log_df in log_dfs}) == len(
        value_pairs
    )


def test_incremental_sealing_and_audits_prune_partitions(logged, seals):
    def seal_new_days(today):
        return {
            row["day"]
            for row in records(seal_log(logged, seals, make_march_date(today)))
        }

    assert seal_new_days(3) == {None, make_march_date(1), make_march_date(2)}
    with unreadable(
        f for f in logged.log.current().folders if period_of(f) != make_march_date(3)
    ):
        assert [seal_new_days(today) for today in (4, 4, 2)] == [
            {make_march_date(3)},
            set(),
            set(),
        ]
        assert findings(logged, seals, make_march_date(3), make_march_date(3)) == {
            (3, 0): "intact"
        }


def test_compaction_preserves_seals(store, seals):
    seal_log(store, seals, date.max)
    compaction.fit_partition_grain(store.log, "day")
    audit_rows = records(audit_log_seals(store, seals))
    assert {row["finding"] for row in audit_rows} == {"intact"}
    assert sum(row["sealed_entries"] for row in audit_rows) == store.log.read().count()
