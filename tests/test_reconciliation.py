"""Tests for label reconciliation: planning, the audit trail, rollback and log-driven runs."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from hireledger.plans import loading, reconciliation, verification
from hireledger.queries import AS_OF, integrity
from hireledger.sources.inputs import read_tables
from hireledger.sources.store import Store
from hireledger.sources.table import period_of
from tests import by_hand
from tests.building import application, make_dataframe
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.inspecting import plans_written

WEEKS = [date(2025, 1, 6) + timedelta(weeks=offset) for offset in range(3)]


def compute_expected_changes(events):
    for row in by_hand.checks(events):
        passed = row["result"] == "PASS"
        before = row["verification_status"], row["tamper_detected"]
        after = ("verified", before[1]) if passed else ("tampered", 1)
        if after != before:
            yield {
                "run": 1,
                "changed_at": AS_OF,
                **by_hand.columns(
                    [row], "event_id", "candidate_id", "job_id", "created_at"
                )[0],
                **dict(zip(("previous_status", "previous_flag"), before)),
                **dict(zip(("verification_status", "tamper_detected"), after)),
                "offer_hash": row["offer_hash"],
                "reason": (
                    "intact"
                    if passed
                    else "altered" if row["actual_hash"] else "unreadable"
                ),
            }


def offer(index, status, payload="{}"):
    """Build an offer sealed with the hash of an empty payload and loaded in `WEEKS[index]`."""
    return application(index, f"person-{index}", "2025-01-01", 1, 2, 3, 4) | {
        "offer_hash": by_hand.compute_seal({}),
        "offer_payload": payload,
        "verification_status": status,
        "created_at": datetime.fromordinal(WEEKS[index].toordinal()),
    }


def statuses(store):
    return [
        row.verification_status
        for row in store.events.read().orderBy("event_id").collect()
    ]


@pytest.fixture
def pending(spark, tmp_path):
    store = Store(spark, str(tmp_path / "pending")).initialise()
    store.events.append(
        make_dataframe(spark, "hiring_events", [offer(n, "pending") for n in range(3)])
    )
    return store


def test_audit_trail_records_every_change_with_reason(spark, data_dir):
    expected = compute_expected_changes(read_parquet_records(data_dir, "hiring_events"))
    assert_same_rows(integrity.label_changes(spark, data_dir), expected)


def test_reconciliation_plan_counts_changes_per_week(spark, data_dir):
    rows_by_week = defaultdict(list)
    for row in read_parquet_records(data_dir, "hiring_events"):
        loaded_at = row["created_at"]
        rows_by_week[
            loaded_at and loaded_at.date() - timedelta(loaded_at.weekday())
        ].append(row)

    def build_expected_row(week, rows):
        changes = [
            (c["verification_status"], c["previous_status"])
            for c in compute_expected_changes(rows)
        ]
        new_status_counts = Counter(status for status, _ in changes)
        return {
            "load_week": week,
            "checked": len(by_hand.checks(rows)),
            "to_verified": new_status_counts["verified"],
            "cleared": changes.count(("verified", "tampered")),
            "to_tampered": new_status_counts["tampered"],
            "rows_rewritten": len(rows) if changes else 0,
        }

    expected = [build_expected_row(*group) for group in rows_by_week.items()]
    assert_same_rows(integrity.reconciliation_plan(spark, data_dir), expected)


def test_adopted_table_is_partitioned_and_reconciled_in_one_write(store, awkward):
    with plans_written() as plans:
        reconciliation.reconcile_status(store)
    version = store.events.current()
    events = read_parquet_records(awkward, "hiring_events")
    assert sum("REBALANCE" in plan for plan in plans) == 1 and all(
        map(period_of, version.folders)
    )
    assert version.highest_id == max(row["event_id"] for row in events)


def test_adopted_table_without_corrections_is_not_rewritten(store):
    initial_version = store.events.current()
    assert reconciliation.reconcile_status(store, first_day=date(2099, 1, 1)).isEmpty()
    assert (
        store.events.current() == initial_version
        and reconciliation.last_run(store) == 0
    )


def test_rollback_restores_original_rows(store, awkward):
    change_count = reconciliation.reconcile_status(store).count()
    assert reconciliation.restore_labels(store, run=1).count() == change_count > 0
    assert_same_rows(
        store.events.read(), read_parquet_records(awkward, "hiring_events")
    )
    assert (
        store.label_changes.read().filter("run = 2 AND reason = 'restored'").count()
        == change_count
    )
    assert reconciliation.restore_labels(store, run=1).isEmpty()
    with pytest.raises(ValueError, match="no run 3"):
        reconciliation.restore_labels(store, run=3)


def test_reconcile_logged_selects_offers_from_log_and_reverifies_them(spark, pending):
    verification.verification_run(pending, datetime(2025, 2, 1), last_day=WEEKS[0])
    verification.verification_run(pending, datetime(2025, 2, 2), first_day=WEEKS[1])
    tampered_df = make_dataframe(
        spark, "hiring_events", [offer(2, "pending", payload="[]")]
    )
    pending.events.upsert(tampered_df, ["event_id"])
    with plans_written() as plans:
        reconciliation.reconcile_logged(pending, first_day=date(2025, 2, 2))
    assert statuses(pending) == ["pending", "verified", "tampered"]
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "/hiring_events/" in line
    ]
    week_filters = [
        re.search(r" IN \((.*?)\)", scan)[1]
        for scan in scans
        if "offer_payload" in scan
    ]
    assert {week for in_list in week_filters for week in in_list.split(",")} == {
        *map(str, WEEKS[1:])
    }


def test_full_reload_clears_audit_trail_because_ids_restart(
    spark, pending, empty, tmp_path
):
    reconciliation.reconcile_status(pending)
    intake = read_tables(spark, empty, "candidate_intake", "event_intake")
    loading.full_reload(pending, *intake, str(tmp_path / "out"), AS_OF)
    assert (
        records(pending.label_changes.read()) == []
        and reconciliation.last_run(pending) == 0
    )
