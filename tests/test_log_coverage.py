"""Tests for the incremental refresh of the seals covered by the audit log."""

from datetime import datetime, timedelta

from hireledger.operators.audit_log import covered_seals
from hireledger.plans import loading
from hireledger.plans.compaction import compact_store
from hireledger.plans.log_coverage import uncovered_log_entries, refresh_covered_seals
from hireledger.plans.verification import incremental_verification, verification_run
from hireledger.queries import AS_OF
from hireledger.sources.inputs import read_tables
from tests import by_hand
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, records
from tests.inspecting import plans_written


def assert_full_log_coverage(store):
    assert_same_rows(
        refresh_covered_seals(store), records(covered_seals(store.log.read()))
    )


def test_incremental_refresh_matches_full_recompute_with_backdated_runs(store):
    initial_count = refresh_covered_seals(store).count()
    verification_run(store, datetime(2001, 1, 1))
    assert_full_log_coverage(store)
    verification_run(store, AS_OF)
    compact_store(store)
    assert_full_log_coverage(store)
    assert store.covered_seals.read().count() > initial_count > 0


def test_incremental_verification_scans_only_new_log_ids(store):
    refresh_covered_seals(store)
    watermark = store.log.highest_id()
    new_entries = records(verification_run(store, AS_OF))
    assert_same_rows(uncovered_log_entries(store), new_entries)
    with plans_written() as plans:
        assert incremental_verification(store, AS_OF + timedelta(days=1)).count() == 0
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "/verification_log" in line
    ]
    assert scans and all(f"GreaterThan(log_id,{watermark})" in scan for scan in scans)


def test_refresh_without_new_entries_writes_nothing(store):
    refresh_covered_seals(store)
    with plans_written() as plans:
        refresh_covered_seals(store)
    assert plans == []


def test_refresh_resets_after_log_is_cleared_and_includes_non_positive_ids(
    spark, store
):
    refresh_covered_seals(store)
    store.log.clear()
    entry = {"candidate_id": "a", "job_id": "b", "expected_hash": "c", "result": "PASS"}
    store.log.append(
        make_dataframe(
            spark, "verification_log", [entry | {"log_id": n} for n in (0, -5)]
        )
    )
    assert [tuple(row) for row in refresh_covered_seals(store).collect()] == [
        ("a", "b", "c", -5)
    ]


def test_all_offers_are_reverified_after_full_reload(spark, store, awkward, tmp_path):
    intake = read_tables(spark, awkward, "candidate_intake", "event_intake")
    for _ in range(2):
        loading.full_reload(store, *intake, str(tmp_path / "export"), AS_OF)
        offer_count = len(by_hand.checks(records(store.events.read())))
        assert incremental_verification(store, AS_OF).count() == offer_count > 0
        assert refresh_covered_seals(store).count() > 0
