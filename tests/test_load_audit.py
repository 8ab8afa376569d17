"""Tests for auditing a load during its write and rejecting a load or reload before commit."""

import pytest
from hireledger.plans.load_audit import (
    REJECTED_LOADS,
    LoadRejectedError,
    Share,
    append_audited,
)
from hireledger.queries import AS_OF
from hireledger.sources.store import Store
from tests.building import application, make_dataframe
from tests.inspecting import plans_written


@pytest.fixture
def new_store(spark, tmp_path):
    return Store(spark, str(tmp_path / "new")).initialise()


def load(spark, row_count, undated):
    applications = [
        application(i, f"person-{i}", "2025-03-31") for i in range(row_count)
    ]
    for row in applications[:undated]:
        row["application_time"] = None
    return make_dataframe(spark, "hiring_events", applications)


def undated(table, *columns):
    return sorted(
        map(tuple, table.read().filter("fault = 'undated'").select(*columns).collect())
    )


@pytest.mark.parametrize(
    ("share", "usual", "limit", "verdict"),
    [
        (Share(57, 10_000), Share(), 0.57, "ok"),
        (Share(58, 10_000), Share(), 0.57, "over_limit"),
        (Share(1, 10**12), Share(), 0, "over_limit"),
        (Share(0, 0), Share(5, 100), 0, "ok"),
        (Share(0, 100), Share(0, 100), None, "ok"),
        (Share(1, 5), Share(50, 1000), None, "ok"),
        (Share(200, 1000), Share(50, 1000), 50, "unusual"),
        (Share(51 * 10**7, 10**10), Share(50 * 10**7, 10**10), None, "ok"),
    ],
)
def test_verdict_flags_exceeded_limit_or_significant_deviation(
    share, usual, limit, verdict
):
    assert share.verdict(usual, limit) == verdict


def test_audit_uses_previously_accepted_loads_as_baseline(spark, new_store):
    limits = {"undated": 50}
    append_audited(new_store, load(spark, 200, undated=4), AS_OF, limits)
    with pytest.raises(LoadRejectedError, match="90 of 100 rows are undated"):
        append_audited(new_store, load(spark, 100, undated=90), AS_OF, limits)
    with plans_written() as plans:
        append_audited(new_store, load(spark, 100, undated=30), AS_OF, limits)

    audit_columns = "pct", "usual_pct", "verdict"
    expected_audits = [(1, 2.0, None, "ok"), (2, 30.0, 2.0, "unusual")]
    assert undated(new_store.load_audits, "load", *audit_columns) == expected_audits
    assert undated(new_store.table(REJECTED_LOADS), *audit_columns) == [
        (90.0, 2.0, "over_limit")
    ]
    assert new_store.events.read().count() == 300
    assert len(plans) == 2 and not any("FileScan" in plan for plan in plans)


def test_limit_for_unknown_fault_type_raises_error(spark, new_store):
    with pytest.raises(ValueError, match="undatd"):
        append_audited(new_store, load(spark, 1, undated=0), AS_OF, {"undatd": 1})
