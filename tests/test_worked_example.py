"""Tests that check metrics for eight sample applications against hand-calculated values."""

from datetime import datetime

import pytest

from hireledger.operators import applications, distributions, kpis, quality
from tests.building import application, make_candidate, make_dataframe


@pytest.fixture(scope="module")
def events(spark):
    verified = {"verification_status": "verified", "tamper_detected": 0}
    tampered = {"verification_status": "tampered", "tamper_detected": 1}
    rows = [
        application(1, "c01", "2024-12-30 09:00", 24, 72, 84, 100, **verified),
        application(2, "c02", "2025-01-01 09:00", 48, 120, 144, 200, **tampered),
        application(3, "c03", "2025-01-05 23:00", 12, 36, 40, 41.25, **verified),
        application(
            4, "c04", "2025-01-06 00:00", 24, 48, 72, verification_status="not_signed"
        ),
        application(5, "c05", "2025-01-13 09:00", verification_status="pending"),
        application(6, "c06", "2025-01-07 09:00", -2, 30, 40, 70, **verified),
        application(7, "c07", "2025-01-08 09:00", None, -5, 20, 50),
        application(8, "c01", "2025-01-09 09:00", 0, 24, 48, 300, **verified),
    ]
    return make_dataframe(spark, "hiring_events", rows)


@pytest.fixture(scope="module")
def candidates(spark):
    ids_by_dept = {
        "Data": ("c01", "c02", "c07"),
        "Design": ("c03", "c06"),
        "Product": ("c04", "c05"),
    }
    rows = [
        make_candidate(id_, department=dept)
        for dept, ids in ids_by_dept.items()
        for id_ in ids
    ]
    return make_dataframe(spark, "candidates", rows)


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def test_kpi_summary_rounds_half_to_even(events):
    assert values(kpis.kpi_summary(events)) == [
        (8, 6, 4, 1, 75.0, 50.0, 126.9, 85.0, 41.2, 300.0)
    ]


def test_funnel_stage_count_can_exceed_previous_stage(events):
    assert [row.stage_count for row in kpis.hiring_funnel(events).collect()] == [
        8,
        6,
        7,
        7,
        6,
        4,
    ]


def test_weekly_trend_is_sorted_and_splits_at_year_boundary(events):
    assert values(kpis.weekly_trend(events)) == [
        ("2024-W53", 1, 1, 100.0),
        ("2025-W00", 2, 2, 120.6),
        ("2025-W01", 4, 3, 140.0),
        ("2025-W02", 1, 0, None),
    ]


def test_department_breakdown_sorts_by_time_to_hire_nulls_first(events, candidates):
    assert values(kpis.department_breakdown(events, candidates)) == [
        ("Product", 2, 0, None),
        ("Design", 2, 2, 55.6),
        ("Data", 4, 4, 162.5),
    ]


def test_quality_checks(events, candidates):
    assert values(quality.status_share(events))[:2] == [
        ("verified", 4, 50.0),
        (None, 1, 12.5),
    ]
    null_counts = [row.null_count for row in quality.null_profile(events).collect()]
    assert null_counts == [0, 2, 1, 1, 2, 8, 1]
    assert values(quality.duplicate_candidates(events)) == [("c01", 2)]
    assert values(quality.stage_order_violations(events), "event_id") == [(6,)]
    time_to_hire_df = applications.time_to_hire(events, candidates)
    assert applications.complete_stage_durations(time_to_hire_df).count() == 5


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2025-01-13 08:00", (-1.0, "FRESH")),
        ("2025-01-13 09:00", (0.0, "FRESH")),
        ("2025-01-15 08:56:59", (47.9, "FRESH")),
        ("2025-01-15 08:57", (48.0, "STALE")),
        ("2025-01-15 14:30+05:30", (48.0, "STALE")),
    ],
)
def test_freshness_status_uses_rounded_age(events, as_of, expected):
    freshness_df = quality.data_freshness(events, datetime.fromisoformat(as_of))
    assert values(freshness_df, "hours_since", "status") == [expected]


def test_kpi_alerts_accepts_custom_rules(events):
    rules = [
        kpis.AlertRule("median_tth_hours", ">=", 85),
        kpis.AlertRule("signed_pct", "<", 75),
    ]
    assert values(kpis.kpi_alerts(events, datetime(2025, 2, 1), rules)) == [
        ("median_tth_hours", 85.0, 85.0, True),
        ("signed_pct", 75.0, 75.0, False),
    ]


def test_histogram_expands_range_for_single_value(events):
    assert values(
        distributions.tth_histogram(events.filter("event_id = 1"), bins=2)
    ) == [
        (1, 99.5, 100.0, 0, 100.0, 100.0),
        (2, 100.0, 100.5, 1, 100.0, 100.0),
    ]
