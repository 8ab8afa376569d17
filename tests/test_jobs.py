"""Tests for persisted job output, including after failures and reruns."""

import json
from datetime import date
from unittest import mock

import pytest

from hireledger.domain import MILESTONES
from hireledger.operators import applications, integrity
from hireledger.plans import (
    full_run,
    maintenance,
    metrics,
    quality,
    reports,
    verification,
)
from hireledger.queries import AS_OF, all_queries, plain_sql
from hireledger.sources.dictionary import default_dictionary
from hireledger.sources.files import Location
from hireledger.sources.inputs import read_table, read_tables
from hireledger.sources.store import Store
from tests import by_hand
from tests.building import application, make_candidate, make_dataframe
from tests.comparing import (
    assert_same_rows,
    read_csv_records,
    records,
    run_duckdb_query,
    read_parquet_records,
)

QUERIES, SQL = all_queries(), plain_sql()


def run_reference_sql(data_dir, query_name):
    return run_duckdb_query(data_dir, SQL[query_name])


@pytest.mark.usefixtures("tiny_tasks")
def test_incremental_verification_is_idempotent(store):
    initial_count = store.log.read().count()
    checked_count = verification.incremental_verification(store, AS_OF).count()
    assert verification.incremental_verification(store, AS_OF).count() == 0
    assert store.log.read().count() == initial_count + checked_count > initial_count


def test_drafts_are_sealed_with_valid_hashes_or_reported_as_unsealable(
    spark, store, awkward
):
    drafts_df = read_table(spark, awkward, "offer_drafts")
    outputs = verification.seal_drafts(store, drafts_df)
    draft_ids = [row.draft_id for df in outputs.values() for row in df.collect()]
    assert sorted(draft_ids) == sorted(row.draft_id for row in drafts_df.collect())
    checked_df = integrity.with_hash_check(outputs["sealed_offers"])
    assert {row.result for row in checked_df.collect()} == {"PASS"}
    assert outputs["unsealable_drafts"].select("obstacle").distinct().count() == 5


def test_sealing_overlapping_batches_preserves_existing_seals(spark, store, awkward):
    drafts_df = read_table(spark, awkward, "offer_drafts")
    verification.seal_drafts(store, drafts_df.filter("pmod(hash(draft_id), 3) != 0"))
    outputs = verification.seal_drafts(
        store, drafts_df.filter("pmod(hash(draft_id), 3) != 1")
    )
    single_batch_df = QUERIES["seal_offers"](spark, awkward)
    assert_same_rows(
        outputs["sealed_offers"].select(single_batch_df.columns),
        records(single_batch_df),
    )


def get_application_key(row):
    return row["candidate_id"], row["job_id"]


def get_expected_draft_outcomes(data_dir):
    titles = {
        r["candidate_id"]: r["job_title"]
        for r in read_parquet_records(data_dir, "candidates")
    }
    events = sorted(
        read_parquet_records(data_dir, "hiring_events"), key=lambda row: row["event_id"]
    )
    targets = {get_application_key(row): row for row in events}
    updated_event_ids = set()
    drafts = read_parquet_records(data_dir, "offer_drafts")
    for draft in sorted(
        drafts, key=lambda d: (d["offer_signed_time"] is None, -d["draft_id"])
    ):
        required_values = (
            draft["job_id"],
            draft["salary_inr"],
            draft["offer_generated_time"],
        )
        target = targets.get(get_application_key(draft))
        row = dict.fromkeys(["event_id", *integrity.OFFER_COLUMNS])
        if None in required_values or draft["candidate_id"] not in titles:
            outcome = "unusable"
        elif target is None:
            outcome = "no_application"
        elif (target["offer_signed_time"], target["offer_hash"]) != (None, None):
            outcome = "locked"
        elif target["event_id"] in updated_event_ids:
            outcome = "superseded"
        else:
            updated_event_ids.add(target["event_id"])
            outcome = "recorded"
            signed_at = draft["offer_signed_time"]
            terms = dict(
                zip(["candidate_id", "job_id"], get_application_key(draft))
            ) | {
                "job_title": titles[draft["candidate_id"]],
                "salary_inr": draft["salary_inr"],
                "offer_date": draft["offer_generated_time"].isoformat(),
                "issuer": "EXAMPLE-HR",
            }
            offer_hash, status = (
                (by_hand.compute_seal(terms), "verified")
                if signed_at
                else (None, "not_signed")
            )
            offer = (
                draft["offer_generated_time"],
                signed_at,
                json.dumps(terms),
                offer_hash,
                status,
            )
            row = dict(zip(row, [target["event_id"], *offer]))
        yield {"draft_id": draft["draft_id"], "outcome": outcome} | row


def test_record_offers(spark, data_dir):
    assert_same_rows(
        QUERIES["record_offers"](spark, data_dir), get_expected_draft_outcomes(data_dir)
    )


def get_expected_cases(data_dir):
    candidates = {
        row["candidate_id"]: row for row in read_parquet_records(data_dir, "candidates")
    }
    log = read_parquet_records(data_dir, "verification_log")
    for row in read_parquet_records(data_dir, "hiring_events"):
        actual_hash = by_hand.compute_seal(by_hand.parse_payload(row["offer_payload"]))
        check_failed = any(check["result"] == "FAIL" for check in by_hand.checks([row]))
        if not check_failed and row["tamper_detected"] != 1:
            continue
        audit_trail = [
            entry
            for entry in log
            if get_application_key(entry) == get_application_key(row)
        ]
        pass_times = [
            e["verified_at"]
            for e in audit_trail
            if e["result"] == "PASS" and e["verified_at"]
        ]
        yield by_hand.columns([row], "event_id", "candidate_id", "job_id")[0] | {
            **{
                key: candidates.get(row["candidate_id"], {}).get(key)
                for key in ("name", "department")
            },
            "reason": (
                ("altered" if actual_hash else "unreadable")
                if check_failed
                else "flagged"
            ),
            "offer_hash": row["offer_hash"],
            "actual_hash": actual_hash,
            "offer_payload": row["offer_payload"],
            "trail_rows": len(audit_trail),
            "last_pass_at": max(pass_times, default=None),
            "frozen_at": AS_OF,
        }


def test_escalate_tampered_offers(spark, data_dir):
    assert_same_rows(
        QUERIES["escalate_tampered_offers"](spark, data_dir),
        get_expected_cases(data_dir),
    )


def test_deduplication_preserves_id_high_water_mark(spark, store):
    duplicates = [
        application(1, "ann", "2025-01-01", 5),
        application(2, "ann", "2025-01-01"),
    ]
    store.events.replace(make_dataframe(spark, "hiring_events", duplicates))
    maintenance.dedupe_applications(store)
    assert (store.events.read().first().event_id, store.events.highest_id()) == (1, 2)


def test_backfill_overwrites_only_its_date_range(store, awkward):
    metrics.backfill_kpi_snapshots(store, date(2024, 10, 1), date(2025, 1, 31))
    metrics.backfill_kpi_snapshots(store, date(2025, 1, 1), date(2025, 3, 31))
    with pytest.raises(ValueError, match="before it starts"):
        metrics.backfill_kpi_snapshots(store, date(2025, 3, 31), date(2025, 1, 1))
    assert_same_rows(
        store.table("daily_kpis").read(),
        run_reference_sql(awkward, "backfill_kpi_snapshots"),
    )


def test_each_metrics_run_appends_snapshot_and_overwrites_exports(
    spark, store, tmp_path
):
    initial_count = store.snapshots.read().count()
    for _ in range(2):
        outputs = metrics.metrics_job(
            store, default_dictionary(spark), str(tmp_path), AS_OF
        )
    assert (
        store.snapshots.read().select("snapshot_id").distinct().count()
        == initial_count + 2
    )
    assert outputs["metric_dictionary"].count() == 7

    application_times = [
        row["application_time"]
        for row in read_csv_records(tmp_path / "time_to_hire_export")
    ]
    assert application_times == sorted(application_times)
    time_to_hire_df = applications.time_to_hire(
        store.events.read(), store.candidates.read()
    )
    assert len(application_times) == time_to_hire_df.count()


def test_quality_report(spark, data_dir, tmp_path):
    events = read_parquet_records(data_dir, "hiring_events")
    checked_rows = by_hand.checks(events)
    nullable_columns = (*MILESTONES, "offer_hash")
    is_stale = run_reference_sql(data_dir, "data_freshness")[0]["status"] == "STALE"
    issue_counts = {
        "nulls": sum(row[name] is None for row in events for name in nullable_columns),
        "duplicates": len(run_reference_sql(data_dir, "duplicate_candidates")),
        "timestamp_ordering": len(
            run_reference_sql(data_dir, "stage_order_violations")
        ),
        "tamper_summary": sum(
            row["verification_status"] == "tampered" for row in events
        ),
        "hash_verification": sum(row["result"] == "FAIL" for row in checked_rows),
    }
    expected = {
        (name, count, "WARNING" if count else "OK")
        for name, count in issue_counts.items()
    }
    expected.add(("freshness", 1, "STALE") if is_stale else ("freshness", 0, "FRESH"))

    store = Store.copy_of(spark, data_dir, location=str(tmp_path))
    initial_log_count = store.log.read().count()
    assert set(map(tuple, quality.quality_report(store, AS_OF).collect())) == expected
    assert store.log.read().count() == initial_log_count + len(checked_rows)
    query_by_check = {
        "nulls": "null_profile",
        "duplicates": "duplicate_candidates",
        "timestamp_ordering": "stage_order_violations",
        "freshness": "data_freshness",
        "tamper_summary": "status_share",
    }
    for check, query in query_by_check.items():
        assert_same_rows(
            store.table(f"quality/{check}").read(), run_reference_sql(data_dir, query)
        )


def test_published_exports_keep_duplicate_ids_and_count_unknown_candidates(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store")).initialise()
    candidates = [
        make_candidate("ann"),
        make_candidate("ann", name=None),
        make_candidate("bo"),
        make_candidate(None),
    ]
    candidate_ids = ["bo", "ann", "ann", "unknown", None]
    events = [
        application(i // 2, candidate_id, f"2025-01-0{9 - i}", 1)
        for i, candidate_id in enumerate(candidate_ids)
    ]
    store.candidates.append(make_dataframe(spark, "candidates", candidates))
    store.events.append(make_dataframe(spark, "hiring_events", events))
    exports = reports.publish_exports(
        store, default_dictionary(spark), str(tmp_path / "shared")
    )
    assert tuple(exports) == reports.EXPORTS
    assert exports["metrics_summary"].first().total_candidates == len(events)

    tables = store.read("hiring_events", "candidates")
    standalone_dir = str(tmp_path / "alone")
    offers_df = reports.export_offer_events(*tables, standalone_dir)
    time_to_hire_df = reports.export_time_to_hire(*tables, standalone_dir)
    assert_same_rows(exports["offer_events"], records(offers_df))
    assert_same_rows(exports["time_to_hire_export"], records(time_to_hire_df))
    csv_rows = read_csv_records(tmp_path / "shared" / "time_to_hire_export")
    assert [row["application_time"][9] for row in csv_rows] == ["7", "7", "8", "8", "9"]


DASHBOARD = {
    "kpis": "kpi_summary",
    "freshness": "data_freshness",
    "funnel": "hiring_funnel",
    "weekly": "weekly_trend",
    "statuses": "status_share",
    "detail": "time_to_hire",
    "departments": "department_breakdown",
    "hires": "hire_points",
    "stage_durations": "complete_stage_durations",
    "roster": "signed_offer_roster",
    "recent_log": "recent_verifications",
}


def test_empty_dashboard_tables_are_still_written(spark, empty):
    expected = dict.fromkeys([*DASHBOARD, "dictionary"], 0)
    expected |= {"kpis": 1, "freshness": 1, "funnel": 6}
    assert dict(QUERIES["dashboard_refresh"](spark, empty).collect()) == expected


def get_expected_uninterrupted_run(data_dir):
    candidates = by_hand.get_first_registrations(
        read_parquet_records(data_dir, "candidate_intake")
    )
    events = by_hand.get_expected_loaded_events(
        read_parquet_records(data_dir, "event_intake"), set(candidates)
    )
    results = [row["result"] for row in by_hand.checks(events)]
    return {
        "candidate_rows": len(candidates),
        "event_rows": len(events),
        "signed_rows": sum(row["offer_signed_time"] is not None for row in events),
        "snapshot_rows": 1,
        "log_rows": len(results),
        "failed_rows": results.count("FAIL"),
        "exported_rows": len(events),
    }


def test_end_to_end_run(spark, sample):
    assert_same_rows(
        QUERIES["end_to_end_run"](spark, sample),
        [get_expected_uninterrupted_run(sample)],
    )


def test_rerun_after_marker_write_failure_appends_exactly_once(
    spark, awkward, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    report_dir = str(tmp_path / "report")
    inputs = read_tables(
        spark, awkward, "candidate_intake", "event_intake", "metric_dictionary"
    )
    original_create_text = Location.create_text
    markers_to_fail = {"metrics", "quality"}

    def fail_marker_write_once(location, name, text):
        if name in markers_to_fail:
            markers_to_fail.remove(name)
            raise RuntimeError("simulated stop")
        original_create_text(location, name, text)

    def run_pipeline():
        return full_run.run_all(store, *inputs, report_dir, AS_OF, "nightly")

    with mock.patch.object(Location, "create_text", fail_marker_write_once):
        for _ in range(2):
            with pytest.raises(RuntimeError, match="simulated stop"):
                run_pipeline()
    assert run_pipeline() == ["quality", "export"]
    assert run_pipeline() == []
    assert_same_rows(
        full_run.run_summary(store, report_dir),
        [get_expected_uninterrupted_run(awkward)],
    )
