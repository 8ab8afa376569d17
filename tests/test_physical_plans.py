"""Tests for physical plans when no table is small enough to broadcast."""

import re
from unittest import mock

import pytest

from hireledger.plans.quality import quality_report
from hireledger.plans.reports import publish_exports, report_bundle
from hireledger.plans.reconciliation import reconcile_status
from hireledger.plans.verification import verification_run
from hireledger.queries import AS_OF, all_queries
from hireledger.scaling.numbering import with_new_ids
from hireledger.sources.dictionary import default_dictionary
from hireledger.sources.exports import publish_csv
from tests.inspecting import get_plan_text, plans_written
from tests.settings import NO_BROADCAST, with_settings

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name, *columns):
        QUERIES[name](spark, sample).selectExpr(*columns or "*").explain()
        return capsys.readouterr().out

    with with_settings(
        spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield explain


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def scans_of_events(plan):
    return len(re.findall(r"FileScan parquet .*/hiring_events", plan))


def test_verification_scans_standard_payloads_without_python_udf(plan_of):
    plan = plan_of("verify_offers")
    standard_plan, fallback_plan = plan.split("\n+- ")
    assert "Exchange" not in plan and "Python" not in standard_plan
    assert (
        standard_plan.count("regexp_replace")
        == fallback_plan.count("ArrowEvalPython")
        == 1
    )
    assert re.search(
        r"ArrowEvalPython.*Filter [^\n]*NOT RLIKE\(offer_payload", fallback_plan, re.S
    )
    pushdown_pattern = (
        r"PushedFilters: .*IsNotNull\(offer_signed_time\), IsNotNull\(offer_hash\)"
    )
    assert re.search(pushdown_pattern, standard_plan) and re.search(
        pushdown_pattern, fallback_plan
    )


def test_failed_verifications_reads_each_payload_once_in_one_filtered_scan(plan_of):
    with plans_written() as plans:
        result_plan = plan_of("failed_verifications")
    (filter_plan,) = plans
    assert (
        scans_of_events(filter_plan + result_plan)
        == filter_plan.count("regexp_replace")
        == 1
    )
    assert "Exchange" not in filter_plan + result_plan and "Python" not in filter_plan
    assert (
        "PushedFilters: [IsNotNull(offer_signed_time), IsNotNull(offer_hash)]"
        in filter_plan
    )


def test_verification_has_no_shuffle_or_join_after_update(spark, store):
    assert reconcile_status(store).count() > 0
    plan = get_plan_text(QUERIES["verify_offers"](spark, store.location))
    assert not re.search("Exchange|Join", plan) and plan.count("FileScan") == 2


def test_verification_id_range_scan_prunes_payload_column(store):
    with mock.patch(
        "hireledger.plans.verification.with_new_ids", wraps=with_new_ids
    ) as ids_spy:
        verification_run(store, AS_OF)
    plan = get_plan_text(
        ids_spy.call_args.args[0].selectExpr("min(event_id)", "max(event_id)")
    )
    assert get_scanned_columns(plan) == [
        {"event_id", "offer_signed_time", "offer_hash"}
    ]


def test_report_scans_events_twice_and_aggregates_with_grouping_sets(
    spark, store, tmp_path
):
    with plans_written() as plans:
        report_bundle(store, default_dictionary(spark), str(tmp_path))
    join_plan, agg_plan = sorted(
        filter(scans_of_events, plans), key=lambda plan: "Expand" in plan
    )
    assert scans_of_events(join_plan) == scans_of_events(agg_plan) == 1
    assert "Join" in join_plan and "Expand" in agg_plan


def test_exports_share_one_cached_join_and_unpersist_it(spark, store, tmp_path):
    plans = []

    def capture_plan_and_publish(df, *args, **kwargs):
        plans.append(get_plan_text(df))
        return publish_csv(df, *args, **kwargs)

    with with_settings(spark, NO_BROADCAST), plans_written() as write_plans:
        with mock.patch(
            "hireledger.plans.reports.publish_csv", capture_plan_and_publish
        ):
            publish_exports(store, default_dictionary(spark), str(tmp_path))
    join_plans = [
        plan.partition("InMemoryRelation") for plan in plans if "Join" in plan
    ]
    assert len(write_plans) == 4 and len(join_plans) == 2
    assert all(
        "Join" not in uncached and "StorageLevel(disk, 1" in cached
        for uncached, _, cached in join_plans
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    # The small output is coalesced into one task, which writes multiline records separately.
    assert len([*tmp_path.glob("offer_events/*.csv")]) <= 2


def test_quality_summary_uses_observed_metrics_without_rereading_files(store):
    with plans_written() as plans:
        summary_df = quality_report(store, AS_OF)
    assert summary_df.inputFiles() == [] and summary_df.count() == 6
    assert sum("AS findings" in plan for plan in plans) == 6
    assert sum(scans_of_events(plan) > 0 for plan in plans) == 4


def test_model_without_salary_feature_prunes_payload_column(plan_of):
    assert "offer_payload" not in plan_of("predict_time_to_hire")


def test_department_breakdown_prunes_columns_and_does_not_force_broadcast(plan_of):
    plan = plan_of("department_breakdown")
    assert "Broadcast" not in plan
    assert get_scanned_columns(plan) == [
        {"candidate_id", "application_time", "offer_signed_time"},
        {"candidate_id", "department"},
    ]


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "kpi_alerts", "hiring_funnel", "null_profile", "approx_busy_jobs"],
)
def test_summary_metrics_use_one_scan_without_python_udf(plan_of, name):
    plan = plan_of(name)
    (scanned_columns,) = get_scanned_columns(plan)
    assert "offer_payload" not in scanned_columns and "Python" not in plan


@pytest.mark.parametrize("name", ["extreme_hires", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "application_listing",
        "signed_offer_roster",
        "hires_against_snapshot",
        "overlapping_applications",
        "near_duplicate_emails",
        "daily_stage_backlog",
    ],
)
def test_plan_avoids_single_partition_and_joins_without_keys(plan_of, name):
    assert not re.search("SinglePartition|NestedLoop|CartesianProduct", plan_of(name))
