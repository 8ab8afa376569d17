"""CSV exports and the backing tables for report panels and dashboard pages.

Exports are written to `<dir>/<name>/*.csv`, and every other dataset is a `Table` in that directory.
Reruns overwrite both. Each function returns its output as read back from storage. Exports written
together share the same `run` ID in their markers.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import applications, audit_log, distributions, kpis, quality
from hireledger.operators.tallies import compute_report_aggregates
from hireledger.plans.parallel import build_overwrite_tasks, run_in_parallel
from hireledger.sources.exports import (
    compute_content_stats,
    read_export_marker,
    new_run_id,
    publish_csv,
    read_export,
)
from hireledger.sources.literals import create_literal_df
from hireledger.sources.schemas import APPLICATION_FIELDS, CANDIDATE_DETAILS
from hireledger.sources.scratch import materialize, short_lived_scratch
from hireledger.sources.store import Store
from hireledger.sources.table import Table

EXPORTS = (
    "offer_events",
    "time_to_hire_export",
    "metrics_summary",
    "metric_dictionary",
)

_AUDIT_SCHEMA = (
    "export_name STRING, status STRING, from_one_run BOOLEAN, records_promised LONG,"
    " records_found LONG, multiline_records LONG"
)


def export_offer_events(
    events: DataFrame,
    candidates: DataFrame | None,
    export_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Export every application with its payload and candidate details.

    If `candidates` is None, `events` must already be joined with the candidates.
    """
    offers = applications.offer_events(events, candidates)
    return publish_csv(offers, f"{export_dir}/offer_events", run_id)


def export_time_to_hire(
    events: DataFrame,
    candidates: DataFrame | None,
    export_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Export the time-to-hire detail, sorted by application time across part files in name order.

    If `candidates` is None, `events` must already be joined with the candidates and materialized.
    """
    detail = applications.time_to_hire(events, candidates)
    return _export_detail(
        detail if candidates is None else materialize(detail), export_dir, run_id
    )


def _export_detail(detail: DataFrame, export_dir: str, run_id: str | None) -> DataFrame:
    """Sort and export `detail` without the internal `event_id`.

    A global sort reads its input twice, so `detail` should already be materialized.
    """
    ordered = detail.orderBy("application_time", "event_id").drop("event_id")
    return publish_csv(
        ordered, f"{export_dir}/time_to_hire_export", run_id, in_order=True
    )


def export_kpi_summary(
    summary: DataFrame, export_dir: str, run_id: str | None = None
) -> DataFrame:
    """Export the single-row KPI summary."""
    return publish_csv(summary, f"{export_dir}/metrics_summary", run_id, in_order=True)


def export_metric_dictionary(
    dictionary: DataFrame, export_dir: str, run_id: str | None = None
) -> DataFrame:
    """Export each metric's definition and the decision it supports to a single file."""
    path = f"{export_dir}/metric_dictionary"
    return publish_csv(dictionary.coalesce(1), path, run_id, in_order=True)


def publish_exports(
    store: Store, dictionary: DataFrame, export_dir: str
) -> dict[str, DataFrame]:
    """Write all four CSV exports, leaving other files in the directory untouched.

    Applications are scanned twice: once for the join with candidates, and once for the KPIs,
    which also include applications with no matching candidate.
    """
    events, candidates = store.read("hiring_events", "candidates")
    export_args = export_dir, new_run_id()

    def write_joined_exports() -> dict[str, DataFrame]:
        projected = events.select("event_id", *APPLICATION_FIELDS)
        joined = applications.with_candidate(projected, candidates, *CANDIDATE_DETAILS)
        with short_lived_scratch():
            joined = materialize(joined, on_executors=True)
            # Run sequentially: in parallel, both would compute the join before it was persisted.
            return {
                "offer_events": export_offer_events(joined, None, *export_args),
                "time_to_hire_export": export_time_to_hire(joined, None, *export_args),
            }

    tasks = {
        "joined": write_joined_exports,
        "metrics_summary": lambda: export_kpi_summary(
            kpis.kpi_summary(events), *export_args
        ),
        "metric_dictionary": lambda: export_metric_dictionary(dictionary, *export_args),
    }
    results = run_in_parallel(store.spark, tasks)
    return results.pop("joined") | results


def audit_exports(
    spark: SparkSession, export_dir: str, names: Sequence[str] = EXPORTS
) -> DataFrame:
    """Validate the exports in a directory against their markers, and return one row per export.

    `status` is `missing` if there is no marker, `incomplete` if publishing has not finished,
    `damaged` if the part files are unreadable or do not match the expected count or checksum, and
    `complete` otherwise. `from_one_run` is true if all exports with a marker share one run ID.
    """
    markers = {
        name: read_export_marker(spark, f"{export_dir}/{name}") for name in names
    }
    from_one_run = len({marker.run for marker in markers.values() if marker}) == 1

    def audit_export(name: str) -> tuple:
        if not (marker := markers[name]):
            return name, "missing", from_one_run, None, None, None
        status, actual_count = "incomplete", None
        if marker.complete:
            stats = _try_read_content_stats(spark, f"{export_dir}/{name}")
            status = "complete" if stats and marker.promises(**stats) else "damaged"
            actual_count = stats and stats["records"]
        return (
            name,
            status,
            from_one_run,
            marker.records,
            actual_count,
            marker.multiline_records,
        )

    audits = run_in_parallel(
        spark, {name: partial(audit_export, name) for name in names}
    )
    return create_literal_df(spark, audits.values(), _AUDIT_SCHEMA)


def _try_read_content_stats(spark: SparkSession, path: str) -> dict | None:
    try:
        return compute_content_stats(read_export(spark, path))
    except Py4JJavaError as exc:
        if "FAILED_READ_FILE" not in str(exc.java_exception):
            raise
        return None


def report_bundle(
    store: Store, dictionary: DataFrame, report_dir: str
) -> dict[str, DataFrame]:
    """Write the three CSV exports, and the six report panel tables under `panels`.

    Applications are scanned twice: once for the join with candidates, and once for the aggregates.
    """
    events, candidates = store.read("hiring_events", "candidates")
    panels_dir = f"{report_dir}/panels"
    export_args = (report_dir, new_run_id())

    def write_detail_outputs() -> dict[str, DataFrame]:
        detail = materialize(applications.time_to_hire(events, candidates))
        export = {"time_to_hire_export": lambda: _export_detail(detail, *export_args)}
        panels = {"departments": kpis.department_totals(detail)}
        return run_in_parallel(
            store.spark, export | build_overwrite_tasks(panels_dir, panels)
        )

    def write_aggregate_outputs() -> dict[str, DataFrame]:
        by_duration, by_week_and_status = compute_report_aggregates(events)
        panels = {
            "kpis": kpis.kpis_from_aggregates(by_duration),
            "histogram": distributions.histogram_from_aggregates(by_duration),
            "funnel": kpis.funnel_from_aggregates(by_week_and_status),
            "weeks": kpis.weeks_with_hires(
                kpis.weekly_trend_from_aggregates(by_week_and_status)
            ),
            "statuses": quality.status_shares_from_aggregates(by_week_and_status),
        }
        export = {
            "metrics_summary": lambda: export_kpi_summary(panels["kpis"], *export_args)
        }
        return run_in_parallel(
            store.spark, export | build_overwrite_tasks(panels_dir, panels)
        )

    tasks = {
        "detail": write_detail_outputs,
        "tallies": write_aggregate_outputs,
        "metric_dictionary": lambda: export_metric_dictionary(dictionary, *export_args),
    }
    results = run_in_parallel(store.spark, tasks)
    return results.pop("detail") | results.pop("tallies") | results


def dashboard_refresh(
    store: Store, dictionary: DataFrame, dashboard_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Rebuild the tables for all dashboard pages without modifying the store.

    The five overview tables share a single scan of the applications, and only the most recent
    days of the log are read.
    """
    store = store.pinned()
    events, candidates = store.read("hiring_events", "candidates")
    log = store.log.read_newest(audit_log.RECENT_ENTRIES_LIMIT)
    standalone = {
        "recent_log": audit_log.recent_verifications(log),
        "dictionary": dictionary,
    }

    def write_overview() -> dict[str, DataFrame]:
        by_duration, by_week_and_status = compute_report_aggregates(events)
        overview = {
            "kpis": kpis.kpis_from_aggregates(by_duration),
            "freshness": quality.freshness_from_aggregates(by_week_and_status, as_of),
            "funnel": kpis.funnel_from_aggregates(by_week_and_status),
            "weekly": kpis.weekly_trend_from_aggregates(by_week_and_status),
            "statuses": quality.status_shares_from_aggregates(by_week_and_status),
        }
        return run_in_parallel(
            store.spark, build_overwrite_tasks(dashboard_dir, overview)
        )

    def write_roster() -> DataFrame:
        roster = applications.signed_offer_roster(events, candidates)
        return Table(store.spark, f"{dashboard_dir}/roster").replace(roster)

    def write_deep_dive() -> dict[str, DataFrame]:
        # The three derived tables read the written detail table to avoid recomputing the join.
        detail = applications.time_to_hire(events, candidates)
        detail = Table(store.spark, f"{dashboard_dir}/detail").replace(detail)
        derived = {
            "departments": kpis.department_totals(detail),
            "hires": applications.hire_points(detail),
            "stage_durations": applications.complete_stage_durations(detail),
        }
        return run_in_parallel(
            store.spark, build_overwrite_tasks(dashboard_dir, derived)
        ) | {"detail": detail}

    tasks = {
        "overview": write_overview,
        "deep_dive": write_deep_dive,
        "roster": write_roster,
    }
    results = run_in_parallel(
        store.spark, tasks | build_overwrite_tasks(dashboard_dir, standalone)
    )
    return results.pop("overview") | results.pop("deep_dive") | results
