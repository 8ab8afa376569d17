"""Snapshots, exports, reports and dashboard tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators import kpis
from hireledger.plans import metrics, reports
from hireledger.queries import AS_OF
from hireledger.sources.inputs import (
    read_dictionary,
    read_events,
    read_events_and_candidates,
)
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.store import Store


def export_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all applications with payloads and candidate details to CSV and read them back."""
    tables = read_events_and_candidates(spark, data_dir)
    return reports.export_offer_events(*tables, scratch_folder(spark, "export"))


def export_time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-to-hire detail after a trip through CSV."""
    tables = read_events_and_candidates(spark, data_dir)
    return reports.export_time_to_hire(*tables, scratch_folder(spark, "export"))


def export_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the KPI summary to CSV and read it back."""
    summary = kpis.kpi_summary(read_events(spark, data_dir))
    return reports.export_kpi_summary(summary, scratch_folder(spark, "export"))


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four exports and check that each is complete, with no missing records."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    export_dir = scratch_folder(spark, "export")
    reports.publish_exports(store, read_dictionary(spark, data_dir), export_dir)
    return reports.audit_exports(spark, export_dir)


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported metric dictionary with each metric's current value."""
    dictionary = read_dictionary(spark, data_dir)
    published = reports.export_metric_dictionary(
        dictionary, scratch_folder(spark, "export")
    )
    return kpis.metric_catalog(published, read_events(spark, data_dir))


def metrics_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the metrics job and return the updated snapshot history."""
    store = Store.copy_of(
        spark, data_dir, ["candidates", "hiring_events", "metric_snapshots"]
    )
    dictionary = read_dictionary(spark, data_dir)
    metrics.metrics_job(store, dictionary, scratch_folder(spark, "export"), as_of)
    return store.snapshots.read()


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and return its key metrics by section and label."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    dictionary = read_dictionary(spark, data_dir)
    outputs = reports.report_bundle(store, dictionary, scratch_folder(spark, "report"))
    files = ("metrics_summary", "metric_dictionary", "time_to_hire_export")
    metric_specs = [(name, "files", f"'{name}'", "count(*)") for name in files] + [
        ("funnel", "funnel", "stage", "stage_count"),
        ("statuses", "statuses", "verification_status", "status_count"),
        ("departments", "departments", "department", "avg_tth_hours"),
        ("weeks", "weeks", "week", "avg_tth_hours"),
    ]
    sections = (
        outputs[dataset].selectExpr(
            f"'{section}' AS section",
            f"{label_expr} AS label",
            f"DOUBLE({value_expr}) AS figure",
        )
        for dataset, section, label_expr, value_expr in metric_specs
    )
    return reduce(DataFrame.union, sections)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the dashboard tables and return their row counts."""
    store = Store.copy_of(
        spark, data_dir, ["candidates", "hiring_events", "verification_log"]
    )
    dictionary = read_dictionary(spark, data_dir)
    dashboard_dir = scratch_folder(spark, "dashboard")
    outputs = reports.dashboard_refresh(store, dictionary, dashboard_dir, as_of)
    row_counts = (
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, row_counts)
