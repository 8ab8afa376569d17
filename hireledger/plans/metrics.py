"""Jobs that maintain the history of hiring metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hireledger.functions.durations import mean_hours
from hireledger.functions.joins import join_null_safe
from hireledger.functions.times import time_literal
from hireledger.models import profiles
from hireledger.operators import kpis, trends
from hireledger.plans.parallel import run_in_parallel
from hireledger.plans.reports import export_metric_dictionary, export_time_to_hire
from hireledger.sources.markers import Receipt
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store

TREND_KEY = ["job_id", "week_start"]


def snapshot_kpis(
    store: Store, as_of: datetime, receipt: Receipt | None = None
) -> DataFrame:
    """Append the current KPIs to the snapshot history, and return the new row."""
    next_id = store.snapshots.read().selectExpr("nvl(max(snapshot_id), 0) + 1").scalar()
    snapshot = kpis.kpi_summary(store.events.read()).withColumns(
        {"snapshot_id": next_id, "snapshot_time": expr(time_literal(as_of))}
    )
    return store.snapshots.append(snapshot, receipt)


def metrics_job(
    store: Store, dictionary: DataFrame, export_dir: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Take a snapshot, and export the metric dictionary and the time-to-hire detail."""
    events, candidates = store.read("hiring_events", "candidates")
    writes = {
        "snapshot": lambda: snapshot_kpis(store, as_of),
        "metric_dictionary": lambda: export_metric_dictionary(dictionary, export_dir),
        "time_to_hire_export": lambda: export_time_to_hire(
            events, candidates, export_dir
        ),
    }
    return run_in_parallel(store.spark, writes)


def backfill_kpi_snapshots(store: Store, first_day: date, last_day: date) -> DataFrame:
    """Backfill a date range of `daily_kpis` from the milestones, leaving other dates unchanged."""
    history = trends.daily_kpi_history(store.events.read(), first_day, last_day)
    table = store.table("daily_kpis").declare(
        history.schema, TimePartitioning("snapshot_date", "year")
    )
    table.upsert(history, ["snapshot_date"])
    return table.read_days(first_day, last_day)


def refresh_job_trend(
    store: Store, new_events: DataFrame, load_number: int
) -> DataFrame:
    """Incrementally merge a load of new applications into `job_trend`, and return the full table.

    Only the affected weeks are read and rewritten, regardless of age. Loads may arrive out of
    order, and a `load_number` that was already applied is skipped.
    """
    trend = store.table("job_trend")
    receipt = Receipt(f"load-{load_number}")
    if trend.current().has(receipt):
        return trend.read()
    totals = trends.weekly_totals(new_events, "job_id").withColumn(
        "last_load", lit(load_number)
    )
    if trend.exists():
        totals = materialize(totals)
        keys = totals.select(*TREND_KEY)
        existing_totals = join_null_safe(
            trend.read_near(keys), keys, TREND_KEY, "left_semi"
        )
        totals = (
            totals.unionByName(existing_totals.drop("avg_tth_hours"))
            .groupBy(*TREND_KEY)
            .agg(
                expr("sum(applications) AS applications"),
                expr("sum(offers_signed) AS offers_signed"),
                expr("sum(hires) AS hires"),
                expr("CAST(sum(tth_micros) AS DECIMAL(28, 0)) AS tth_micros"),
                expr("max(last_load) AS last_load"),
            )
        )
    totals = totals.withColumn("avg_tth_hours", mean_hours("tth_micros", "hires"))
    trend.declare(totals.schema, TimePartitioning("week_start")).upsert(
        totals, TREND_KEY, receipt=receipt
    )
    return trend.read()


def cluster_stage_profiles(store: Store) -> DataFrame:
    """Return the clustered hires, and write each cluster's size and mean to `stage_patterns`."""
    clustered = profiles.stage_profile_clusters(store.events.read())
    store.table("stage_patterns").replace(profiles.summarize_clusters(clustered))
    return clustered
