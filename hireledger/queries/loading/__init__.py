"""Store initialization and data loading."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.domain import APPLICATION_KEY, MILESTONES
from hireledger.operators import intake, reloads
from hireledger.operators.applications import with_candidate
from hireledger.plans import full_run, loading, maintenance, reports
from hireledger.queries import AS_OF
from hireledger.sources.csv_records import read_records
from hireledger.sources.inputs import (
    read_events_and_candidates,
    read_table,
    read_tables,
)
from hireledger.sources.schemas import CANDIDATE_DETAILS, OFFER_EXPORT_SCHEMA
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.store import Store

_INTAKE_TABLES = ("candidate_intake", "event_intake")


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store twice, starting from only candidates and applications, and list its tables."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    return store.initialise().initialise().describe()


def parse_intake_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the milestones of staged applications into timestamps."""
    return intake.parse_intake_times(read_table(spark, data_dir, "event_intake"))


def load_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load staged candidates and return the full candidates table."""
    store = Store.copy_of(spark, data_dir, ["candidates"])
    loading.load_candidates(
        store, read_table(spark, data_dir, "candidate_intake"), as_of
    )
    return store.candidates.read()


def append_event_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append valid staged batches and return the added applications."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    return loading.append_event_batches(
        store, *read_tables(spark, data_dir, *_INTAKE_TABLES), as_of
    )


def load_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load valid staged batches and return the data quality issues counted during the write."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    loading.append_event_batches(
        store, *read_tables(spark, data_dir, *_INTAKE_TABLES), as_of, limits={}
    )
    return store.load_audits.read().select("fault", "loaded", "faulty", "pct")


def reload_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a reload would affect each application, its offer hashes and logged failures."""
    tables = read_tables(
        spark, data_dir, "hiring_events", "verification_log", *_INTAKE_TABLES
    )
    return reloads.reload_effects(*tables)


def full_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite the store from the intake tables and return applications with candidate details."""
    store = Store.copy_of(spark, data_dir)
    intake_tables = read_tables(spark, data_dir, *_INTAKE_TABLES)
    loading.full_reload(store, *intake_tables, scratch_folder(spark, "export"), as_of)
    loaded = with_candidate(
        store.events.read(), store.candidates.read(), *CANDIDATE_DETAILS
    )
    return loaded.select("event_id", *OFFER_EXPORT_SCHEMA.names)


def import_offer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import other offices' exports and return each record's typed fields or quarantine reason."""
    store = Store(spark, scratch_folder(spark, "store"))
    outputs = loading.import_offer_csv(
        store, read_table(spark, data_dir, "offer_csv_lines")
    )
    valid = outputs["imported_offers"].selectExpr(
        "line_no", "'ok' AS outcome", *OFFER_EXPORT_SCHEMA.names
    )
    quarantined = outputs["quarantined_lines"].selectExpr(
        "line_no", "reason AS outcome"
    )
    return valid.unionByName(quarantined, allowMissingColumns=True)


def transferred_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export offers to CSV, import them into another store and return the imported rows."""
    export_dir = scratch_folder(spark, "export")
    target = Store(spark, scratch_folder(spark, "store"))
    reports.export_offer_events(
        *read_events_and_candidates(spark, data_dir), export_dir
    )
    records = read_records(
        spark, f"{export_dir}/offer_events", len(OFFER_EXPORT_SCHEMA)
    )
    return loading.import_offer_csv(target, records)["imported_offers"].select(
        *OFFER_EXPORT_SCHEMA.names
    )


def consolidate_offer_exports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load other offices' exports twice and return the new applications with their hash checks."""
    store = Store.copy_of(
        spark, data_dir, ["candidates", "hiring_events", "verification_log"]
    )
    lines = read_table(spark, data_dir, "offer_csv_lines")
    prev_max_id = store.events.highest_id()
    first_run, second_run = (
        loading.consolidate_offer_exports(store, lines, as_of) for _ in range(2)
    )
    events, candidates = store.read("hiring_events", "candidates")
    added = with_candidate(
        events.filter(f"event_id > {prev_max_id}L"), candidates, *CANDIDATE_DETAILS
    )
    checks = first_run.union(second_run).select("event_id", "actual_hash", "result")
    return added.select(*events.columns, *CANDIDATE_DETAILS).join(
        checks, "event_id", "left"
    )


def merge_milestones(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the milestone feed and return every application with its merge action."""
    store = Store.copy_of(spark, data_dir, ["candidates", "hiring_events"])
    feed = read_table(spark, data_dir, "milestone_feed")
    actions = maintenance.merge_milestones(store, feed, as_of).select(
        "event_id", "action"
    )
    return (
        store.events.read()
        .join(actions, "event_id", "left")
        .selectExpr(
            "if(action = 'inserted', NULL, event_id) AS prior_event_id",
            *APPLICATION_KEY,
            *MILESTONES,
            "verification_status",
            "nvl(action, 'unchanged') AS action",
        )
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline on a new store, stop before the exports, resume, and return row counts."""
    store_dir = scratch_folder(spark, "store")
    report_dir = scratch_folder(spark, "report")
    inputs = read_tables(spark, data_dir, *_INTAKE_TABLES, "metric_dictionary")
    run_args = (*inputs, report_dir, as_of, f"{as_of:%Y%m%dT%H%M%S}")
    full_run.run_all(Store(spark, store_dir), *run_args, stop_after="quality")
    full_run.run_all(Store(spark, store_dir), *run_args)
    return full_run.run_summary(Store(spark, store_dir), report_dir)
