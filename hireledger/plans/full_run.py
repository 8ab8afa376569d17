"""Entry point that runs all batch stages in order."""

import re
from datetime import datetime

from pyspark.sql import DataFrame

from hireledger.plans.loading import full_reload
from hireledger.plans.metrics import snapshot_kpis
from hireledger.plans.quality import quality_report
from hireledger.plans.reports import report_bundle
from hireledger.sources.exports import read_export
from hireledger.sources.files import Location
from hireledger.sources.markers import Receipt
from hireledger.sources.store import STORE_TABLES, Store

STAGE_NAMES = ("initialise", "load", "metrics", "quality", "export")


def run_all(
    store: Store,
    staged_candidates: DataFrame,
    staged_events: DataFrame,
    dictionary: DataFrame,
    report_dir: str,
    as_of: datetime,
    run_id: str,
    stop_after: str = STAGE_NAMES[-1],
) -> list[str]:
    """Initialise and reload the store, snapshot KPIs, run quality checks and write the report.

    Rerunning with the same `run_id` resumes the run, skipping stages that have a completion
    marker. The two append stages use a receipt, so they are idempotent even if the run failed
    between writing the data and the marker. Returns the stages executed by this call.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"a run id is made of letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    receipt = Receipt(f"run-{run_id}")
    stages = {
        "initialise": store.initialise,
        "load": lambda: full_reload(
            store, staged_candidates, staged_events, report_dir, as_of
        ),
        "metrics": lambda: snapshot_kpis(store, as_of, receipt),
        "quality": lambda: quality_report(store, as_of, receipt),
        "export": lambda: report_bundle(store, dictionary, report_dir),
    }
    marker_dir = Location(store.spark, f"{store.location}/_runs/{run_id}")
    requested_stages = STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1]
    pending_stages = [name for name in requested_stages if not marker_dir.holds(name)]
    for name in pending_stages:
        stages[name]()
        marker_dir.create_text(name, as_of.isoformat())
    return pending_stages


def run_summary(store: Store, report_dir: str) -> DataFrame:
    """Return one row of reconciliation counts for the store and the time-to-hire export."""
    candidates, events, log, snapshots = store.read(*STORE_TABLES)
    datasets = {
        "candidate_rows": candidates,
        "event_rows": events,
        "signed_rows": events.filter("offer_signed_time IS NOT NULL"),
        "snapshot_rows": snapshots,
        "log_rows": log,
        "failed_rows": log.filter("result = 'FAIL'"),
        "exported_rows": read_export(store.spark, f"{report_dir}/time_to_hire_export"),
    }
    return store.spark.range(1).select(
        *[
            df.selectExpr("count(*)").scalar().alias(name)
            for name, df in datasets.items()
        ]
    )
