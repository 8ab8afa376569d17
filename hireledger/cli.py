"""Command-line interface: `python -m hireledger <command>`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.domain import DEFAULT_ISSUER
from hireledger.functions.times import utc_now
from hireledger.models import predictors, questions
from hireledger.operators.integrity import verification_tally
from hireledger.operators.quality import ROW_QUALITY_CHECKS
from hireledger.operators.reloads import reload_summary
from hireledger.plans import (
    compaction,
    escalation,
    full_run,
    loading,
    log_sealing,
    maintenance,
    metrics,
    quality,
    reconciliation,
    reports,
    verification,
)
from hireledger.plans.load_audit import LoadRejectedError
from hireledger.queries import all_queries
from hireledger.session import build_session
from hireledger.sources.csv_records import read_records
from hireledger.sources.dictionary import default_dictionary
from hireledger.sources.inputs import (
    read_events_and_candidates,
    read_table,
    read_tables,
    stream_table,
)
from hireledger.sources.markers import Receipt
from hireledger.sources.schemas import OFFER_EXPORT_SCHEMA
from hireledger.sources.store import STORE_TABLES, Store
from hireledger.sources.table import Table
from hireledger.streaming import applications, ingest, offers
from hireledger.streaming import verification as checks

# Maps each stream name to its source table and start function.
STREAMS = {
    "ingest-feed": ("milestone_feed", ingest.start_feed_ingest),
    "milestone-windows": ("milestone_feed", ingest.start_milestone_windows),
    "application-state": ("milestone_feed", applications.start_application_state),
    "sla-timeouts": ("milestone_feed", applications.start_sla_timeouts),
    "offer-signings": ("milestone_feed", offers.start_offer_signings),
    "department-kpis": ("hiring_events", applications.start_department_kpis),
    "verify-offers": ("hiring_events", checks.start_offer_checks),
    "latest-verification": ("verification_log", checks.start_latest_verifications),
    "verification-runs": ("verification_log", checks.start_verification_runs),
}

QUESTIONS = {
    "offer-signing": questions.OFFER_SIGNING,
    "time-to-hire": questions.HIRE_DURATION,
    "tamper-risk": questions.TAMPERING,
}


def _parse_fault_limit(text: str) -> tuple[str, float]:
    check_name, _, percentage = text.partition("=")
    if check_name not in ROW_QUALITY_CHECKS or not 0 <= float(percentage) <= 100:
        raise argparse.ArgumentTypeError(
            f"give one of {', '.join(ROW_QUALITY_CHECKS)}, '=' and 0 to 100"
        )
    return check_name, float(percentage)


_ARGUMENTS = {
    "store": {"help": "location of the store"},
    "data_dir": {
        "help": "folder with the input tables, each named <table>.parquet or .csv"
    },
    "out_dir": {"help": "folder for the written datasets"},
    "table": {"help": "location of one table"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "stream": {"choices": STREAMS},
    "question": {"choices": QUESTIONS},
    "model_dir": {"help": "folder of the saved model"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "score the rows from this time on",
    },
    "run_id": {"help": "names the run; give it again to resume"},
    "load_number": {"type": int, "help": "names the load; a known number is skipped"},
    "label_run": {"type": int, "help": "a run of the store's table label_changes"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "run time in UTC (default: now)",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first day of the period to work on",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "last day of the period to work on",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "end of a predictor's training rows",
    },
    "--dictionary": {
        "help": "folder with metric_dictionary.parquet or .csv (default: built in)"
    },
    "--tables": {"nargs": "+", "choices": STORE_TABLES, "default": STORE_TABLES},
    "--load-id": {"help": "names the intake, so that it is appended only once"},
    "--limits": {
        "nargs": "+",
        "type": _parse_fault_limit,
        "default": (),
        "metavar": "FAULT=PCT",
        "help": "refuse the load if more than this percentage of its rows has the fault",
    },
    "--keep-seals": {
        "action": "store_true",
        "help": "refuse if a stored hash would be lost",
    },
    "--files": {
        "action": "store_true",
        "help": "data_dir holds the CSV files themselves",
    },
    "--issuer": {"default": DEFAULT_ISSUER},
    "--due-only": {
        "action": "store_true",
        "help": "skip offers that the log already covers",
    },
    "--logged": {
        "action": "store_true",
        "help": "only offers that the period's log contradicts",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--superseded": {
        "action": "store_true",
        "help": "list the folders no longer in use instead",
    },
}
_MAX_DISPLAY_ROWS = 50
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


class CommandContext:
    """Parsed arguments for a command, with lazy access to its session, store and inputs."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.as_of = getattr(args, "as_of", None) or utc_now()

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @property
    def intake(self) -> list[DataFrame]:
        return read_tables(
            self.spark, self.args.data_dir, "candidate_intake", "event_intake"
        )

    @property
    def dictionary(self) -> DataFrame:
        if self.args.dictionary:
            return read_table(self.spark, self.args.dictionary, "metric_dictionary")
        return default_dictionary(self.spark)

    @property
    def table(self) -> Table:
        parent_dir, _, table_name = self.args.table.rstrip("/").rpartition("/")
        return Store(self.spark, parent_dir or ".").table(table_name)

    @property
    def days(self) -> dict[str, date | None]:
        return {"first_day": self.args.first_day, "last_day": self.args.last_day}

    @property
    def export_lines(self) -> DataFrame:
        if self.args.files:
            return read_records(
                self.spark, self.args.data_dir, len(OFFER_EXPORT_SCHEMA)
            )
        return self.input("offer_csv_lines")

    def input(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.args.data_dir, table_name)


def _register_command(name: str, *arg_names: str) -> Callable:
    def register(handler: Callable[[CommandContext], DataFrame | None]) -> Callable:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


@_register_command("init", "store")
def _init(call: CommandContext) -> DataFrame:
    """Create the store's missing tables."""
    return call.store.initialise().describe()


@_register_command("adopt", "store", "data_dir", "--tables")
def _adopt(call: CommandContext) -> DataFrame:
    """Initialise a store from existing Parquet tables without copying them."""
    store = Store.copy_of(
        call.spark, call.args.data_dir, call.args.tables, call.args.store
    )
    return store.initialise().describe()


@_register_command("preview-reload", "store", "data_dir")
def _preview_reload(call: CommandContext) -> DataFrame:
    """Count the applications, seals and logged failures that a reload would retain or drop."""
    return reload_summary(loading.preview_reload(call.store, *call.intake)).orderBy(
        "effect"
    )


@_register_command(
    "reload", "store", "data_dir", "out_dir", "--limits", "--keep-seals", "--as-of"
)
def _reload(call: CommandContext) -> DataFrame:
    """Overwrite the store with the staged candidates and applications."""
    validation_args = dict(call.args.limits), call.args.keep_seals
    loading.full_reload(
        call.store, *call.intake, call.args.out_dir, call.as_of, *validation_args
    )
    return call.store.describe()


@_register_command("append", "store", "data_dir", "--load-id", "--limits", "--as-of")
def _append(call: CommandContext) -> DataFrame:
    """Append the staged candidates and valid application batches."""
    receipt = Receipt(f"intake-{call.args.load_id}") if call.args.load_id else None
    limits = dict(call.args.limits)
    loading.append_event_batches(call.store, *call.intake, call.as_of, receipt, limits)
    return call.store.describe()


@_register_command("import-csv", "store", "data_dir", "--files")
def _import_csv(call: CommandContext) -> DataFrame:
    """Import other offices' offer exports, quarantining invalid lines."""
    outputs = loading.import_offer_csv(call.store, call.export_lines)
    valid_count_df = outputs["imported_offers"].selectExpr(
        "'ok' AS outcome", "count(*) AS lines"
    )
    return valid_count_df.union(outputs["quarantined_lines"].groupBy("reason").count())


@_register_command("consolidate", "store", "data_dir", "--files", "--as-of")
def _consolidate(call: CommandContext) -> DataFrame:
    """Load other offices' offer exports into the store, verifying each seal on ingestion."""
    checks_df = loading.consolidate_offer_exports(
        call.store, call.export_lines, call.as_of
    )
    skipped_counts_df = (
        call.store.table(loading.SKIPPED_LINES).read().groupBy("reason").count()
    )
    return (
        checks_df.groupBy("result")
        .count()
        .union(skipped_counts_df)
        .toDF("outcome", "records")
    )


@_register_command("merge", "store", "data_dir", "--as-of")
def _merge(call: CommandContext) -> DataFrame:
    """Merge the milestone feed into the applications."""
    changes_df = maintenance.merge_milestones(
        call.store, call.input("milestone_feed"), call.as_of
    )
    return changes_df.groupBy("action").count()


@_register_command("dedupe", "store")
def _dedupe(call: CommandContext) -> DataFrame:
    """Deduplicate applications that were loaded more than once."""
    return maintenance.dedupe_applications(call.store).selectExpr("count(*) AS removed")


@_register_command("seal", "store", "data_dir", "--issuer")
def _seal(call: CommandContext) -> DataFrame:
    """Build and seal the payloads of offer drafts."""
    outputs = verification.seal_drafts(
        call.store, call.input("offer_drafts"), call.args.issuer
    )
    return outputs["sealed_offers"].groupBy("verification_status").count()


@_register_command("record", "store", "data_dir", "--issuer")
def _record(call: CommandContext) -> DataFrame:
    """Record offer drafts and their seals on the stored applications."""
    result_df = verification.record_offers(
        call.store, call.input("offer_drafts"), call.args.issuer
    )
    return result_df.groupBy("outcome").count()


@_register_command(
    "verify", "store", "--due-only", "--as-of", "--first-day", "--last-day"
)
def _verify(call: CommandContext) -> DataFrame:
    """Verify signed offers against their seals and log the results."""
    due_only = call.args.due_only
    job = (
        verification.incremental_verification
        if due_only
        else verification.verification_run
    )
    return verification_tally(job(call.store, call.as_of, **call.days))


@_register_command(
    "reconcile", "store", "--logged", "--as-of", "--first-day", "--last-day"
)
def _reconcile(call: CommandContext) -> DataFrame:
    """Re-verify offers and update their stored statuses and tamper flags."""
    job = (
        reconciliation.reconcile_logged
        if call.args.logged
        else reconciliation.reconcile_status
    )
    return (
        job(call.store, as_of=call.as_of, **call.days)
        .groupBy("verification_status")
        .count()
    )


@_register_command("restore-labels", "store", "label_run", "--as-of")
def _restore_labels(call: CommandContext) -> DataFrame:
    """Roll back the statuses and tamper flags set by a given run."""
    restored_df = reconciliation.restore_labels(
        call.store, call.args.label_run, call.as_of
    )
    return restored_df.groupBy("verification_status").count()


@_register_command("seal-log", "store", "table", "--as-of")
def _seal_log(call: CommandContext) -> DataFrame:
    """Seal the audit log's completed days and write the seals to a table."""
    seals_df = log_sealing.seal_log(call.store, call.table, call.as_of.date())
    return seals_df.selectExpr(
        "count(*) AS segments", "nvl(sum(entries), 0) AS entries"
    )


@_register_command("audit-log", "store", "table", "--first-day", "--last-day")
def _audit_log(call: CommandContext) -> DataFrame:
    """List audit log segments that no longer match their seals in the given table."""
    findings_df = log_sealing.audit_log_seals(call.store, call.table, **call.days)
    return findings_df.filter("finding NOT IN ('intact', 'open')").orderBy(
        "day", "segment"
    )


@_register_command("escalate", "store", "out_dir", "--as-of")
def _escalate(call: CommandContext) -> DataFrame:
    """Freeze failing and flagged offers, preserve their evidence and write the notice for legal."""
    cases_df = escalation.escalate_tampered_offers(
        call.store, call.args.out_dir, call.as_of
    )
    return cases_df.groupBy("reason").count()


@_register_command("condense-log", "store")
def _condense_log(call: CommandContext) -> DataFrame:
    """Collapse the audit log into periods of unchanged state and write them to a table."""
    return verification.condense_log(call.store).selectExpr("count(*) AS periods")


@_register_command("quality", "store", "--as-of")
def _quality(call: CommandContext) -> DataFrame:
    """Run the six data-quality checks and log the hash checks."""
    return quality.quality_report(call.store, call.as_of)


@_register_command("metrics", "store", "out_dir", "--dictionary", "--as-of")
def _metrics(call: CommandContext) -> DataFrame:
    """Snapshot the KPIs, and export the dictionary and the time-to-hire detail."""
    outputs = metrics.metrics_job(
        call.store, call.dictionary, call.args.out_dir, call.as_of
    )
    return outputs["snapshot"]


@_register_command("backfill", "store", "first_day", "last_day")
def _backfill(call: CommandContext) -> DataFrame:
    """Backfill the daily KPI snapshots for a date range."""
    history_df = metrics.backfill_kpi_snapshots(
        call.store, call.args.first_day, call.args.last_day
    )
    return history_df.orderBy("snapshot_date", ascending=False)


@_register_command("refresh-trend", "store", "data_dir", "load_number")
def _refresh_trend(call: CommandContext) -> DataFrame:
    """Incrementally update the weekly trend per job with one load of new applications."""
    return metrics.refresh_job_trend(
        call.store, call.input("hiring_events"), call.args.load_number
    )


@_register_command("export", "store", "out_dir", "--dictionary")
def _export(call: CommandContext) -> None:
    """Publish the four CSV exports."""
    for name in reports.publish_exports(call.store, call.dictionary, call.args.out_dir):
        print(f"{call.args.out_dir}/{name}/*.csv")


@_register_command("audit-exports", "out_dir")
def _audit_exports(call: CommandContext) -> DataFrame:
    """Check that the exports in a directory are complete, uncorrupted and from the same run."""
    return reports.audit_exports(call.spark, call.args.out_dir)


@_register_command("report", "store", "out_dir", "--dictionary")
def _report(call: CommandContext) -> DataFrame:
    """Write the CSV exports and the report's panel tables."""
    return reports.report_bundle(call.store, call.dictionary, call.args.out_dir)["kpis"]


@_register_command("dashboard", "store", "out_dir", "--dictionary", "--as-of")
def _dashboard(call: CommandContext) -> DataFrame:
    """Rebuild the dashboard tables."""
    outputs = reports.dashboard_refresh(
        call.store, call.dictionary, call.args.out_dir, call.as_of
    )
    return outputs["freshness"]


@_register_command(
    "run", "store", "data_dir", "out_dir", "run_id", "--dictionary", "--as-of"
)
def _run(call: CommandContext) -> DataFrame:
    """Run or resume the full pipeline: reload, snapshot, validate and report."""
    args = call.args
    inputs = (*call.intake, call.dictionary)
    full_run.run_all(call.store, *inputs, args.out_dir, call.as_of, args.run_id)
    return full_run.run_summary(call.store, args.out_dir)


@_register_command("stream", "stream", "store", "data_dir", "--every")
def _stream(call: CommandContext) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    source_table, start = STREAMS[call.args.stream]
    stream_df = stream_table(call.spark, call.args.data_dir, source_table)
    start(call.store, stream_df, every=call.args.every).awaitTermination()


@_register_command("train", "question", "data_dir", "model_dir", "--as-of")
def _train(call: CommandContext) -> None:
    """Fit a predictor on applications up to the as-of time and save it."""
    tables = read_events_and_candidates(call.spark, call.args.data_dir)
    predictors.train(
        QUESTIONS[call.args.question], *tables, call.as_of, call.args.model_dir
    )


@_register_command("score", "question", "data_dir", "model_dir", "since", "table")
def _score(call: CommandContext) -> DataFrame:
    """Score applications with a saved predictor and write the scores to a table."""
    args = call.args
    predictor = predictors.load(call.spark, QUESTIONS[args.question], args.model_dir)
    scores_df = predictor.score(
        *read_events_and_candidates(call.spark, args.data_dir), args.since
    )
    return call.table.replace(scores_df)


@_register_command("compact", "store")
def _compact(call: CommandContext) -> DataFrame:
    """Compact small files in the store's tables."""
    return compaction.compact_store(call.store)


@_register_command("paths", "table", "--superseded")
def _paths(call: CommandContext) -> None:
    """List a table's Parquet directories for external tools to read."""
    paths = call.table.current().folders
    if call.args.superseded:
        paths = [folder.path for folder in compaction.superseded_folders(call.table)]
    print(*paths, sep="\n")


@_register_command("show", "table")
def _show(call: CommandContext) -> DataFrame:
    """Show the first rows of a table."""
    return call.table.read()


@_register_command(
    "query",
    "query",
    "data_dir",
    "--save",
    "--as-of",
    "--first-day",
    "--last-day",
    "--cutoff",
)
def _query(call: CommandContext) -> DataFrame | None:
    """Run a predefined query on a data directory or store without modifying it."""
    query = all_queries()[call.args.query]
    options = vars(call.args) | {"spark": call.spark, "as_of": call.as_of}
    params = inspect.signature(query).parameters
    result_df = query(
        **{name: options[name] for name in params if options.get(name) is not None}
    )
    if not call.args.save:
        return result_df
    result_df.write.parquet(call.args.save)
    return None


@_register_command("queries")
def _queries(call: CommandContext) -> None:
    """List the predefined queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:28} {query.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hireledger", description="Hiring analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL (default: as spark-submit decides)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    handler, _ = _COMMANDS[args.command]
    try:
        result_df = handler(CommandContext(args))
    except LoadRejectedError as error:
        parser.exit(1, f"{parser.prog}: refused, as {error}\n")
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
