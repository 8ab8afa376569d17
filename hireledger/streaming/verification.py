"""Streaming queries that verify incoming offers and aggregate the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from hireledger.domain import APPLICATION_KEY
from hireledger.functions.times import time_bucket
from hireledger.operators.integrity import with_hash_check
from hireledger.sources.markers import Receipt
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store
from hireledger.streaming.runner import periods_seen, start_stream, upsert_changes

OFFER_CHECKS = "offer_checks"
TAMPER_ALERTS = "tamper_alerts"
LATEST_VERIFICATIONS = "latest_verifications"
VERIFICATION_RUNS = "verification_runs"

RUN_GAP_MINUTES = 30
_RUN_GAP_INTERVAL = f"INTERVAL {RUN_GAP_MINUTES} MINUTES"


def start_offer_checks(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Verify each signed, hashed offer, appending all results to `offer_checks` and failures to
    `tamper_alerts`. `newly_found` marks failures that were not already flagged as tampered.
    """
    checks_df = with_hash_check(events).selectExpr(
        "event_id",
        *APPLICATION_KEY,
        "expected_hash",
        "actual_hash",
        "result",
        "result = 'FAIL' AND tamper_detected IS DISTINCT FROM 1 AS newly_found",
    )
    checks_table = store.table(OFFER_CHECKS).declare(checks_df.schema)
    alerts_table = store.table(TAMPER_ALERTS).declare(checks_df.schema)

    def commit_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        # Read the failures back from the checks table to avoid hashing the batch twice.
        checked_df = (
            batch_df
            if checks_table.current().has(receipt)
            else checks_table.append(batch_df, receipt)
        )
        alerts_table.append(checked_df.filter("result = 'FAIL'"), receipt)

    return start_stream(
        checks_df, store, [OFFER_CHECKS, TAMPER_ALERTS], commit_batch, every
    )


def start_latest_verifications(
    store: Store, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `latest_verifications`: each offer's latest check by event time, not arrival time.

    Per-offer aggregates are held in Spark's state store. The table is partitioned by the week of
    the latest check, so a batch rewrites its own week and any weeks its offers move out of.
    """
    partitioning = TimePartitioning("verified_at")
    latest_df = (
        log.groupBy(*APPLICATION_KEY)
        .agg(
            expr("max(struct(verified_at, log_id, actual_hash, result)) AS newest"),
            expr("count(*) AS checks"),
            expr("count_if(result = 'FAIL') AS failures"),
            periods_seen(partitioning, "verified_at"),
        )
        .select(
            *APPLICATION_KEY,
            "newest.log_id",
            "newest.verified_at",
            "newest.actual_hash",
            "newest.result",
            "checks",
            "failures",
            "periods_seen",
        )
    )
    table = store.table(LATEST_VERIFICATIONS).declare(
        latest_df.drop("periods_seen").schema, partitioning
    )

    def commit_batch(changes_df: DataFrame, _: Receipt) -> None:
        upsert_changes(table, materialize(changes_df), APPLICATION_KEY)

    return start_stream(latest_df, store, [LATEST_VERIFICATIONS], commit_batch, every)


def start_verification_runs(
    store: Store, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `verification_runs` by sessionizing each job's checks on an inactivity gap.

    Session windows would either drop late checks or rewrite all runs on every batch. Instead, each
    batch is aggregated into partial runs, which are merged with nearby stored runs. A late check
    can therefore merge two runs. The table is partitioned by the week in which a run ends.
    """
    checks_df = log.filter("verified_at IS NOT NULL").select(
        "job_id", "verified_at", "result"
    )
    partitioning = TimePartitioning("ended_at")
    runs_table = store.table(VERIFICATION_RUNS).declare(
        _build_partial_runs(checks_df).schema, partitioning
    )

    def commit_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        partial_runs_df, bounds = write_with_metrics(
            _build_partial_runs(batch_df),
            materialize,
            first_week=F.min(partitioning.start(f"started_at - {_RUN_GAP_INTERVAL}")),
            last=f"STRING(max(ended_at) + {_RUN_GAP_INTERVAL})",
        )
        if bounds["last"] is None:
            return
        nearby_df = runs_table.read_days(bounds["first_week"]).filter(
            f"started_at <= '{bounds['last']}'"
        )
        existing_df = nearby_df.join(
            partial_runs_df.select("job_id").distinct(), "job_id", "left_semi"
        )
        combined_df = partial_runs_df.withColumn("is_new", lit(True)).union(
            existing_df.selectExpr("*", "false")
        )
        changes_df = materialize(_merge_partial_runs(combined_df))
        superseded_df = changes_df.selectExpr("job_id", "inline(absorbed)")
        runs_table.upsert(changes_df, ["job_id", "started_at"], superseded_df, receipt)

    return start_stream(checks_df, store, [VERIFICATION_RUNS], commit_batch, every)


def _build_partial_runs(checks_df: DataFrame) -> DataFrame:
    """Aggregate checks by job and gap-sized time bucket, which can never span two runs."""
    return (
        checks_df.groupBy(
            "job_id", time_bucket("verified_at", RUN_GAP_MINUTES * 60).alias("slot")
        )
        .agg(
            expr("min(verified_at) AS started_at"),
            expr("max(verified_at) AS ended_at"),
            expr("count(*) AS checks"),
            expr("count_if(result = 'PASS') AS passed"),
            expr("count_if(result = 'FAIL') AS failed"),
        )
        .drop("slot")
    )


def _merge_partial_runs(partial_runs_df: DataFrame) -> DataFrame:
    """Return the merged runs that contain new checks, with the runs they replace in `absorbed`.

    A job has at most two input rows per time bucket, regardless of how many checks it has.
    """
    window_spec = "PARTITION BY job_id ORDER BY started_at, is_new"
    previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = f"started_at <= {previous_end} + {_RUN_GAP_INTERVAL}"
    return (
        partial_runs_df.selectExpr("*", f"if({is_within_gap}, 0, 1) AS opens_run")
        .selectExpr("*", f"sum(opens_run) OVER ({window_spec}) AS run")
        .groupBy("job_id", "run")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            *[
                expr(f"sum({name}) AS {name}")
                for name in ("checks", "passed", "failed")
            ],
            expr(
                "collect_list(if(is_new, NULL, struct(started_at, ended_at))) AS absorbed"
            ),
            expr("bool_or(is_new) AS changed"),
        )
        .filter("changed")
    )
