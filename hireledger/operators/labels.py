"""Audit and reconcile an offer's stored labels: its verification status and tamper flag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hireledger.domain import APPLICATION_KEY, CHECK_RESULTS
from hireledger.functions.text import to_sql_literals
from hireledger.functions.times import week_start
from hireledger.operators import integrity
from hireledger.operators.applications import IS_VERIFIABLE
from hireledger.scaling.groups import join_summary

_LABELS = "struct(verification_status, tamper_detected)"


def label_changes(corrections: DataFrame) -> DataFrame:
    """Convert corrections to audit trail entries with the old labels, new labels and reason."""
    return corrections.select(
        "event_id",
        *APPLICATION_KEY,
        "created_at",
        "previous_status",
        "previous_flag",
        "verification_status",
        "tamper_detected",
        "offer_hash",
        "reason",
    )


def reconciliation_plan(events: DataFrame) -> DataFrame:
    """Count the labels a reconciliation would change and the rows it would rewrite, per load week.

    A null load week forms its own group. `cleared` counts the offers in `to_verified` that are
    currently labelled as tampered. Review these first, because rewriting both the payload and the
    hash also makes a check pass.
    """
    load_week = week_start("created_at").alias("load_week")
    stored = events.select(load_week, expr(f"{IS_VERIFIABLE} AS checked"))
    changes = integrity.status_corrections(events).select(
        load_week, "previous_status", "reason"
    )
    return (
        stored.unionByName(changes, allowMissingColumns=True)
        .groupBy("load_week")
        .agg(
            expr("count_if(checked) AS checked"),
            expr("count_if(reason = 'intact') AS to_verified"),
            expr(
                "count_if(reason = 'intact' AND previous_status = 'tampered') AS cleared"
            ),
            expr("count_if(reason != 'intact') AS to_tampered"),
            expr("if(count(reason) > 0, count(checked), 0) AS rows_rewritten"),
        )
    )


def labels_behind_log(events: DataFrame, log: DataFrame) -> DataFrame:
    """Return signed offers whose labels contradict the latest logged check of their current hash.

    Log entries with a null timestamp or an unknown result are ignored, and ties are broken by the
    highest log id. Payloads are not read.
    """
    join_keys = [*APPLICATION_KEY, "offer_hash"]
    latest_checks = (
        log.filter(
            f"verified_at IS NOT NULL AND result IN ({to_sql_literals(CHECK_RESULTS)})"
        )
        .groupBy(*APPLICATION_KEY, col("expected_hash").alias("offer_hash"))
        .agg(expr("max(struct(verified_at, log_id, result)) AS latest"))
        .select(*join_keys, "latest.*")
    )
    columns = [
        "event_id",
        *APPLICATION_KEY,
        "created_at",
        "verification_status",
        "tamper_detected",
    ]
    return (
        join_summary(
            events.filter(IS_VERIFIABLE).select(*columns, "offer_hash"),
            latest_checks,
            join_keys,
        )
        .filter(integrity.labels_contradict("result = 'PASS'"))
        .select(*columns, "log_id", "verified_at", "result")
    )


def build_rollback_corrections(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Build corrections that roll back audit trail entries, given at most one per application.

    Applications whose labels or hash no longer match their entry are skipped.
    """
    entries = changes.selectExpr(
        "event_id",
        "previous_status",
        "previous_flag",
        f"{_LABELS} AS given",
        "offer_hash AS seen",
    )
    rollback_columns = {
        "verification_status": col("previous_status"),
        "tamper_detected": col("previous_flag"),
        "previous_status": col("given.verification_status"),
        "previous_flag": col("given.tamper_detected"),
        "reason": lit("restored"),
    }
    unchanged = events.join(entries, "event_id").filter(
        f"given <=> {_LABELS} AND seen = offer_hash"
    )
    return unchanged.withColumns(rollback_columns).drop("given", "seen")
