"""Offer history and audit reports derived from the verification log."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from hireledger.domain import APPLICATION_KEY, CHECK_RESULTS
from hireledger.functions.durations import elapsed_hours
from hireledger.functions.text import to_sql_literals
from hireledger.functions.times import time_literal
from hireledger.operators.applications import IS_SIGNED, IS_VERIFIABLE, with_candidate
from hireledger.scaling.groups import PrecedingAggregate, Groups

RECENT_ENTRIES_LIMIT = 50

# Composite key identifying one seal (stored hash) of an offer.
SEAL_KEY = [*APPLICATION_KEY, "offer_hash"]

_STATE_COLUMNS = ("expected_hash", "actual_hash", "result")


def recent_verifications(
    log: DataFrame, limit: int = RECENT_ENTRIES_LIMIT
) -> DataFrame:
    """Return the latest `limit` log entries, numbered from 1. Null timestamps sort last."""
    latest_entries = log.orderBy(desc_nulls_last("verified_at"), desc("log_id")).limit(
        limit
    )
    sorted_entries_sql = "sort_array(collect_list(struct(verified_at, log_id, struct(*) AS entry)), false)"
    return (
        latest_entries.selectExpr(f"{sorted_entries_sql} AS newest")
        .selectExpr("posexplode(newest.entry) AS (position, entry)")
        .selectExpr("position + 1 AS list_position", "entry.*")
    )


def verification_days(log: DataFrame) -> DataFrame:
    """Aggregate check counts by result, distinct offers and the log ID range per day.

    Null dates form their own group. Checks in excess of offers come from write retries or reruns.
    """
    per_offer = log.groupBy(expr("DATE(verified_at) AS day"), *APPLICATION_KEY).agg(
        expr("count(*) AS checks"),
        expr("count_if(result = 'PASS') AS passed"),
        expr("count_if(result = 'FAIL') AS failed"),
        expr("min(log_id) AS first_log_id"),
        expr("max(log_id) AS last_log_id"),
    )
    return per_offer.groupBy("day").agg(
        *[expr(f"sum({name}) AS {name}") for name in ("checks", "passed", "failed")],
        expr("count(*) AS offers"),
        expr("count_if(failed > 0) AS failing_offers"),
        expr("min(first_log_id) AS first_log_id"),
        expr("max(last_log_id) AS last_log_id"),
    )


def covered_seals(log: DataFrame) -> DataFrame:
    """Return each offer hash that has a logged result, with the lowest ID among those entries."""
    return (
        log.filter("result IS NOT NULL AND expected_hash IS NOT NULL")
        .groupBy(*APPLICATION_KEY, col("expected_hash").alias("offer_hash"))
        .agg(expr("min(log_id) AS first_log_id"))
    )


def offers_pending_verification(
    events: DataFrame, checked_hashes: DataFrame
) -> DataFrame:
    """Return signed offers whose current hash is not in the `covered_seals` output."""
    offers = events.filter(IS_VERIFIABLE)
    return Groups(offers, SEAL_KEY).join(
        offers, checked_hashes.select(SEAL_KEY), "left_anti"
    )


def verification_state_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per offer and period of unchanged hashes and result."""
    checks = log.filter("verified_at IS NOT NULL").selectExpr(
        *APPLICATION_KEY,
        "verified_at",
        "log_id",
        f"struct({', '.join(_STATE_COLUMNS)}) AS state",
    )
    return Groups(checks, APPLICATION_KEY).in_order(checks, _build_validity_periods)


def _build_validity_periods(
    checks: DataFrame, running: Callable[..., DataFrame]
) -> DataFrame:
    order_by = ["verified_at", "log_id"]
    with_changes = running(
        checks,
        order_by,
        previous=PrecedingAggregate("max", "struct(verified_at, log_id, state)"),
    ).selectExpr(
        *checks.columns,
        "if(previous.state <=> state, NULL, struct(verified_at, log_id)) AS change",
    )
    periods = (
        running(with_changes, order_by, last_change=PrecedingAggregate("max", "change"))
        .withColumn("opening", expr("nvl(change, last_change)"))
        .groupBy(
            *APPLICATION_KEY,
            "state",
            expr("opening.verified_at AS valid_from"),
            expr("opening.log_id AS first_log_id"),
        )
        .agg(expr("max(verified_at) AS last_seen"), expr("count(*) AS checks"))
    )
    newest_first = [desc("valid_from"), desc("first_log_id")]
    return running(
        periods, newest_first, valid_to=PrecedingAggregate("min", "valid_from")
    ).select(
        "first_log_id",
        *APPLICATION_KEY,
        "state.*",
        "valid_from",
        "last_seen",
        "valid_to",
        "checks",
    )


def tamper_windows(log: DataFrame) -> DataFrame:
    """For each offer that ever failed, return the interval from the prior pass to its first failure."""
    checks = log.filter(
        f"verified_at IS NOT NULL AND result IN ({to_sql_literals(CHECK_RESULTS)})"
    ).selectExpr(
        *APPLICATION_KEY,
        "struct(verified_at, log_id) AS turn",
        "result = 'FAIL' AS failed",
    )
    return (
        Groups(checks, APPLICATION_KEY)
        .with_totals(
            checks, first_fail="min(if(failed, turn, NULL))", last_turn="max(turn)"
        )
        .filter("first_fail IS NOT NULL")
        .groupBy(*APPLICATION_KEY)
        .agg(
            expr("max(if(turn < first_fail, turn.verified_at, NULL)) AS last_pass_at"),
            expr("max(first_fail.verified_at) AS first_fail_at"),
            expr("count_if(failed) AS failures"),
            expr("bool_or(turn = last_turn AND NOT failed) AS recovered"),
        )
        .select(
            *APPLICATION_KEY,
            "last_pass_at",
            "first_fail_at",
            elapsed_hours("last_pass_at", "first_fail_at").alias("window_hours"),
            "failures",
            "recovered",
        )
    )


def vanished_seals(log: DataFrame, events: DataFrame) -> DataFrame:
    """Find hashes that appear in the log but are no longer stored.

    Rewriting a payload together with its hash, or removing the hash, evades verification.
    The log still contains the original hash.
    """
    logged_hashes = log.filter("expected_hash IS NOT NULL").selectExpr(
        *APPLICATION_KEY, "expected_hash", "verified_at", "false AS stored"
    )
    stored_hashes = events.selectExpr(
        *APPLICATION_KEY, "offer_hash AS expected_hash", "true AS stored"
    )
    all_hashes = logged_hashes.unionByName(stored_hashes, allowMissingColumns=True)
    hash_stats = all_hashes.groupBy(*APPLICATION_KEY, "expected_hash").agg(
        expr("bool_or(stored) AS stored"),
        expr("count(*) AS checks"),
        expr("min(verified_at) AS first_logged"),
        expr("max(verified_at) AS last_logged"),
    )
    return (
        Groups(all_hashes, APPLICATION_KEY)
        .with_totals(
            hash_stats, has_hash="max(if(stored, expected_hash IS NOT NULL, NULL))"
        )
        .filter("NOT stored")
        .selectExpr(
            *APPLICATION_KEY,
            "expected_hash",
            "CASE has_hash WHEN true THEN 'hash_replaced' WHEN false THEN 'hash_removed'"
            " ELSE 'offer_missing' END AS finding",
            "checks",
            "first_logged",
            "last_logged",
        )
    )


def verification_coverage(
    events: DataFrame,
    candidates: DataFrame,
    log: DataFrame,
    as_of: datetime,
    due_days: int = 7,
) -> DataFrame:
    """Count each department's signed offers by how recently they were checked."""
    latest_checks = (
        log.filter(f"verified_at <= {time_literal(as_of)}")
        .groupBy(*APPLICATION_KEY)
        .agg(expr("max(verified_at) AS checked_at"))
    )
    signed_offers = events.filter(IS_SIGNED).selectExpr(
        *APPLICATION_KEY, "offer_signed_time", "offer_hash IS NOT NULL AS hashed"
    )
    classified_offers = (
        Groups(signed_offers, APPLICATION_KEY)
        .join(signed_offers, latest_checks, "left")
        .selectExpr(
            "candidate_id",
            "CASE WHEN NOT hashed THEN 'unhashed'"
            " WHEN nvl(checked_at < offer_signed_time, true) THEN 'never_checked'"
            f" WHEN checked_at < {time_literal(as_of - timedelta(days=due_days))} THEN 'overdue'"
            " ELSE 'up_to_date' END AS standing",
        )
    )
    statuses = ("unhashed", "never_checked", "overdue", "up_to_date")
    return (
        with_candidate(classified_offers, candidates, "department")
        .groupBy("department")
        .agg(
            expr("count(*) AS signed"),
            *[
                expr(f"count_if(standing = '{status}') AS {status}")
                for status in statuses
            ],
        )
    )
