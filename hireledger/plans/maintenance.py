"""Jobs that upsert or deduplicate the stored applications."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from hireledger.domain import APPLICATION_KEY, MILESTONES
from hireledger.functions.times import time_literal
from hireledger.operators import feed, identity
from hireledger.operators.intake import with_known_candidate
from hireledger.plans.parallel import run_in_parallel
from hireledger.scaling.groups import join_summary
from hireledger.scaling.numbering import with_new_ids
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store


def merge_milestones(store: Store, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Fill null milestones from messages, and insert new applications.

    Existing timestamps are never overwritten. If an application has multiple rows, only the latest
    is updated. Updates and inserts are written in one commit and returned with an `action` column.
    Rejected messages are written to `unused_messages`.
    """
    with store.transaction() as txn:
        return _merge(txn, messages, as_of)


def _merge(store: Store, messages: DataFrame, as_of: datetime) -> DataFrame:
    events = store.events.read()
    reported = (
        messages.filter(feed.IS_VALID_MESSAGE)
        .groupBy(*APPLICATION_KEY)
        .agg(
            struct(*feed.earliest_milestones()).alias("reported"),
            expr("min(message_id) AS first_message"),
        )
    )
    latest_event_ids = events.groupBy(*APPLICATION_KEY).agg(
        expr("max(event_id) AS event_id")
    )
    matched = reported.join(latest_event_ids, APPLICATION_KEY, "left")
    targets = materialize(with_known_candidate(matched, store.candidates.read()))
    writes = {
        "changes": lambda: _upsert_changes(
            store, events, targets.filter("known"), as_of
        ),
        "unused": lambda: store.table("unused_messages").replace(
            _rejected_messages(messages, targets)
        ),
    }
    return run_in_parallel(store.spark, writes)["changes"]


def _upsert_changes(
    store: Store, events: DataFrame, targets: DataFrame, as_of: datetime
) -> DataFrame:
    updates = (
        events.join(targets.select("event_id", "reported"), "event_id")
        .filter(
            " OR ".join(
                f"({m} IS NULL AND reported.{m} IS NOT NULL)" for m in MILESTONES
            )
        )
        .withColumns({m: expr(f"nvl({m}, reported.{m})") for m in MILESTONES})
    )
    max_id = store.events.highest_id()
    unmatched = targets.filter("event_id IS NULL").drop("event_id")
    inserts = with_new_ids(unmatched, "first_message", "event_id", max_id).selectExpr(
        "event_id",
        *APPLICATION_KEY,
        "reported.*",
        "'pending' AS verification_status",
        "0 AS tamper_detected",
        f"{time_literal(as_of)} AS created_at",
    )
    changes = updates.unionByName(inserts, allowMissingColumns=True)
    return store.events.upsert(changes, ["event_id"]).selectExpr(
        "*", f"if(event_id > {max_id}L, 'inserted', 'updated') AS action"
    )


def _rejected_messages(messages: DataFrame, targets: DataFrame) -> DataFrame:
    # Unknown candidates are far fewer than known ones, so this join rarely shuffles the messages.
    unknown_ids = targets.filter("known IS NULL").selectExpr(
        "candidate_id", "false AS known"
    )
    flagged = join_summary(messages, unknown_ids.distinct(), ["candidate_id"], "left")
    classified = feed.with_outcome(flagged.fillna({"known": True}))
    return classified.filter("outcome != 'accepted'").distinct()


def dedupe_applications(store: Store) -> DataFrame:
    """Deduplicate applications, and return the removed rows with their `kept_event_id`.

    Removed rows are archived to `removed_applications` in the same commit. Only the partitions
    that contained them are rewritten.
    """
    with store.transaction() as txn:
        events = txn.events.read()
        duplicates = materialize(identity.find_redundant_duplicates(events))
        removed = txn.removed_events.append(events.join(duplicates, "event_id"))
        txn.events.remove(removed, ["event_id"])
    return removed
