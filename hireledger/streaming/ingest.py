"""Streaming jobs for milestone feed ingestion and windowed milestone counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from hireledger.domain import LATE_HOURS
from hireledger.operators.feed import HAS_VALID_MILESTONE, with_outcome
from hireledger.operators.intake import with_known_candidate
from hireledger.sources.markers import Receipt
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store
from hireledger.streaming.runner import start_stream, deduplicate_messages

LANDED_MESSAGES = "landed_messages"
QUARANTINED_MESSAGES = "quarantined_messages"
MILESTONE_WINDOWS = "milestone_windows"
COUNTED_MESSAGES = "milestone_windows_messages"


def start_feed_ingest(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each message once to `landed_messages`, or to `quarantined_messages` with a reason.

    Messages are deduplicated against these two tables, so the stream is stateless.
    Candidates are reloaded for each batch.
    """

    def validate(messages_df: DataFrame) -> DataFrame:
        return with_outcome(with_known_candidate(messages_df, store.candidates.read()))

    table_spec = validate(feed).schema, TimePartitioning("received_at")
    landed_table, quarantine_table = (
        store.table(name).declare(*table_spec)
        for name in (LANDED_MESSAGES, QUARANTINED_MESSAGES)
    )

    def process_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        validated_df = materialize(
            validate(deduplicate_messages(batch_df, landed_table, quarantine_table))
        )
        landed_table.append(
            validated_df.filter("outcome = 'accepted'"), receipt, gather=True
        )
        quarantine_table.append(
            validated_df.filter("outcome != 'accepted'"), receipt, gather=True
        )

    return start_stream(
        feed, store, [LANDED_MESSAGES, QUARANTINED_MESSAGES], process_batch, every
    )


def ingested_messages(store: Store) -> DataFrame:
    """Return all ingested messages with their validation outcomes."""
    return (
        store.table(LANDED_MESSAGES)
        .read()
        .union(store.table(QUARANTINED_MESSAGES).read())
    )


def start_milestone_windows(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `milestone_windows`: counts per milestone in 24-hour windows sliding by 6 hours.

    Lateness is determined from each message's `event_time` and `received_at`. With an event-time
    watermark, one future-dated message could cause on-time messages to be dropped. The IDs of
    counted messages are stored in a table to deduplicate redeliveries.
    """
    on_time_df = feed.filter(
        f"{HAS_VALID_MILESTONE} AND received_at - event_time <= INTERVAL {LATE_HOURS} HOURS"
    ).select("message_id", "milestone", "event_time", "received_at")
    key_cols = ["window_start", "milestone"]
    windows_table = store.table(MILESTONE_WINDOWS).declare(
        _window_counts(on_time_df).schema, TimePartitioning("window_start")
    )
    dedup_schema = on_time_df.select("message_id", "received_at").schema
    dedup_table = store.table(COUNTED_MESSAGES).declare(
        dedup_schema, TimePartitioning("received_at")
    )

    def process_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        messages_df = materialize(deduplicate_messages(batch_df, dedup_table))
        counts_df = materialize(_window_counts(messages_df))
        existing_df = windows_table.read_near(counts_df).join(
            counts_df, key_cols, "left_semi"
        )
        totals_df = (
            counts_df.union(existing_df)
            .groupBy(key_cols)
            .agg(expr("sum(messages) AS messages"))
        )
        windows_table.upsert(totals_df, key_cols, receipt=receipt)
        dedup_table.append(messages_df, receipt, gather=True)

    return start_stream(
        on_time_df, store, [MILESTONE_WINDOWS, COUNTED_MESSAGES], process_batch, every
    )


def _window_counts(messages_df: DataFrame) -> DataFrame:
    return (
        messages_df.groupBy(window("event_time", "24 hours", "6 hours"), "milestone")
        .agg(expr("count(*) AS messages"))
        .selectExpr("window.start AS window_start", "milestone", "messages")
    )
