"""Match streamed offers with their signatures.

A stream-stream join would require a watermark and therefore drop late-arriving signatures. Instead,
both message types are appended to a history table, and each batch rematches only the offers it can
affect: those for the same applications and within the signing period of its event times.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hireledger.domain import APPLICATION_KEY, SIGNING_HOURS
from hireledger.functions.durations import elapsed_hours
from hireledger.functions.times import time_literal, utc_now
from hireledger.operators.feed import IS_VALID_MESSAGE
from hireledger.scaling.groups import PrecedingAggregate, Groups
from hireledger.sources.markers import Receipt
from hireledger.sources.partitions import TimePartitioning, date_literals
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store
from hireledger.sources.table import Table
from hireledger.streaming.runner import start_stream, with_heartbeat

OFFER_MESSAGES = "offer_messages"
OFFER_OUTCOMES = "offer_outcomes"
OPEN_OFFERS = "open_offers"

_SIGNING_INTERVAL = f"INTERVAL {SIGNING_HOURS} HOURS"
_OFFER_KEY = ["offer_message_id"]
_WEEKLY_PARTITIONS = TimePartitioning("event_time")


def start_offer_signings(
    store: Store,
    feed: DataFrame,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `offer_outcomes`, classifying each offer as signed on time, lapsed or open.

    Open offers are also tracked in `open_offers`, which is checked on every trigger, even without
    new messages. Expiry is evaluated at `as_of`, which defaults to the trigger time.
    """
    messages_df = feed.filter(
        f"{IS_VALID_MESSAGE} AND milestone IN ('offer_generated', 'offer_signed')"
    ).selectExpr(
        "message_id",
        *APPLICATION_KEY,
        "event_time",
        "milestone = 'offer_generated' AS is_offer",
    )
    history_table = store.table(OFFER_MESSAGES).declare(
        messages_df.schema, _WEEKLY_PARTITIONS
    )
    outcome_schema = _compute_offer_outcomes(
        messages_df.selectExpr("*", "event_time AS next_signature"), utc_now()
    ).schema
    outcomes_table = store.table(OFFER_OUTCOMES).declare(
        outcome_schema, TimePartitioning("offered_at")
    )
    open_offers_table = store.table(OPEN_OFFERS).declare(outcome_schema)

    def process_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        now = as_of or utc_now()
        if not batch_df.isEmpty():
            history_table.append(batch_df, receipt, gather=True)
            changes_df = materialize(
                _compute_offer_outcomes(_rematch_offers(history_table, batch_df), now)
            )
            outcomes_table.upsert(changes_df, _OFFER_KEY)
            open_offers_table.upsert(
                changes_df.filter("outcome = 'open'"), _OFFER_KEY, removed=changes_df
            )
        expire_open_offers(store, now)

    table_names = [OFFER_OUTCOMES, OFFER_MESSAGES, OPEN_OFFERS]
    return start_stream(
        with_heartbeat(messages_df), store, table_names, process_batch, every
    )


def expire_open_offers(store: Store, as_of: datetime) -> None:
    """Mark open offers as lapsed once their signing period has ended."""
    open_offers_table = store.table(OPEN_OFFERS)
    expired_df = open_offers_table.read().filter(
        f"offered_at <= {time_literal(as_of)} - {_SIGNING_INTERVAL}"
    )
    if not expired_df.isEmpty():
        store.table(OFFER_OUTCOMES).upsert(
            expired_df.withColumn("outcome", lit("lapsed")), _OFFER_KEY
        )
        open_offers_table.remove(expired_df, _OFFER_KEY)


def _rematch_offers(history_table: Table, batch_df: DataFrame) -> DataFrame:
    """Return offers for the batch's applications with `next_signature`, from nearby partitions."""
    bounds_expr = f"explode(array(event_time - {_SIGNING_INTERVAL}, event_time + {_SIGNING_INTERVAL})) AS event_time"
    weeks = history_table.periods_of(batch_df.selectExpr(bounds_expr))
    history_df = history_table.read_periods(weeks)
    application_groups = Groups(history_df, APPLICATION_KEY)
    affected_df = application_groups.join(
        history_df, batch_df.select(*APPLICATION_KEY).distinct(), "left_semi"
    )
    # Order by descending event time, with signatures before offers on ties.
    matched_df = application_groups.running(
        affected_df.distinct(),
        [desc("event_time"), "is_offer", "message_id"],
        next_signature=PrecedingAggregate("min", "if(is_offer, NULL, event_time)"),
    )
    # This batch cannot affect offers whose signing period ends in a partition that was not read.
    is_in_range = _WEEKLY_PARTITIONS.start(f"event_time + {_SIGNING_INTERVAL}").isin(
        date_literals(weeks)
    )
    return matched_df.filter("is_offer").filter(is_in_range)


def _compute_offer_outcomes(offers_df: DataFrame, as_of: datetime) -> DataFrame:
    return offers_df.selectExpr(
        "message_id AS offer_message_id",
        *APPLICATION_KEY,
        "event_time AS offered_at",
        f"if(next_signature <= event_time + {_SIGNING_INTERVAL}, next_signature, NULL) AS signed_at",
    ).withColumns(
        {
            "hours_to_sign": elapsed_hours("offered_at", "signed_at"),
            "outcome": expr(
                "CASE WHEN signed_at IS NOT NULL THEN 'signed'"
                f" WHEN offered_at + {_SIGNING_INTERVAL} <= {time_literal(as_of)} THEN 'lapsed'"
                " ELSE 'open' END"
            ),
        }
    )
