"""Streaming jobs for application state, SLA deadlines and department KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hireledger.domain import APPLICATION_KEY, MILESTONES, SLA_HOURS
from hireledger.functions.arithmetic import exact_sum
from hireledger.functions.durations import MICROS_PER_HOUR, mean_hours, rounded_hours
from hireledger.functions.times import time_literal, utc_now
from hireledger.operators.applications import (
    IS_FLAGGED,
    IS_VERIFIED,
    with_candidate,
    with_tth_micros,
)
from hireledger.operators.feed import (
    IS_VALID_MESSAGE,
    earliest_milestones,
    furthest_milestone,
)
from hireledger.sources.markers import Receipt
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store
from hireledger.streaming.runner import (
    periods_seen,
    start_stream,
    upsert_changes,
    with_heartbeat,
)

LIVE_APPLICATIONS = "live_applications"
SLA_ALERTS = "sla_alerts"
SLA_WATCHLIST = "sla_watchlist"
DEPARTMENT_KPIS = "department_kpis"

_DEPARTMENT_COUNTS = {
    "applications": "count(*)",
    "shortlisted": "count(shortlist_time)",
    "interviewed": "count(interview_time)",
    "offered": "count(offer_generated_time)",
    "signed": "count(offer_signed_time)",
    "verified": f"count_if({IS_VERIFIED})",
    "tampered": f"count_if({IS_FLAGGED})",
    "hires": "count(tth)",
}


def start_application_state(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_applications` by aggregating messages into one wide row per application.

    Spark's state store holds the message IDs and each application's milestones. The table is
    partitioned by the week of an application's first milestone, so each batch rewrites only the
    weeks in which its applications started.
    """
    partitioning = TimePartitioning(f"least({', '.join(MILESTONES)})")
    message_count = expr("count(*) AS messages")
    applications_df = (
        feed.filter(IS_VALID_MESSAGE)
        .dropDuplicates(["message_id"])
        .groupBy(*APPLICATION_KEY)
        .agg(
            *earliest_milestones(),
            message_count,
            periods_seen(partitioning, "event_time"),
        )
        .select(
            *APPLICATION_KEY,
            *MILESTONES,
            furthest_milestone().alias("current_stage"),
            "messages",
            rounded_hours("application_time", "offer_signed_time").alias(
                "time_to_hire_hours"
            ),
            "periods_seen",
        )
    )
    live_table = store.table(LIVE_APPLICATIONS).declare(
        applications_df.drop("periods_seen").schema, partitioning
    )

    def process_batch(changes_df: DataFrame, _: Receipt) -> None:
        upsert_changes(live_table, materialize(changes_df), APPLICATION_KEY)

    return start_stream(
        applications_df, store, [LIVE_APPLICATIONS], process_batch, every
    )


def start_sla_timeouts(
    store: Store,
    feed: DataFrame,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `sla_alerts`, the applications that were still unsigned at their deadline.

    A late-arriving signature that met the deadline retracts the alert. Unsigned applications not
    yet due are tracked in `sla_watchlist`, which is checked on every trigger, even without new
    messages. Deadlines are evaluated at `as_of`, which defaults to the trigger time. Both tables
    are partitioned by deadline week.
    """
    partitioning = TimePartitioning("deadline")
    sla_interval = f"INTERVAL {SLA_HOURS} HOURS"
    deadlines_df = (
        with_heartbeat(feed.filter(IS_VALID_MESSAGE))
        .groupBy(*APPLICATION_KEY)
        .agg(
            *earliest_milestones(),
            periods_seen(partitioning, f"event_time + {sla_interval}"),
        )
        .withColumn("deadline", expr(f"application_time + {sla_interval}"))
        .filter("deadline IS NOT NULL")
        .select(
            *APPLICATION_KEY,
            "deadline",
            furthest_milestone("<= deadline").alias("stage_at_deadline"),
            expr("offer_signed_time AS signed_at"),
            "periods_seen",
        )
    )
    table_spec = deadlines_df.drop("periods_seen").schema, partitioning
    alerts_table, watchlist_table = (
        store.table(name).declare(*table_spec) for name in (SLA_ALERTS, SLA_WATCHLIST)
    )

    def process_batch(changes_df: DataFrame, _: Receipt) -> None:
        now = as_of or utc_now()
        changes_df = materialize(changes_df)
        is_due = f"deadline <= {time_literal(now)}"
        is_unsigned = "nvl(signed_at > deadline, true)"
        if not changes_df.isEmpty():
            upsert_changes(
                alerts_table, changes_df, APPLICATION_KEY, f"{is_unsigned} AND {is_due}"
            )
            upsert_changes(
                watchlist_table,
                changes_df,
                APPLICATION_KEY,
                f"{is_unsigned} AND NOT {is_due}",
            )
        raise_due_alerts(store, now)

    return start_stream(
        deadlines_df, store, [SLA_ALERTS, SLA_WATCHLIST], process_batch, every
    )


def raise_due_alerts(store: Store, as_of: datetime) -> None:
    """Move applications whose deadline has passed from the watchlist to the alerts table."""
    watchlist_table = store.table(SLA_WATCHLIST)
    due_df = watchlist_table.read().filter(f"deadline <= {time_literal(as_of)}")
    if not due_df.isEmpty():
        store.table(SLA_ALERTS).upsert(due_df, APPLICATION_KEY)
        watchlist_table.remove(due_df, APPLICATION_KEY)


def start_department_kpis(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `department_kpis` incrementally by adding each batch's totals to the stored totals.

    The candidate join runs as a batch job, where a skewed candidate key can still be split.
    """
    candidates_df = store.candidates.read()
    kpis_table = store.table(DEPARTMENT_KPIS).declare(
        _merge_totals(_aggregate_by_department(events, candidates_df)).schema
    )

    def process_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        totals_df = _aggregate_by_department(batch_df, candidates_df)
        existing_df = kpis_table.read().select(*totals_df.columns)
        kpis_table.replace(_merge_totals(totals_df.union(existing_df)), receipt=receipt)

    projected_df = events.select(
        "candidate_id", *MILESTONES, "verification_status", "tamper_detected"
    )
    return start_stream(projected_df, store, [DEPARTMENT_KPIS], process_batch, every)


def department_kpis(store: Store) -> DataFrame:
    """Return the current KPIs per department, excluding the internal running totals."""
    return store.table(DEPARTMENT_KPIS).read().drop("hires", "tth_micros")


def _aggregate_by_department(events: DataFrame, candidates_df: DataFrame) -> DataFrame:
    return (
        with_candidate(with_tth_micros(events), candidates_df, "department")
        .groupBy("department")
        .agg(
            *[
                expr(f"{count_expr} AS {name}")
                for name, count_expr in _DEPARTMENT_COUNTS.items()
            ],
            exact_sum("tth").alias("tth_micros"),
            expr("max(application_time) AS latest_application"),
        )
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    exceeds_sla = f"sum(tth_micros) > sum(hires) * {SLA_HOURS * MICROS_PER_HOUR}BD"
    return totals_df.groupBy("department").agg(
        *[
            expr(f"sum({name}) AS {name}")
            for name in (*_DEPARTMENT_COUNTS, "tth_micros")
        ],
        mean_hours("sum(tth_micros)", "sum(hires)").alias("avg_tth_hours"),
        expr(f"nvl({exceeds_sla}, false) AS sla_alert"),
        expr("max(latest_application) AS latest_application"),
    )
