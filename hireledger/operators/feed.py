"""Validation, aggregation and delivery metrics for milestone messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from hireledger.domain import APPLICATION_KEY, LATE_HOURS, MILESTONE_NAMES, MILESTONES
from hireledger.functions.arithmetic import exact_sum, percent
from hireledger.functions.durations import (
    MICROS_PER_HOUR,
    elapsed_micros,
    micros_to_hours,
    mean_hours,
)
from hireledger.functions.text import to_sql_literals
from hireledger.scaling.groups import PrecedingAggregate, Groups
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.schemas import SCHEMAS
from hireledger.sources.scratch import materialize

_HAS_REQUIRED_FIELDS = (
    "candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_time IS NOT NULL"
)
HAS_VALID_MILESTONE = f"milestone IN ({to_sql_literals(MILESTONE_NAMES)})"
IS_VALID_MESSAGE = f"{_HAS_REQUIRED_FIELDS} AND {HAS_VALID_MILESTONE}"


def with_outcome(messages: DataFrame) -> DataFrame:
    """Replace the `known` flag with `outcome`: accepted, or the first matching rejection reason."""
    return messages.selectExpr(
        *SCHEMAS["milestone_feed"].names,
        f"CASE WHEN milestone IS NULL OR NOT ({_HAS_REQUIRED_FIELDS}) THEN 'incomplete'"
        f" WHEN NOT {HAS_VALID_MILESTONE} THEN 'unknown_milestone'"
        " WHEN known THEN 'accepted' ELSE 'unknown_candidate' END AS outcome",
    )


def earliest_milestones() -> list[Column]:
    """Return aggregates that pivot an application's messages into the earliest time per milestone."""
    return [
        expr(f"min(if(milestone = '{name}', event_time, NULL)) AS {column}")
        for name, column in zip(MILESTONE_NAMES, MILESTONES)
    ]


def furthest_milestone(predicate: str = "IS NOT NULL") -> Column:
    """Return the name of the last milestone whose timestamp satisfies the SQL predicate."""
    pairs = reversed(list(zip(MILESTONES, MILESTONE_NAMES)))
    when_clauses = " ".join(
        f"WHEN {column} {predicate} THEN '{name}'" for column, name in pairs
    )
    return expr(f"CASE {when_clauses} END")


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Summarise late, duplicate and out-of-order messages per received date."""
    messages = materialize(
        feed.groupBy("message_id", *APPLICATION_KEY, "event_time", "received_at").agg(
            expr("count(*) AS deliveries")
        )
    ).withColumns(
        {
            "received_date": expr("DATE(received_at)"),
            "delay": elapsed_micros("event_time", "received_at"),
        }
    )
    daily_stats = messages.groupBy("received_date").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("count(*) AS messages"),
        expr(f"count_if(delay > {LATE_HOURS * MICROS_PER_HOUR}) AS late"),
        expr("max(delay) AS longest"),
    )
    # Break ties by event time so messages received together do not count as out of order.
    arrival_order = ["received_at", "event_time", "message_id"]
    complete_messages = messages.filter(_HAS_REQUIRED_FIELDS).select(
        *APPLICATION_KEY, *arrival_order
    )
    out_of_order_counts = (
        Groups(complete_messages, APPLICATION_KEY)
        .running(
            complete_messages,
            arrival_order,
            seen=PrecedingAggregate("max", "event_time"),
        )
        .filter("seen > event_time")
        .groupBy(expr("DATE(received_at) AS received_date"))
        .agg(expr("count(*) AS overtaken"))
    )
    medians = exact_quantiles(messages, ["received_date"], "delay", median=0.5)
    return (
        daily_stats.join(out_of_order_counts, "received_date", "left")
        .join(medians, "received_date", "left")
        .select(
            "received_date",
            "deliveries",
            "messages",
            "late",
            expr("nvl(overtaken, 0) AS out_of_order"),
            micros_to_hours("median").alias("median_delay_hours"),
            micros_to_hours("longest").alias("max_delay_hours"),
        )
    )


def milestone_paths(feed: DataFrame) -> DataFrame:
    """Aggregate applications by milestone sequence, including repeated and skipped milestones."""
    steps = feed.filter(IS_VALID_MESSAGE).selectExpr(
        *APPLICATION_KEY,
        "event_time",
        f"array_position(array({to_sql_literals(MILESTONE_NAMES)}), milestone) AS step",
    )
    sequences = Groups(steps, APPLICATION_KEY).route(
        steps, _build_step_sequences, _build_large_step_sequences
    )
    path_stats = materialize(
        sequences.withColumn("micros", elapsed_micros("began", "ended"))
        .groupBy("digits")
        .agg(expr("count(*) AS applications"), exact_sum("micros").alias("micros"))
    )
    names_sql = f"transform(split(digits, ''), digit -> elt(INT(digit), {to_sql_literals(MILESTONE_NAMES)}))"
    return path_stats.withColumn(
        "total", path_stats.selectExpr("sum(applications)").scalar()
    ).select(
        expr(f"array_join({names_sql}, '>') AS route"),
        "applications",
        percent("applications", "total").alias("pct"),
        mean_hours("micros", "applications").alias("avg_hours"),
    )


def _build_step_sequences(steps: DataFrame, *within: str) -> DataFrame:
    """Encode each application's deduplicated, ordered steps as digits, with start and end times."""
    sorted_steps_sql = "sort_array(collect_set(struct(event_time, step))).step"
    return steps.groupBy(*APPLICATION_KEY, *within).agg(
        expr(f"array_join(CAST({sorted_steps_sql} AS ARRAY<STRING>), '') AS digits"),
        expr("min(event_time) AS began"),
        expr("max(event_time) AS ended"),
    )


def _build_large_step_sequences(steps: DataFrame) -> DataFrame:
    """Encode steps for skewed keys per range partition (one byte per step), then concatenate."""
    partitioned = steps.distinct().repartitionByRange(
        *APPLICATION_KEY, "event_time", "step"
    )
    partials = _build_step_sequences(
        materialize(partitioned.withColumn("piece", spark_partition_id())), "piece"
    )
    return partials.groupBy(*APPLICATION_KEY).agg(
        expr(
            "array_join(sort_array(collect_list(struct(piece, digits))).digits, '') AS digits"
        ),
        expr("min(began) AS began"),
        expr("max(ended) AS ended"),
    )
