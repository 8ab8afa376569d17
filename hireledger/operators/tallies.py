"""Counts of applications from which several reports can be drawn after a single scan."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hireledger.domain import MILESTONES
from hireledger.functions.arithmetic import exact_sum
from hireledger.functions.durations import elapsed_centihours
from hireledger.operators.applications import IS_FLAGGED, IS_VERIFIED, with_tth_micros
from hireledger.sources.scratch import materialize

COUNTED_COLUMNS = (*MILESTONES, "offer_hash", "verification_status")


class ReportAggregates(NamedTuple):
    """Two tallies of all applications: by `centi`, and by `first_day` of the week and status."""

    by_duration: DataFrame
    by_week_and_status: DataFrame


def counts(counted: Iterable[str] = COUNTED_COLUMNS) -> dict[str, str]:
    """SQL for a group's `frequency`, how many rows are `with_` each counted column, `verified` and
    `tampered`, and for its `latest` application."""
    return {
        "frequency": "count(*)",
        **{f"with_{column}": f"count({column})" for column in counted},
        "verified": f"count_if({IS_VERIFIED})",
        "tampered": f"count_if({IS_FLAGGED})",
        "latest": "max(application_time)",
    }


def aggregate_counts(
    events: DataFrame, *keys: Column | str, counted: Iterable[str] = COUNTED_COLUMNS
) -> DataFrame:
    """The `counts` of each group. What a report does not use is never computed."""
    return events.groupBy(*keys).agg(*_alias_aggregates(counts(counted)))


def compute_report_aggregates(events: DataFrame) -> ReportAggregates:
    """Everything that reports show about applications, from the grouping sets of one scan.

    Grouping by all keys at once would multiply durations by weeks. As sets they only add up, so the
    written result follows the spread of the durations and the calendar, and not the rows.
    """
    keys = ["centi", "first_day", "verification_status"]
    both = materialize(
        with_tth_micros(events)
        .select("*", centi(), first_day())
        .groupingSets([keys[:1], keys[1:]], *keys)
        .agg(
            expr("grouping(centi) = 0 AS by_duration"),
            *_alias_aggregates(counts()),
            *hire_totals(),
        )
    )
    return ReportAggregates(both.filter("by_duration"), both.filter("NOT by_duration"))


def hire_totals() -> list[Column]:
    """Aggregates over `tth`: the number of `hires` and their exact total of `micros`."""
    return [expr("count(tth) AS hires"), exact_sum("tth").alias("micros")]


def centi() -> Column:
    """The key that hour figures need: time-to-hire in hundredths of an hour."""
    return elapsed_centihours("application_time", "offer_signed_time").alias("centi")


def first_day() -> Column:
    """The key of an application's week: its first day in its year, cheaper than a label."""
    day = "DATE(application_time)"
    return expr(f"greatest(trunc({day}, 'week'), trunc({day}, 'year')) AS first_day")


def _alias_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
