"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module first
builds a histogram with narrow bins, which shuffles only the counts. A second scan keeps and sorts
only the bins that contain a target rank. If there are too many groups for that, regular groups are
sorted in full and only hot groups are binned.
"""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr

from hireledger.functions.joins import join_null_safe
from hireledger.scaling.groups import (
    MAX_HOT_GROUPS,
    PrecedingAggregate,
    Groups,
    group_limit,
    running_by_slices,
    running_by_window,
)

# Histogram bins are 1/128 wide on a logarithmic scale, so 11,200 bins cover all 64-bit integers.
_BAND = "INT(signum(_value) * log1p(abs(DOUBLE(_value))) * 128) AS _band"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    many_groups: bool = False,
    **probabilities: float | str,
) -> DataFrame:
    """Return one row per group with its non-null count `n` and a quantile column per probability.

    Quantiles are linearly interpolated at the zero-based position p(n - 1). A probability is a
    number or a SQL expression in `n`. `df` is read more than once, so materialize an expensive
    plan first. Set `many_groups` to skip the cardinality check if the group count grows with the
    data.
    """
    values_df = df.selectExpr(*keys, f"{value} AS _value").filter("_value IS NOT NULL")
    positions = {name: f"(DOUBLE({p}) * (n - 1))" for name, p in probabilities.items()}

    def value_at_rank(rank: str) -> str:
        return f"DOUBLE(max(if(_below <= {rank}, _value, NULL)))"

    quantiles = []
    for name, position in positions.items():
        low = value_at_rank(f"floor({position})")
        high = value_at_rank(f"ceil({position})")
        quantiles.append(expr(f"{low} + ({high} - {low}) * ({position} % 1) AS {name}"))
    ranked_df = _rank_values(values_df, keys, positions.values(), many_groups)
    return ranked_df.groupBy(*keys, "n").agg(*quantiles)


def with_counts_below(
    df: DataFrame, keys: Sequence[str], order: str, size: str
) -> DataFrame:
    """Add `_below`, the sum of `size` over a group's preceding rows, and `n`, the group total."""
    window = Window.partitionBy(*keys).orderBy(order)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = expr(f"sum({size})")
    return df.withColumns(
        {"_below": total.over(cumulative) - expr(size), "n": total.over(unbounded)}
    )


def _rank_values(
    values_df: DataFrame,
    keys: Sequence[str],
    positions: Collection[str],
    many_groups: bool,
) -> DataFrame:
    """Return candidate values with `_below` and `n`, including both neighbours of each position."""

    def filter_near_positions(df: DataFrame, order: str, size: str) -> DataFrame:
        predicate = " OR ".join(
            f"({p} > _below - 1 AND {p} < _below + {size})" for p in positions
        )
        return with_counts_below(df, keys, order, size).filter(predicate)

    def find_target_bins(df: DataFrame) -> DataFrame:
        bins = df.groupBy(*keys, expr(_BAND)).agg(expr("count(*) AS _size"))
        return filter_near_positions(bins, "_band", "_size")

    # A group needs at most two bins per position, so the hot groups also stay within this bound.
    max_bins = 2 * len(positions) * MAX_HOT_GROUPS
    if not many_groups:
        bins = find_target_bins(values_df).limit(max_bins + 1).toArrow()
        if len(bins) <= max_bins:
            return _rank_values_in_bands(values_df, keys, bins)
    return Groups(values_df, keys).route(
        values_df,
        lambda df: filter_near_positions(df, "_value", "1"),
        lambda df: _rank_values_in_bands(df, keys, find_target_bins(df).toArrow()),
    )


def _rank_values_in_bands(
    values_df: DataFrame, keys: Sequence[str], bins: pa.Table
) -> DataFrame:
    spark = values_df.sparkSession
    bin_keys = [*keys, "_band"]
    value_counts = (
        join_null_safe(
            values_df.selectExpr("*", _BAND),
            broadcast(spark.createDataFrame(bins)),
            bin_keys,
        )
        .groupBy(*bin_keys, "_below", "n", "_value")
        .agg(expr("count(*) AS _tied"))
    )
    fits_in_one_task = max(bins["_size"].to_pylist(), default=0) <= group_limit(spark)
    running_fn = running_by_window if fits_in_one_task else running_by_slices
    return running_fn(
        bin_keys, value_counts, ["_value"], _in_band=PrecedingAggregate("sum", "_tied")
    ).selectExpr(*keys, "_value", "_below + nvl(_in_band, 0) AS _below", "n")
