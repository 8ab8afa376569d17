"""Skew-tolerant window aggregates and joins.

A window function processes each group in a single task. `Groups` first detects the hot groups that
are too large for that. Regular groups use the standard single-shuffle plan, while hot groups use a
plan that distributes them across the cluster. Both plans produce identical results.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    greatest,
    least,
    spark_partition_id,
)

from hireledger.functions.joins import join_null_safe
from hireledger.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.hireledger.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000

# Bounds everything that is collected or broadcast per hot group. Any group excluded by this cap
# contains less than 0.01% of the rows.
MAX_HOT_GROUPS = 10_000

# Expected number of sampled rows for a group that is exactly at the limit.
_PROBE_ROWS = 200

Plan = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


class PrecedingAggregate(NamedTuple):
    """An aggregate of `value` over all preceding rows; null for the first row."""

    function: Literal["sum", "min", "max"]
    value: str

    def merged(self, left: str, right: str) -> Column:
        if self.function == "sum":
            return expr(f"coalesce({left} + {right}, {left}, {right})")
        return least(left, right) if self.function == "min" else greatest(left, right)


class Groups:
    """Skew-aware operations on `rows` grouped by `keys`.

    The methods accept any DataFrame with the same keys whose groups are no larger, so hot keys can
    be sampled from a plain scan instead of an expensive plan derived from it. `at_most` lowers the
    session's row limit for a regular group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], at_most: float = math.inf):
        self.keys = list(keys)
        limit = min(group_limit(rows.sparkSession), at_most)
        fraction = min(1.0, _PROBE_ROWS / limit)
        key_hash_sql = f"xxhash64({', '.join(self.keys)})"
        hot_groups = (
            rows.select(*self.keys)
            .sample(fraction=fraction, seed=1)
            .groupBy(expr(f"{key_hash_sql} AS fingerprint"))
            .agg(expr("count(*) AS seen"))
            .filter(f"seen > {limit * fraction}")
            .orderBy(desc("seen"))
            .take(MAX_HOT_GROUPS)
        )
        hot_hashes = ", ".join(f"{row.fingerprint}L" for row in hot_groups)
        self._is_hot = f"{key_hash_sql} IN ({hot_hashes})" if hot_groups else None

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows in hot groups."""
        return self._is_hot or "false"

    def route(self, rows: DataFrame, regular_plan: Plan, hot_plan: Plan) -> DataFrame:
        """Apply separate plans to the regular and hot groups, and union the results."""
        if self._is_hot is None:
            return regular_plan(rows)
        regular_df = rows.filter(f"NOT {self._is_hot}")
        return regular_plan(regular_df).unionByName(hot_plan(rows.filter(self._is_hot)))

    def with_totals(self, rows: DataFrame, **totals: str) -> DataFrame:
        """Add a column for each SQL aggregate, computed over the row's entire group."""

        def aggregate_by_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr(sql).over(window) for name, sql in totals.items()}
            )

        def aggregate_and_broadcast(df: DataFrame) -> DataFrame:
            aggregates = [expr(f"{sql} AS {name}") for name, sql in totals.items()]
            group_totals = df.groupBy(*self.keys).agg(*aggregates)
            return join_null_safe(df, broadcast(group_totals), self.keys)

        return self.route(rows, aggregate_by_window, aggregate_and_broadcast)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to a lookup table that has at most one row per group.

        Adaptive execution cannot split a hot key when the other side is itself an aggregate on
        that key. The lookup rows for hot keys are broadcast instead, so hot groups avoid a shuffle.
        """
        return self.route(
            rows,
            lambda df: df.join(lookup_df, self.keys, how),
            lambda df: df.join(
                broadcast(lookup_df.filter(self._is_hot)), self.keys, how
            ),
        )

    def in_order(
        self, rows: DataFrame, transform: Callable[..., DataFrame]
    ) -> DataFrame:
        """Apply `transform(rows, running)`, which may call `running(rows, order, **earlier)`.

        Regular groups need only one shuffle, regardless of how many times `running` is called.
        """
        return self.route(
            rows,
            lambda df: transform(df, partial(running_by_window, self.keys)),
            lambda df: transform(df, partial(running_by_slices, self.keys)),
        )

    def running(
        self, rows: DataFrame, order: Sequence, **earlier: PrecedingAggregate
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group."""
        return self.in_order(
            rows, lambda df, running_fn: running_fn(df, order, **earlier)
        )


def running_by_window(
    keys: Sequence[str], rows: DataFrame, order: Sequence, **earlier: PrecedingAggregate
) -> DataFrame:
    """Compute running aggregates with a window, processing each group in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: expr(f"{agg.function}({agg.value})").over(window)
            for name, agg in earlier.items()
        }
    )


def running_by_slices(
    keys: Sequence[str], rows: DataFrame, order: Sequence, **earlier: PrecedingAggregate
) -> DataFrame:
    """Compute running aggregates for a bounded number of hot groups. `order` must have no ties.

    The rows are range-partitioned. Each partition evaluates its own window and combines it with the
    aggregate of the preceding partitions, which requires one broadcast row per partition and group.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        *[
            expr(f"{agg.function}({agg.value}) AS {name}")
            for name, agg in earlier.items()
        ]
    )
    prefix_aggs = {
        f"_carried_{name}": PrecedingAggregate(agg.function, name)
        for name, agg in earlier.items()
    }
    prefix_df = running_by_window(
        keys, partition_totals, ["_slice"], **prefix_aggs
    ).drop(*earlier)
    local_df = running_by_window(partition_keys, partitioned_df, order, **earlier)
    return (
        join_null_safe(local_df, broadcast(prefix_df), partition_keys)
        .withColumns(
            {
                name: agg.merged(name, f"_carried_{name}")
                for name, agg in earlier.items()
            }
        )
        .drop("_slice", *prefix_aggs)
    )


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate that is usually small but not guaranteed to be.

    Materializing the aggregate lets Spark check its actual size against the broadcast threshold.
    Above the threshold, Spark uses a shuffle join, where adaptive execution can split hot keys.
    """
    return rows.join(materialize(summary_df), list(keys), how)


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to cap their mean size, and at least one per shuffle partition."""
    return max(
        -(-total_size // bucket_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that adaptive execution would otherwise coalesce."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
