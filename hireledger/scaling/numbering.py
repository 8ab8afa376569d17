"""Row numbers, ranks and surrogate IDs without an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, rank

from hireledger.scaling.groups import PrecedingAggregate, Groups, running_by_slices
from hireledger.sources.scratch import materialize

# Maximum ID range one load may consume through gaps. This leaves room for two million such loads.
_MAX_ID_SPAN = 2**42


def with_row_number(rows: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order` must have no ties.

    Rows are numbered within each sorted range partition, then offset by the row count of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(count("*"), F.min("_row")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned_df.select(expr(f"_row + {offset_sql} AS {name}"), *rows.columns)


def with_new_ids(rows: DataFrame, arrival: str, name: str, after: int) -> DataFrame:
    """Assign unique IDs greater than `after`, ordered by the unique integer column `arrival`.

    Offsetting that column needs no shuffle and is deterministic across retries. The rows are
    sorted and numbered consecutively only if its gaps would waste too much of the ID space.
    """
    low, high = rows.selectExpr(
        f"nvl(min({arrival}), 0)", f"nvl(max({arrival}), 0)"
    ).first()
    if high - low < min(_MAX_ID_SPAN, 2**63 - 1 - after):
        return rows.withColumn(name, expr(f"{arrival} - ({low}L) + 1 + ({after}L)"))
    return with_row_number(rows, [arrival], name).withColumn(
        name, expr(f"{name} + ({after}L)")
    )


def with_rank(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `rank` by `value_col` within each group, and `group_size`. Ties share the same rank."""

    def rank_by_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(value_col)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "rank": rank().over(window).cast("long"),
                "group_size": count("*").over(unbounded),
            }
        )

    def rank_by_value_counts(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*keys, value_col).agg(expr("count(*) AS tied"))
        ranks = running_by_slices(
            keys, counts, [value_col], lower=PrecedingAggregate("sum", "tied")
        )
        group_sizes = df.groupBy(*keys).agg(expr("count(*) AS group_size"))
        ranks = ranks.join(broadcast(group_sizes), list(keys))
        return df.join(
            ranks.selectExpr(
                *keys, value_col, "nvl(lower, 0) + 1 AS rank", "group_size"
            ),
            [*keys, value_col],
        )

    return Groups(rows, keys).route(rows, rank_by_window, rank_by_value_counts)
