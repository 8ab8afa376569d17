"""Join filtering and replication decisions, computed on narrow rows, back to the full documents.

Ids may be null or duplicated, so the join key is `doc_id` plus `text_key`, a hash of the text.
Rows that match on both are treated as duplicates.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from hireledger.functions.joins import join_null_safe
from hireledger.llm.texts import prepare_workers
from hireledger.scaling.groups import PrecedingAggregate, Groups
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize

KEY = ("doc_id", "text_key")


def text_key() -> Column:
    return xxhash64("text", isnull("text"))


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only `doc_id`, `text_key`, `text` and `extra_cols`, avoiding column name collisions."""
    prepare_workers(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), text_key().alias("text_key"), "text", *extra_cols
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value_expr: str = "1",
) -> DataFrame:
    """Add `output_col`, the sum of `value_expr` over preceding rows per key, starting at 0.

    Ties in `order_by` are broken arbitrarily so that duplicate rows can be spread across tasks.
    """
    df = materialize(df.withColumn("serial", monotonically_increasing_id()))
    summed = Groups(df, keys).running(
        df, [*order_by, "serial"], **{output_col: PrecedingAggregate("sum", value_expr)}
    )
    return summed.fillna({output_col: 0}).drop("serial")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` flagged as `kept` in `decisions`, preserving all columns.

    Duplicates with conflicting decisions are deduplicated to one deterministically chosen row.
    """
    decisions = materialize(decisions.select(*KEY, "kept"))
    dropped_keys = decisions.filter("NOT kept").select(*KEY)
    conflicts = join_null_safe(
        decisions.filter("kept"), broadcast_if_small(dropped_keys), KEY, "left_semi"
    )
    filtered = _join(docs, dropped_keys, "left_anti")
    if conflicts.isEmpty():
        return filtered
    duplicates = _pack_rows(_join(docs, conflicts, "left_semi")).groupBy(*KEY)
    return filtered.union(
        duplicates.agg(min_by("whole", "lot").alias("whole")).select("whole.*")
    )


def replicate_rows(
    docs: DataFrame, plan: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row of `docs` by its `copies` count in `plan`, which has one row per input row.

    Copies are split evenly among duplicates, with any remainder assigned deterministically.
    """
    keys = [*KEY, *extra_keys]
    copy_counts = plan.groupBy(keys).agg(
        expr("min(copies) AS copies"),
        expr("sum(copies) - count(*) * min(copies) AS extra"),
    )
    copy_counts = materialize(copy_counts.filter("copies + extra > 0"))
    joined = _join(
        docs, copy_counts.filter("copies > 0").drop("extra"), "inner", extra_keys
    )
    added_cols = joined.columns[len(docs.columns) :]
    copy_col = _temp_column_name()
    base_copies = joined.withColumn(
        copy_col, explode(sequence(lit(1), added_cols[-1]))
    ).drop(copy_col, *added_cols)

    remainders = copy_counts.filter("extra > 0")
    if remainders.isEmpty():
        return base_copies
    duplicates = join_null_safe(
        _pack_rows(docs, *extra_keys), broadcast_if_small(remainders), keys
    )
    extra_copies = running_sum(duplicates, keys, ["lot"], "ordinal").filter(
        "ordinal < extra"
    )
    return base_copies.union(extra_copies.select("whole.*"))


def _pack_rows(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Select the keys, the row as a struct (`whole`) and its hash (`lot`) for ordering duplicates."""
    row_struct = struct("*")
    keys = ["doc_id", text_key().alias("text_key"), *extra_keys]
    return docs.select(
        *keys,
        row_struct.alias("whole"),
        xxhash64(row_struct.cast("string")).alias("lot"),
    )


def _join(
    docs: DataFrame, lookup: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    aliases = {name: _temp_column_name() for name in lookup.columns}
    conditions = [
        col(key).eqNullSafe(col(aliases[key])) for key in ("doc_id", *extra_keys)
    ]
    conditions.append(text_key() == col(aliases["text_key"]))
    return docs.join(
        broadcast_if_small(lookup).toDF(*aliases.values()), conditions, how
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
