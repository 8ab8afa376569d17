"""Mix sources to target weights using pivotal sampling (dependent rounding).

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent sampling would miss the target. Instead, pairs of undecided documents
exchange probability mass, weighted by word count, at random and without bias until one reaches 0 or
1 (Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998). Each source's documents are split into leaf nodes. Each leaf is left with at most one
undecided document, and these residuals are combined in a tree reduction.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from hireledger.functions.joins import join_null_safe
from hireledger.llm import arrays
from hireledger.llm.documents import (
    KEY,
    select_keyed_texts,
    replicate_rows,
    running_sum,
)
from hireledger.llm.texts import word_count
from hireledger.scaling.groups import (
    PrecedingAggregate,
    bucket_count,
    running_by_slices,
)
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.literals import create_literal_df
from hireledger.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weigher = Callable[[DataFrame], DataFrame]

FAN_IN = 256
# Target number of rows rounded per UDF call, spanning many tree nodes.
_BUCKET_ROWS = 20_000


def named_weights(weights: Mapping[str | None, float]) -> Weigher:
    """Return a `Weigher` that looks up weights by source name, defaulting to 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weigher:
    """Return a `Weigher` that cycles `weights` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = [asc_nulls_last("source")]
        single_group = sources.withColumn("list", lit(0))
        ranked = running_by_slices(
            ["list"], single_group, order, place=PrecedingAggregate("sum", "1")
        )
        weight_index = expr(f"int(nvl(place, 0) % {len(weights)})")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigher: Weigher,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `share` times the total word count is allocated to sources by weight. Each target is
    capped at `max_copies` times the source's word count, and the excess is redistributed to the
    other sources. A source's sampled word count is within half a document of its target, because
    the final residual is rounded to the nearest integer. The result depends on the input rows,
    `seed` and `fan_in` (rows per tree node), but not on partitioning.

    Returns `doc_id`, `text_key`, `source`, `size` (word count of the full text), `source_size`,
    `target` and `copies` for each input row. Duplicate rows are sampled as separate rows. Null
    sources and ids are treated as ordinary values, and null text has zero words. A document with no
    words is sampled independently, and a source with no words contributes nothing. Other columns
    are ignored, and empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = select_keyed_texts(docs, "source").select(
        *KEY, "source", word_count("text").alias("size")
    )
    sampling_units = materialize(
        running_sum(doc_sizes, [*KEY, "source"], [], "ordinal")
    )
    sources = sampling_units.groupBy("source").agg(
        expr("sum(size) AS source_size"), expr(f"ceil(count(*) / {fan_in}) AS nodes")
    )
    targets = _compute_source_targets(
        materialize(weigher(materialize(sources))), share, max_copies
    )
    rate = f"least(nvl(try_divide(target, source_size), 0), {max_copies})"
    hash_inputs = f"doc_id, text_key, source, ordinal, {seed}"
    unrounded = join_null_safe(
        sampling_units, broadcast_if_small(targets), ["source"]
    ).selectExpr(
        "*",
        f"int(floor({rate})) AS copies",
        f"{rate} - floor({rate}) AS chance",
        f"xxhash64({hash_inputs}) AS lot",
        f"pmod(xxhash64({hash_inputs}, 'leaf'), nodes) AS node",
    )
    rounded = _round_hierarchically(unrounded, sampling_units.count(), fan_in)
    return rounded.select(*doc_sizes.columns, "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weigher: Weigher, **options) -> DataFrame:
    """Replicate each row, with all its columns, by the number of `copies` from `plan_mix`."""
    return replicate_rows(docs, plan_mix(docs, weigher, **options), ["source"])


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` word count by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level_expr = try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        num_capped, next_level = sources.agg(
            count_if(is_capped), next_level_expr
        ).first()
        if num_capped <= prev_num_capped or next_level is None:
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level, prev_num_capped = next_level, num_capped


def _round_hierarchically(
    unrounded: DataFrame, row_count: int, fan_in: int
) -> DataFrame:
    """Round the rows within each `node`, then recursively round residuals in the parent nodes."""
    num_buckets = bucket_count(unrounded.sparkSession, row_count, _BUCKET_ROWS)
    bucketed = unrounded.withColumn(
        "bucket", expr(f"pmod(xxhash64(source, node), {num_buckets})")
    )
    rounded = materialize(
        bucketed.groupBy("bucket").applyInArrow(_round_nodes, bucketed.schema)
    )
    is_residual = expr("chance > 0 AND chance < 1 AND nodes > 1")
    resolved = rounded.filter(~is_residual).withColumn(
        "copies", expr("copies + int(chance + 0.5)")
    )
    residuals = rounded.filter(is_residual)
    if not (row_count := residuals.count()):
        return resolved
    parent_cols = {
        "node": expr(f"node div {fan_in}"),
        "nodes": expr(f"ceil(nodes / {fan_in})"),
        "lot": xxhash64("lot"),
    }
    return resolved.unionByName(
        _round_hierarchically(residuals.withColumns(parent_cols), row_count, fan_in)
    )


def _round_nodes(table: pa.Table) -> pa.Table:
    # Process long documents first so that the residual tends to be a short one.
    order = {
        "source": "ascending",
        "node": "ascending",
        "size": "descending",
        "lot": "ascending",
    }
    table = table.sort_by(list(order.items()))
    source_ids = (
        table["source"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    starts, lengths = arrays.find_runs(
        arrays.changes(source_ids) | arrays.changes(table["node"].to_numpy())
    )
    word_counts = table["size"].to_numpy()
    draws = (arrays.mix64(table["lot"].to_numpy().view(np.uint64)) >> 11) / 2**53
    probs = table["chance"].to_numpy().copy()
    for node in map(slice, starts, starts + lengths):
        probs[node] = pivotal_sample(
            probs[node].tolist(), word_counts[node].tolist(), draws[node].tolist()
        )
    return table.set_column(
        table.column_names.index("chance"), "chance", pa.array(probs)
    )


def pivotal_sample(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one inclusion probability to 0 or 1, given a uniform draw for each.

    Preserves the expected value of each probability and the size-weighted sum of probabilities.
    """
    probs, pivot = list(probs), None
    for current, (size, draw) in enumerate(zip(sizes, draws)):
        if not 0 < probs[current] < 1:
            continue
        if size == 0:
            probs[current] = float(draw < probs[current])
        elif pivot is None:
            pivot = current
        else:
            to_pivot = min((1 - probs[pivot]) * sizes[pivot], probs[current] * size)
            to_current = min((1 - probs[current]) * size, probs[pivot] * sizes[pivot])
            winner, loser = (
                (pivot, current)
                if draw * (to_pivot + to_current) < to_current
                else (current, pivot)
            )
            mass = probs[pivot] * sizes[pivot] + probs[current] * size
            probs[winner] = min(mass / sizes[winner], 1.0)
            probs[loser] = max(mass - sizes[winner], 0.0) / sizes[loser]
            pivot = next(
                (index for index in (winner, loser) if 0 < probs[index] < 1), None
            )
    return probs
