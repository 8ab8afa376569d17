"""A sharded count-min sketch that scales with the input (Cormode and Muthukrishnan, 2005).

A fixed-size sketch saturates, and one sized for a large corpus does not fit on a single machine.
The key space is therefore split into shards with separate counters. Each partition builds partial
sketches and emits only the non-zero counters. One task per shard merges them and estimates the
counts of that shard's keys. No sketch is collected or broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hireledger.llm import arrays

SHARD_KEYS = 2**18
DEPTH = 4
# At depth 4, this gives a false positive rate of about 1 in 400 for keys that occur once.
COUNTERS_PER_KEY = 4


class CountMinSketch:
    """Estimates a key's count as the minimum of its counters across rows. Never underestimates."""

    def __init__(self, width: int):
        self.width = width
        self.counters = np.zeros(DEPTH * width, np.int64)

    def merge(self, indices: np.ndarray, counts: np.ndarray) -> None:
        """Merge sparse sketches of the same width, as returned by `build_sparse_sketch`."""
        np.add.at(self.counters, indices, counts)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return self.counters[_counter_indices(keys, self.width)].min(0)


def build_sparse_sketch(
    keys: np.ndarray, weights: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Sketch the weighted keys and return the indices and values of the non-zero counters."""
    indices, inverse = np.unique(
        _counter_indices(keys, width).ravel(), return_inverse=True
    )
    return indices, np.bincount(inverse, np.tile(weights, DEPTH)).astype(np.int64)


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    hashes = keys.view(np.uint64)
    indices = np.empty((DEPTH, len(keys)), np.int32)
    for row in range(DEPTH):
        hashes = arrays.mix64(hashes + 1)
        indices[row] = hashes % width + row * width
    return indices


def estimate_repeats(
    occurrences: DataFrame,
    counters_per_key: float = COUNTERS_PER_KEY,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Estimate key counts from a materialized table of `key` (a 64-bit hash) and `weight`.

    Returns each `key` whose `estimate` is at least 2, including all with a total weight that high.
    """
    n_rows = max(occurrences.count(), 1)
    n_shards = math.ceil(n_rows / shard_keys)
    width = math.ceil(counters_per_key * n_rows / n_shards)

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, 4 * shard_keys):
            keys, weights = table["key"].to_numpy(), table["weight"].to_numpy()
            order = np.argsort(keys % n_shards)
            shard_ids, starts = np.unique(keys[order] % n_shards, return_index=True)
            rows_by_shard = np.split(order, starts[1:])
            indices, counts = zip(
                *(
                    build_sparse_sketch(keys[rows], weights[rows], width)
                    for rows in rows_by_shard
                )
            )
            query_keys = [np.unique(keys[rows]) for rows in rows_by_shard]
            list_columns = [
                arrays.list_array(np.concatenate(parts), [*map(len, parts)])
                for parts in (indices, counts, query_keys)
            ]
            yield pa.record_batch(
                [shard_ids, *list_columns], ["shard", "cells", "counts", "asked"]
            )

    def merge_shard(sketches: pa.Table) -> pa.Table:
        indices, counts, query_keys = (
            pc.list_flatten(col).to_numpy() for col in sketches.columns[1:]
        )
        merged = CountMinSketch(width)
        keys = np.unique(query_keys)
        merged.merge(indices, counts)
        estimates = merged.estimate(keys)
        return pa.table({"key": keys, "estimate": estimates}).filter(estimates >= 2)

    sketch_schema = (
        "shard long, cells array<int>, counts array<long>, asked array<long>"
    )
    return (
        occurrences.select("key", "weight")
        .mapInArrow(build_partial_sketches, sketch_schema)
        .groupBy("shard")
        .applyInArrow(merge_shard, "key long, estimate long")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
