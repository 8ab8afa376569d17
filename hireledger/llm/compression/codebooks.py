"""Fit codebooks with exact integer k-means and use them to encode vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
)

from hireledger.llm import arrays
from hireledger.llm.compression.blocks import (
    BLOCK_ROWS,
    BlockBatch,
    build_sorted_blocks,
)
from hireledger.llm.grid import Grid, exact_total, select_finite_vectors
from hireledger.llm.saving import Saveable
from hireledger.sources.scratch import materialize


@dataclass(frozen=True)
class Codebooks(Saveable):
    """Fitted codebooks. `entries` holds integer grid centroids, shaped (parts, entries, width)."""

    entries: np.ndarray
    grid: Grid

    def encode(self, vectors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors as `compress_vectors` does. Fails if one has too many dimensions."""
        parts, _, width = self.entries.shape
        points = _with_serial_id(select_finite_vectors(vectors, carry))
        extent = self.grid.extent(points)
        if extent.rows and not self.entries.size:
            raise ValueError("codebooks that were fitted on no vectors cannot code any")
        blocks = build_sorted_blocks(
            points, self.grid, extent, parts, width, BLOCK_ROWS
        )
        return _encode_vectors(self.entries, points, blocks)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code using grid cell midpoints. Null decodes to null."""
        midpoints = (self.entries - self.grid.offset + 0.5) / self.grid.scale
        parts, _, width = midpoints.shape

        @arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            labels = np.frombuffer(
                b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
            )
            decoded = midpoints[np.arange(parts), labels.reshape(-1, parts)].reshape(
                -1, parts * width
            )
            return pc.if_else(codes.is_valid(), arrays.matrix_to_lists(decoded), None)

        return decode_batch(code)


class Compressed(NamedTuple):
    codebooks: Codebooks
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    grid: Grid = Grid(),
    carry: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> Compressed:
    """Fit a codebook for each of `parts` equal-width subspaces and encode every `embedding`.

    Centroids are initialised from the `entries` vectors with the lowest `vec_id`, or from all
    vectors if there are fewer. Each iteration assigns subvectors to their nearest centroid (lowest
    index on ties) and updates each non-empty cluster's centroid to the floor of its mean. Fitting
    stops early on convergence. Results are independent of partitioning and `block_rows`.

    Output rows have `vec_id`, the `carry` columns, `code` (one byte per subvector) and `error` (the
    squared distance on the grid). Null vectors and vectors with a null or non-finite component are
    dropped. The rest, including empty ones, are zero-padded to the maximum length rounded up to a
    multiple of `parts`. Rows are not deduplicated. Ties on id are broken by vector, and null ids
    sort last. Other columns are ignored. Empty input produces no rows and empty codebooks.
    Raises `ValueError` if components are large enough for the squared error to overflow 64 bits.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            f"cannot code {parts} parts of {entries} entries in one byte each"
        )
    points = _with_serial_id(select_finite_vectors(vectors, carry))
    extent = grid.extent(points)
    width = max(-(-extent.dimensions // parts), 1)
    blocks = build_sorted_blocks(points, grid, extent, parts, width, block_rows)

    ordered = points.orderBy(asc_nulls_last("vec_id"), "embedding").select("embedding")
    seeds = grid.matrix(
        ordered.limit(entries).toArrow()[0].combine_chunks(), parts * width
    )
    centroids = seeds.reshape(-1, parts, width).swapaxes(0, 1).copy()
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(centroids, blocks)
        if np.array_equal(prev_centroids, centroids):
            break
    return Compressed(
        Codebooks(centroids, grid), _encode_vectors(centroids, points, blocks)
    )


def _with_serial_id(points: DataFrame) -> DataFrame:
    """Materialize a surrogate key, `serial`, to rejoin subvectors, since ids may not be unique."""
    return materialize(points.withColumn("serial", monotonically_increasing_id()))


def _update_centroids(entries: np.ndarray, blocks: DataFrame) -> np.ndarray:
    shape = (*entries.shape[:2], entries.shape[2] + 1)
    totals = exact_total(
        blocks.drop("serials"), lambda batch: BlockBatch(batch, entries).totals(), shape
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return np.where(counts > 0, means, entries)


def _encode_vectors(
    entries: np.ndarray, points: DataFrame, blocks: DataFrame
) -> DataFrame:
    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (BlockBatch(batch, entries).assignments() for batch in batches)

    entry_exprs = ", ".join(
        f"max(if(part = {part}, entry, 0))" for part in range(len(entries))
    )
    codes = (
        blocks.drop("sums")
        .mapInArrow(assign_centroids, "serial long, part int, entry int, distance long")
        .groupBy("serial")
        .agg(
            expr(
                f"unhex(format_string('{'%02x' * len(entries)}', {entry_exprs})) AS code"
            ),
            expr("sum(distance) AS error"),
        )
    )
    return points.join(codes, "serial").select("carried.*", "code", "error")
