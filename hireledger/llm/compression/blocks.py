"""Nearest-centroid search over flat blocks of nearby points.

All subvectors are sorted once along a Hilbert curve and split into blocks. Each block stores the
bounding box and sum of its points. Distances to the bounding box prune centroids for the whole
block, so its points are compared only with the remaining candidates. If a single candidate remains,
a k-means iteration uses the precomputed sum without scanning the points.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hireledger.llm import arrays
from hireledger.llm.compression.hilbert import LEVELS, hilbert_keys
from hireledger.llm.grid import Extent, Grid
from hireledger.sources.scratch import materialize

BLOCK_ROWS = 64

_SUBVECTORS_SCHEMA = "part int, key binary, serial long, point array<int>"
_BLOCKS_SCHEMA = (
    "part int, low array<int>, high array<int>, sums array<long>,"
    " serials array<long>, points array<int>"
)
# Budget, in array elements, for each chunk of bounding-box distance computations.
_CHUNK_CELLS = 2**16
# Fraction of vectors allowed to fall outside each end of the Hilbert curve's range.
_OUTLIER_FRACTION = 0.02


def build_sorted_blocks(
    points: DataFrame,
    grid: Grid,
    extent: Extent,
    parts: int,
    width: int,
    block_rows: int,
) -> DataFrame:
    """Split (`serial`, `embedding`) rows into subvectors and materialize each subspace's blocks.

    Using `serial` as a sort tiebreaker spreads duplicate vectors across partitions to avoid skew.
    """
    span = extent.high - extent.low + 1
    if parts * width * span**2 >= 2**62 or max(-extent.low, extent.high) >= 2**31:
        raise ValueError(
            f"squared distances at scale {grid.scale} exceed 64 bits; choose less"
        )
    low, high = _inlier_range(points, grid)

    def add_hilbert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subvectors = grid.matrix(batch["embedding"], parts * width).reshape(
                -1, width
            )
            cells = ((subvectors.clip(low, high) - low) << LEVELS) // (high - low + 1)
            keys = np.ascontiguousarray(hilbert_keys(cells))
            key_type = pa.binary(keys.shape[1])
            buffers = [None, pa.py_buffer(keys)]
            yield pa.record_batch(
                {
                    "part": np.tile(np.arange(parts, dtype=np.int32), len(batch)),
                    "key": pa.Array.from_buffers(key_type, len(keys), buffers).cast(
                        pa.binary()
                    ),
                    "serial": np.repeat(batch["serial"].to_numpy(), parts),
                    "point": arrays.matrix_to_lists(subvectors.astype(np.int32)),
                }
            )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (split_into_blocks(batch, width, block_rows) for batch in batches)

    order_by = ["part", "key", "serial"]
    keyed = points.select("serial", "embedding").mapInArrow(
        add_hilbert_keys, _SUBVECTORS_SCHEMA
    )
    hilbert_sorted = (
        keyed.repartitionByRange(*order_by).sortWithinPartitions(*order_by).drop("key")
    )
    return materialize(hilbert_sorted.mapInArrow(build_blocks, _BLOCKS_SCHEMA))


def _inlier_range(points: DataFrame, grid: Grid) -> tuple[int, int]:
    """Return the grid range for the Hilbert curve. This affects performance, never results.

    With the full range, one extreme outlier would collapse all other points into one unsorted cell.
    """
    bounds = points.selectExpr(
        f"percentile_approx(array_min(embedding), {_OUTLIER_FRACTION}D, 200)",
        f"percentile_approx(array_max(embedding), {1 - _OUTLIER_FRACTION}D, 200)",
    ).first()
    low, high = sorted(
        math.floor(grid.scale * (bound or 0)) + grid.offset for bound in bounds
    )
    return low, high


def split_into_blocks(
    batch: pa.RecordBatch, width: int, block_rows: int
) -> pa.RecordBatch:
    """Group consecutive rows of the same subspace into blocks with bounding boxes and sums."""
    part = batch["part"].to_numpy()
    points = arrays.lists_to_matrix(batch["point"], width)
    _, rows_per_part = arrays.find_runs(arrays.changes(part))
    starts, sizes = arrays.find_runs(
        arrays.concat_ranges(0, rows_per_part) % block_rows == 0
    )
    return pa.record_batch(
        {
            "part": part[starts],
            "low": arrays.matrix_to_lists(np.minimum.reduceat(points, starts)),
            "high": arrays.matrix_to_lists(np.maximum.reduceat(points, starts)),
            "sums": arrays.matrix_to_lists(
                np.add.reduceat(points, starts, dtype=np.int64)
            ),
            "serials": arrays.list_array(batch["serial"], sizes),
            "points": arrays.list_array(points.ravel(), sizes * width),
        }
    )


def candidate_centroid_mask(
    low: np.ndarray, high: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Return a mask per bounding box of the centroids that could be nearest to a point in it.

    The best centroid minimises the distance to its farthest corner. Any other is pruned unless, at
    the corner most favourable to it, it is closer than the best or ties with a lower index (Kanungo
    et al., "An efficient k-means clustering algorithm", 2002).
    """
    dist_low = np.square(low[:, None] - entries)
    dist_high = np.square(high[:, None] - entries)
    box = np.arange(len(low))
    best = np.maximum(dist_low, dist_high).sum(2).argmin(1)
    dist_low -= dist_low[box, best][:, None]
    dist_high -= dist_high[box, best][:, None]
    margin = np.minimum(dist_low, dist_high).sum(2)
    return (margin < 0) | (margin == 0) & (np.arange(len(entries)) <= best[:, None])


class CodebookSearcher:
    """Integer nearest-centroid search in one codebook, for components between `low` and `high`.

    A centroid's score is its squared distance minus that of the first centroid. If all scores fit
    in 32 bits, two centroids are packed into each 64-bit multiplication, with a bias that keeps
    both halves positive.
    """

    def __init__(self, entries: np.ndarray, low: int, high: int):
        span = max(high, int(entries.max())) - min(low, int(entries.min()))
        self._is_paired = entries.shape[1] * span**2 < 2**31
        self._origin = entries[0]
        shifted = entries - entries[0]
        constants = np.square(shifted).sum(1) + (2**31 if self._is_paired else 0)
        self._terms = np.column_stack([-2 * shifted, constants])

    def nearest(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index.

        `candidates` lists the centroid indices to search and must be in ascending order.
        """
        if not self._is_paired:
            return candidates[self._scores(points, self._terms[candidates]).argmin(1)]
        padded = np.append(candidates, candidates[-1])
        pairs = self._terms[padded[:-1:2]] + (self._terms[padded[1::2]] << 32)
        return padded[self._scores(points, pairs).view("<u4").argmin(1)]

    def _scores(self, points: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return (points - self._origin) @ terms[:, :-1].T + terms[:, -1]


class BlockBatch:
    """A batch of blocks to search against `codebooks`, shaped (parts, entries, width)."""

    def __init__(self, batch: pa.RecordBatch, codebooks: np.ndarray):
        self._batch = batch
        self._codebooks = codebooks
        width = codebooks.shape[2]
        self._part = batch["part"].to_numpy()
        self._low, self._high = (
            arrays.lists_to_matrix(batch[bound], width) for bound in ("low", "high")
        )
        self._points = pc.list_flatten(batch["points"]).to_numpy().reshape(-1, width)
        self._sizes = pc.list_value_length(batch["points"]).to_numpy() // width

    def totals(self) -> np.ndarray:
        """Return the component sums, followed by the point count, per subspace and centroid."""
        parts, entries, width = self._codebooks.shape
        block_sums = arrays.lists_to_matrix(self._batch["sums"], width)
        block_labels = np.full(len(self._part), -1)
        point_labels = np.full(len(self._points), -1)
        for block, searcher, rows, candidates in self._shortlisted():
            offset = self._part[block] * entries
            if len(candidates) == 1:
                block_labels[block] = offset + candidates[0]
            else:
                point_labels[rows] = offset + searcher.nearest(
                    self._points[rows], candidates
                )
        totals = np.zeros((parts * entries, width + 1), np.int64)
        _scatter_add_rows(totals, block_labels, block_sums, self._sizes)
        _scatter_add_rows(
            totals, point_labels, self._points, np.ones_like(point_labels)
        )
        return totals.reshape(parts, entries, width + 1)

    def assignments(self) -> pa.RecordBatch:
        """Return each point's `serial`, `part`, nearest centroid (`entry`) and squared `distance`."""
        labels = np.empty(len(self._points), np.int32)
        for _, searcher, rows, candidates in self._shortlisted():
            labels[rows] = (
                searcher.nearest(self._points[rows], candidates)
                if len(candidates) > 1
                else candidates
            )
        part = np.repeat(self._part, self._sizes)
        distance = np.square(self._points - self._codebooks[part, labels]).sum(1)
        columns = [pc.list_flatten(self._batch["serials"]), part, labels, distance]
        return pa.record_batch(columns, ["serial", "part", "entry", "distance"])

    def _shortlisted(self) -> Iterator[tuple[int, CodebookSearcher, slice, np.ndarray]]:
        offsets = arrays.lengths_to_offsets(self._sizes)
        for part in np.unique(self._part):
            blocks = np.flatnonzero(self._part == part)
            centroids = self._codebooks[part]
            low, high = self._low[blocks], self._high[blocks]
            searcher = CodebookSearcher(centroids, int(low.min()), int(high.max()))
            for chunk in arrays.slice_by_budget(
                np.full(len(blocks), centroids.size), _CHUNK_CELLS
            ):
                for block, mask in zip(
                    blocks[chunk],
                    candidate_centroid_mask(low[chunk], high[chunk], centroids),
                ):
                    yield block, searcher, slice(
                        *offsets[block : block + 2]
                    ), np.flatnonzero(mask)


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> None:
    """Add `sums` and `counts` in place to the rows of `totals` at `indices`, skipping index -1."""
    rows = np.flatnonzero(indices >= 0)
    for total, values in zip(totals.T, [*sums[rows].T, counts[rows]]):
        np.add.at(total, indices[rows], values.astype(np.int64))
