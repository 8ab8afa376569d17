"""PCA whitening of embeddings using their exact covariance.

The scatter matrix is bit-sliced. Each dimension of a batch is shifted to start at zero and split
into bit planes, which are packed across rows into 64-bit words. The dot product of two dimensions
is then the weighted popcount of the bitwise ANDs of their planes. The sums are centred in integer
arithmetic, so nothing is rounded until the eigendecomposition, and neither data offsets nor
partitioning can cause a loss of precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr

from hireledger.llm import arrays
from hireledger.llm.grid import Grid, exact_total, select_finite_vectors
from hireledger.llm.saving import Saveable

# Rows packed per chunk, sized so that all their bit planes fit in the CPU cache.
_CHUNK_ROWS = 4096
# Bit plane pairs counted per chunk, sized so that their counters also fit in the cache.
_CHUNK_PAIRS = 2**16
# Up to this magnitude, products summed over 2 ** 46 rows fit in 38 digits.
_MAX_COMPONENT_VALUE = 2**40


@dataclass(frozen=True)
class Whitener(Saveable):
    """PCA whitening model fitted on `rows` quantized vectors with per-dimension `sums`.

    Each column of `axes` is a unit eigenvector, ordered by descending eigenvalue in `variances`.
    """

    grid: Grid
    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each principal axis."""
        return self.variances / self.total_variance

    def whiten(
        self, vectors: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Centre the `embedding`s, project them onto the axes and scale each axis to unit variance.

        Returns `vec_id`, the `passthrough_cols`, the `whitened` array and the exact decimal
        `deviation`: the squared distance from the mean in grid units, times `rows` squared. Vectors
        are dropped and padded as in `fit_whitener`; exceeding the fitted dimension raises an error.
        IDs may be null or duplicated, and other columns are ignored. Does not shuffle.
        """

        @arrow_udf("whitened array<double>, deviation decimal(38, 0)")
        def whiten_batch(embeddings: pa.Array) -> pa.Array:
            whitened, deviations = self._measure(
                self.grid.matrix(embeddings, len(self.sums))
            )
            fields = [
                arrays.matrix_to_lists(whitened),
                pa.array(deviations, pa.decimal128(38, 0)),
            ]
            return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        whitened_df = select_finite_vectors(vectors, passthrough_cols).withColumn(
            "measured", whiten_batch("embedding")
        )
        return whitened_df.select("carried.*", "measured.*")

    def restore(self, whitened: Column | str) -> Column:
        """Reconstruct embeddings from whitened coordinates, preserving nulls.

        Variation outside the retained axes is lost. With all axes retained, the result is the
        centre of the vector's grid cell.
        """
        mean = (
            (self.sums / max(self.rows, 1)).astype(np.float64) - self.grid.offset + 0.5
        )
        inverse_transform = (self.axes * np.sqrt(self.variances)).T

        @arrow_udf("array<double>")
        def restore_batch(coordinates: pa.Array) -> pa.Array:
            valid_coordinates = arrays.lists_to_matrix(
                coordinates.drop_null(), len(inverse_transform)
            )
            points = np.zeros((len(coordinates), len(mean)))
            points[np.asarray(coordinates.is_valid())] = (
                valid_coordinates @ inverse_transform + mean
            ) / self.grid.scale
            return pc.if_else(
                coordinates.is_valid(), arrays.matrix_to_lists(points), None
            )

        return restore_batch(whitened)

    def _measure(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the integer part of the mean in integer arithmetic so only small values remain.
        n = max(self.rows, 1)
        offsets = points - (self.sums // n).astype(np.int64)
        remainders = self.sums % n
        centred = offsets - (remainders / n).astype(np.float64)
        max_offset = int(np.abs(offsets).max(initial=0))
        dtype = (
            np.int64
            if len(self.sums) * max_offset * max(max_offset, n) < 2**63
            else object
        )
        offsets = offsets.astype(dtype)
        squared_norms = (offsets * offsets).sum(1).astype(object)
        cross_terms = (offsets @ remainders.astype(dtype)).astype(object)
        deviations = (
            n * n * squared_norms - 2 * n * cross_terms + sum(remainders * remainders)
        )
        return centred @ (self.axes / np.sqrt(self.variances)), deviations


@dataclass(frozen=True)
class Scatter(Saveable):
    """Running `sums` and upper-triangular summed `products` of `rows` quantized vectors.

    All values are Python integers, so incremental updates give exactly the same result as a single
    pass over the full corpus, without rereading earlier loads.
    """

    grid: Grid
    rows: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, grid: Grid = Grid()) -> "Scatter":
        return cls(grid, 0, np.zeros(0, object), np.zeros((0, 0), object))

    def including(self, vectors: DataFrame) -> "Scatter":
        """Return a copy updated with these `embedding`s, dropped or padded as in `fit_whitener`."""
        grid = self.grid
        vectors = select_finite_vectors(vectors).select("embedding")
        num_rows, max_length, min_value, max_value = grid.extent(vectors)
        if max(-min_value, max_value) > _MAX_COMPONENT_VALUE:
            raise ValueError(
                f"products at scale {grid.scale} exceed 38 digits; choose less"
            )
        dimensions = max(max_length, len(self.sums))
        moments = self._padded(dimensions) + exact_total(
            vectors,
            lambda batch: raw_moments(grid.matrix(batch["embedding"], dimensions)),
            (dimensions + 1, dimensions),
        )
        return Scatter(grid, self.rows + num_rows, moments[-1], moments[:-1])

    def whitener(self, components: int) -> Whitener:
        """Build a `Whitener` from the top principal axes, as described in `fit_whitener`."""
        n, sums = self.rows, self.sums
        centred = n * (self.products + np.triu(self.products, 1).T) - np.outer(
            sums, sums
        )
        covariance = (centred / max(n * n, 1)).astype(np.float64)

        variances, axes = np.linalg.eigh(covariance)
        tolerance = len(sums) * np.finfo(np.float64).eps * variances.max(initial=0)
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
        axes = axes[:, top_indices] * [
            np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]
        ]
        return Whitener(
            self.grid, n, sums, axes, variances[top_indices], covariance.trace()
        )

    def _padded(self, dimensions: int) -> np.ndarray:
        """Return the accumulated `raw_moments` as if vectors were padded with quantized zeros."""
        current_dims = len(self.sums)
        zero_point = np.full(dimensions, self.grid.offset, object)
        sums = np.concatenate([self.sums, self.rows * zero_point[current_dims:]])
        products = np.triu(np.outer(sums, zero_point))
        products[:current_dims, :current_dims] = self.products
        return np.vstack([products, sums])


def fit_whitener(vectors: DataFrame, components: int, grid: Grid = Grid()) -> Whitener:
    """Fit up to `components` principal axes to the population covariance of all `embedding`s.

    Vectors that are null or contain a null or non-finite value are dropped, shorter ones are
    zero-padded to the longest, and duplicate rows are all counted. A zero-variance direction cannot
    be whitened, so the number of axes is capped at the rank of the covariance: zero for empty
    input, a single row or identical rows. Each axis' largest-magnitude entry is positive, and axes
    of equal variance form an arbitrary orthonormal basis of their eigenspace. Raises `ValueError`
    if a quantized value exceeds 2 ** 40 in magnitude.
    """
    return Scatter.empty(grid).including(vectors).whitener(components)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the largest absolute difference between the `whitened` covariance and the identity."""
    n, *means = whitened.select(
        count("*"), *(expr(f"avg(whitened[{axis}])") for axis in range(components))
    ).first()
    if not n or not components:
        return 0.0
    centred = whitened.selectExpr(
        *(f"whitened[{i}] - ({m}D) AS c{i}" for i, m in enumerate(means))
    )
    pairs = [*combinations_with_replacement(range(components), 2)]
    sums = centred.selectExpr(
        *(f"sum(c{row} * c{column})" for row, column in pairs)
    ).first()
    return max(
        abs(total / n - (row == column)) for total, (row, column) in zip(sums, pairs)
    )


def raw_moments(points: np.ndarray) -> np.ndarray:
    """Return the upper triangle of `points.T @ points` above a row of sums, as Python integers."""
    moments = np.zeros((points.shape[1] + 1, points.shape[1]), object)
    for start in range(0, len(points), _CHUNK_ROWS):
        chunk = points[start : start + _CHUNK_ROWS]
        shift = chunk.min(0)
        shifted = chunk - shift
        shift = shift.astype(object)
        shifted_sums = shifted.sum(0).astype(object)
        sums = shifted_sums + len(chunk) * shift
        shift_correction = np.outer(shift, sums) + np.outer(shifted_sums, shift)
        moments[:-1] += cross_products(bit_planes(shifted)) + np.triu(shift_correction)
        moments[-1] += sums
    return moments


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack non-negative integers into 64-bit words indexed by (dimension, bit, 64-row group)."""
    num_rows, dimensions = values.shape
    max_value = int(values.max(initial=0))
    columns = np.zeros(
        (dimensions, -(-num_rows // 64) * 64), np.min_scalar_type(max_value)
    )
    columns[:, :num_rows] = values.T
    planes = [
        np.packbits(columns >> bit & 1, axis=1)
        for bit in range(max_value.bit_length() or 1)
    ]
    return np.stack(planes, axis=1).view(np.uint64)


def cross_products(planes: np.ndarray) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix of the dimensions encoded in `planes`.

    Each block of dimensions is ANDed word by word with itself and all later dimensions, and the
    popcounts accumulate in a narrow counter per pair of planes. Bit weights are applied once, to
    the final counts.
    """
    dimensions, num_bits, num_words = planes.shape
    dtype = np.int64 if 64 * num_words * 4**num_bits < 2**63 else object
    weights = np.array([2**bit for bit in range(num_bits)], dtype)
    planes_by_word = np.ascontiguousarray(planes.reshape(-1, num_words).T)
    products = np.zeros((dimensions, dimensions), dtype)
    for block in arrays.slice_by_budget(
        np.arange(dimensions, 0, -1) * num_bits**2, _CHUNK_PAIRS
    ):
        remaining_planes = planes_by_word[:, block.start * num_bits :]
        block_size = block.stop - block.start
        counts = np.zeros(
            (block_size * num_bits, remaining_planes.shape[1]),
            np.min_scalar_type(64 * num_words),
        )
        for word in remaining_planes:
            counts += np.bitwise_count(word[: len(counts), None] & word)
        weighted = weights @ counts.reshape(block_size, num_bits, -1).astype(dtype)
        products[block, block.start :] = (
            weighted.reshape(block_size, -1, num_bits) @ weights
        )
    return np.triu(products)
