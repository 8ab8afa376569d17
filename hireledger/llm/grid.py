"""Quantise embeddings to an integer grid so that sums are exact regardless of partitioning."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from hireledger.llm.texts import prepare_workers


class Extent(NamedTuple):
    """Row count, maximum dimensionality and component range of a set of quantised vectors."""

    rows: int
    dimensions: int
    low: int
    high: int


@dataclass(frozen=True)
class Grid:
    """Quantises each component c, cast to double, to the integer `floor(scale * c) + offset`."""

    scale: float = 1024
    offset: int = 0

    def extent(self, vectors: DataFrame) -> Extent:
        """Compute the extent of finite `embedding`s, including the zero that pads short ones."""
        row_count, dimensions, *bounds = vectors.selectExpr(
            "count(*)",
            "nvl(max(size(embedding)), 0)",
            f"floor({self.scale}D * least(min(array_min(embedding)), 0D))",
            f"floor({self.scale}D * greatest(max(array_max(embedding)), 0D))",
        ).first()
        return Extent(row_count, dimensions, *(bound + self.offset for bound in bounds))

    def matrix(self, embeddings: pa.Array, dimensions: int) -> np.ndarray:
        """Return one quantised vector per row. Short vectors are zero-padded before quantising."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        if lengths.max(initial=0) > dimensions:
            raise ValueError(
                f"a vector has {lengths.max()} components, the model {dimensions}"
            )
        matrix = np.zeros((len(embeddings), dimensions))
        matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            embeddings
        ).to_numpy()
        return np.floor(self.scale * matrix).astype(np.int64) + self.offset


def select_finite_vectors(
    vectors: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `vec_id`, `embedding`, and a `carried` struct of the id and `passthrough_cols`.

    Drops vectors that are null or contain a null or non-finite component.
    """
    prepare_workers(vectors.sparkSession)
    # array_contains returns null if there is no match and the array has a null element, so those
    # rows are dropped too.
    for non_finite in "nan", "inf", "-inf":
        vectors = vectors.filter(
            f"NOT array_contains(embedding, float('{non_finite}'))"
        )
    return vectors.select(
        "vec_id", "embedding", struct("vec_id", *passthrough_cols).alias("carried")
    )


def exact_total(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape integer arrays that `measure` returns per batch, as Python integers.

    Each task computes a partial sum, and Spark aggregates these element-wise, so the driver
    collects a single array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object)
        for batch in batches:
            total += measure(batch)
        indices = np.flatnonzero(total)
        values = pa.array(total.take(indices), pa.decimal128(38, 0))
        yield pa.record_batch([indices, values], ["cell", "amount"])

    partial_sums = rows.mapInArrow(
        sum_partition, "cell long, amount decimal(38, 0)"
    ).groupBy("cell")
    indices, values = partial_sums.agg(F.sum("amount")).toArrow().columns
    total = np.zeros(shape, object)
    total.put(indices.to_numpy(), [int(value) for value in values.to_pylist()])
    return total
