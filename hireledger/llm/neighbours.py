"""Approximate nearest neighbour search by cosine similarity, using one-bit quantization.

Each unit vector is encoded as the sign bits of its randomly rotated residual from the centroid,
plus two scalars: one makes the inner product with the signs an unbiased estimate, and the other
scales its error (Gao and Long, "RaBitQ", 2024). Only vectors whose upper bound reaches a query's
current k-th best score are reranked at full precision.

Queries and index are both partitioned into blocks and cogrouped into tiles, one per pair of blocks,
so neither has to fit on one machine. Each tile returns at most k rows per query. Duplicate vectors
are pruned first, so only those that can win the tie-break are shuffled and reranked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from hireledger.llm import arrays
from hireledger.session import add_package_to_workers
from hireledger.sources.scratch import materialize

# Target size in bytes of the full-precision vectors on each side of a tile.
BLOCK_BYTES = 16 * 2**20
# Number of array elements held in memory per chunk within a tile.
_CHUNK_CELLS = 2**20
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    centroid: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, the estimator's `scale` and its standard `error`."""
        residuals = (_l2_normalize(vectors) - self.centroid) @ self.rotation
        dimensions = len(self.centroid)
        squared_norms = np.square(residuals).sum(1)
        l1_norms = np.abs(residuals).sum(1)
        scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        variance = np.maximum(dimensions * scale**2 - squared_norms, 0) / max(
            dimensions - 1, 1
        )
        return np.packbits(residuals > 0, axis=1), scale, np.sqrt(variance)

    def decode(self, bits: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Return rotated vectors whose dot product with a rotated unit query estimates the cosine."""
        signs = (
            np.unpackbits(bits, axis=1, count=len(self.centroid)).astype(np.float32) * 2
            - 1
        )
        return signs * scale[:, None] + (self.centroid @ self.rotation).astype(
            np.float32
        )

    def rotate(self, queries: np.ndarray) -> np.ndarray:
        return (_l2_normalize(queries) @ self.rotation).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """Quantized index. `rows` has `vec_id`, the original `embedding`, `bits`, `scale` and `error`.

    Cosine similarity requires equal dimensions, so each dimension has its own quantizer and tiles.
    """

    quantizers: dict[int, Quantizer]
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find up to k nearest rows of the same dimension for each query (`vec_id`, `embedding`).

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine
        similarity of the original vectors. Ties go to the smaller id. A true neighbour is missed
        only if its score is underestimated by more than `confidence` standard errors. Rows with
        the query's own id are excluded. Invalid queries (see `build_index`) return no rows, and
        queries are deduplicated by id, keeping the smallest vector. Other columns are ignored.
        """
        quantizers = self.quantizers
        queries = _select_valid_vectors(queries)
        dim_col = F.size("embedding")
        queries = materialize(
            queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )

        def count_blocks(df: DataFrame) -> Column:
            """Return a column with the number of blocks needed for each row's dimension."""
            num_blocks = expr(
                f"int(ceil(count(*) / greatest({block_bytes} DIV (8 * length), 1)))"
            )
            counts = (
                df.select(dim_col.alias("length"))
                .groupBy("length")
                .agg(num_blocks)
                .collect()
            )
            map_entries = ", ".join(
                f"{size}, {count}" for size, count in [(0, 1), *counts]
            )
            return coalesce(expr(f"map({map_entries})")[dim_col], lit(1))

        def hash_to_block(num_blocks: Column) -> Column:
            return pmod(xxhash64("vec_id", spark_partition_id()), num_blocks).cast(
                "int"
            )

        def explode_blocks(num_blocks: Column) -> Column:
            return explode(sequence(lit(0), num_blocks - 1))

        def prune_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch["embedding"].value_lengths().to_numpy()
                yield from (
                    prune_duplicate_vectors(batch.filter(sizes == n), k)
                    for n in np.unique(sizes)
                )

        def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            if not len(query_rows) or not len(index_rows):
                return _MATCHES_SCHEMA.empty_table()
            quantizer = quantizers[len(index_rows["embedding"][0])]
            return _Shard(quantizer, prune_duplicate_vectors(index_rows, k)).search(
                query_rows, k, confidence
            )

        shards = count_blocks(self.rows)
        blocks = count_blocks(queries)
        query_side = queries.withColumn("block", hash_to_block(blocks)).withColumn(
            "shard", explode_blocks(shards)
        )
        index_side = self.rows.mapInArrow(prune_batches, self.rows.schema)
        index_side = index_side.withColumn("shard", hash_to_block(shards)).withColumn(
            "block", explode_blocks(blocks)
        )
        query_side, index_side = (
            df.withColumn("length", dim_col).groupBy("length", "shard", "block")
            for df in (query_side, index_side)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            query_side.cogroup(index_side)
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Build an index from `vec_id` and `embedding`. Embeddings may have different dimensions.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. Duplicate rows are all indexed. Other columns are ignored, and
    searching an empty index returns no rows.
    """
    add_package_to_workers(vectors.sparkSession)
    vectors = _select_valid_vectors(vectors)
    components = vectors.selectExpr(
        "norm", "size(embedding) AS size", "posexplode(embedding)"
    )
    means = (
        components.groupBy("size", "pos").agg(expr("avg(col / norm) AS mean")).collect()
    )
    quantizers = {}
    for size, rows in groupby(sorted(means), lambda row: row.size):
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(size, size))
        )
        # Round so that floating-point summation order does not affect the centroid.
        quantizers[size] = Quantizer(np.round([row.mean for row in rows], 6), rotation)

    @arrow_udf("bits binary, scale float, error float")
    def encode(embeddings: pa.Array) -> pa.Array:
        sizes = embeddings.value_lengths().to_numpy()
        codes, (scale, error) = np.empty(len(sizes), object), np.empty(
            (2, len(sizes)), np.float32
        )
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            matrix = _to_matrix(embeddings.take(rows), size)
            bits, scale[rows], error[rows] = quantizers[size].encode(matrix)
            codes[rows] = np.fromiter(map(bytes, bits), object)
        fields = [pa.array(codes, pa.binary()), scale, error]
        return pa.StructArray.from_arrays(fields, ["bits", "scale", "error"])

    encoded = vectors.withColumn("code", encode("embedding"))
    return VectorIndex(
        quantizers, materialize(encoded.select("vec_id", "embedding", "code.*"))
    )


def prune_duplicate_vectors[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, k: int
) -> Rows:
    """Drop duplicate vectors that cannot appear in any query's top k.

    Ties go to the smaller id and each query excludes one id, so it is enough to keep the k + 1
    smallest ids per distinct vector, with at most k rows each.
    """
    dimensions = len(rows["embedding"][0])
    components = arrays.lists_to_matrix(rows["embedding"], dimensions).ravel()
    group_ids = arrays.ngram_ids(
        components, np.arange(len(rows)) * dimensions, dimensions
    )
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((ids, group_ids))
    group_sizes = np.bincount(group_ids)
    is_new_id = arrays.changes(ids[order], group_sizes)
    starts, run_lengths = arrays.find_runs(is_new_id)
    keep_mask = arrays.concat_ranges(0, arrays.sums(is_new_id, group_sizes)) <= k
    return rows.take(
        order[
            arrays.concat_ranges(
                starts[keep_mask], np.minimum(run_lengths[keep_mask], k)
            )
        ]
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))) AS norm"
    # Spark orders NaN above infinity, and a null component makes the norm null.
    is_valid = "vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", norm).filter(
        is_valid
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return arrays.lists_to_matrix(embeddings, dimensions).astype(np.float64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Shard:
    """The in-memory partition of the index searched by one tile."""

    def __init__(self, quantizer: Quantizer, rows: pa.Table):
        self._quantizer = quantizer
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], len(quantizer.centroid))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        self._decoded = quantizer.decode(bits, rows["scale"].to_numpy())
        # Add a margin for float32 rounding error.
        self._errors = rows["error"].to_numpy() + np.float32(1e-5)

    def search(self, queries: pa.Table, k: int, confidence: float) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["embedding"], self._vectors.shape[1])
        chunks = arrays.slice_by_budget(
            np.full(len(query_ids), len(self._ids)), _CHUNK_CELLS
        )
        return pa.concat_tables(
            self._nearest(query_ids[c], vectors[c], k, confidence) for c in chunks
        )

    def _nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> pa.Table:
        estimates = self._quantizer.rotate(queries) @ self._decoded.T
        not_self = query_ids[:, None] != self._ids
        thresholds = self._floor(queries, estimates, not_self, k)
        query_idx, row_idx = np.nonzero(
            (estimates + confidence * self._errors >= thresholds) & not_self
        )
        scores = self._cosines(queries, query_idx, row_idx)
        candidates = np.flatnonzero(scores >= thresholds[query_idx, 0])
        query_idx = query_idx[candidates]
        vec_ids = self._ids[row_idx[candidates]]
        scores = scores[candidates]
        top_k = np.lexsort((vec_ids, -scores, query_idx))[
            arrays.concat_ranges(0, np.bincount(query_idx)) < k
        ]
        return pa.table(
            [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
            _MATCHES_SCHEMA.names,
        )

    def _floor(
        self, queries: np.ndarray, estimates: np.ndarray, not_self: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by reranking its top estimates."""
        num_probes = 8 * k
        if len(self._ids) <= num_probes:
            return np.full((len(queries), 1), -np.inf)
        row_idx = np.argpartition(estimates, -num_probes, axis=1)[
            :, -num_probes:
        ].ravel()
        query_idx = np.repeat(np.arange(len(queries)), num_probes)
        scores = np.where(
            not_self[query_idx, row_idx],
            self._cosines(queries, query_idx, row_idx),
            -np.inf,
        )
        return np.sort(scores.reshape(-1, num_probes), axis=1)[:, [-k]]

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        dot_products = np.empty(len(row_idx))
        for chunk in arrays.slice_by_budget(
            np.full(len(row_idx), queries.shape[1]), _CHUNK_CELLS // 16
        ):
            dot_products[chunk] = (
                queries[query_idx[chunk]] * self._vectors[row_idx[chunk]]
            ).sum(1)
        return dot_products / (
            np.linalg.norm(queries, axis=1)[query_idx] * self._norms[row_idx]
        )
