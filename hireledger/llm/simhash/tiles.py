"""Exact Hamming-distance search over tiles of fingerprints.

The difference between two popcounts is a lower bound on the Hamming distance. Fingerprints are
therefore tiled by popcount, and tile pairs whose counts differ by more than the radius are pruned.

The full 64-bit popcount prunes only half of all pairs, but the same bound holds for the sum of
per-segment popcount differences. Larger corpora use more segments, which keeps each cell (a bucket
of fingerprints with equal segment popcounts) at about one tile. Comparisons per tile then grow
polylogarithmically with corpus size, and no choice of segments misses a match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, xxhash64

from hireledger.llm.texts import prepare_workers
from hireledger.scaling.groups import repartition_across_cores
from hireledger.sources.scratch import materialize

TILE_ROWS = 8192

# The popcounts of this many segments still fit in a 64-bit cell id.
_MAX_SEGMENTS = 16
# With a large radius, there are so many neighbouring cells that more segments would not pay off.
_MAX_STEPS = 4096
# Number of pairs compared per chunk, sized so that their XOR results fit in the CPU cache.
_CHUNK_PAIRS = 2**16
# Number of edges a task buffers before compacting them.
_MAX_PENDING_LINKS = 2**20


@dataclass(frozen=True)
class Cells:
    """Maps fingerprints to cell ids using the popcounts of `segments` contiguous bit ranges."""

    segments: int
    radius: int

    @classmethod
    def suited_to(cls, n_fingerprints: int, radius: int, tile_rows: int) -> "Cells":
        """Choose the fewest segments at which a random fingerprint's cell should fit one tile."""
        for segments in range(1, _MAX_SEGMENTS + 1):
            cells = cls(segments, radius)
            collision_prob = math.prod(
                math.comb(2 * bits, bits) / 4**bits for bits in cells.widths
            )
            if (
                n_fingerprints * collision_prob <= tile_rows
                or len(cells.steps()) > _MAX_STEPS
            ):
                break
        return cells

    @property
    def widths(self) -> list[int]:
        return [(64 + segment) // self.segments for segment in range(self.segments)]

    @property
    def places(self) -> list[int]:
        """The mixed-radix place value of each segment's popcount in the cell id."""
        return [
            math.prod(bits + 1 for bits in self.widths[:i])
            for i in range(self.segments)
        ]

    def of(self, fingerprint_col: str) -> Column:
        terms = (
            f"bit_count(shiftright({fingerprint_col}, {sum(self.widths[:i])})"
            f" & shiftrightunsigned(-1L, {64 - bits})) * {place}L"
            for i, (bits, place) in enumerate(zip(self.widths, self.places))
        )
        return expr(" + ".join(terms))

    def steps(self) -> list[int]:
        """Return non-negative id offsets to cells with popcounts within L1 distance `radius`."""
        deltas = [0, *self.places, *(-place for place in self.places)]
        offsets = {0}
        for _ in range(self.radius):
            offsets = {offset + delta for offset in offsets for delta in deltas}
        return sorted(offset for offset in offsets if offset >= 0)


def close_fingerprints(
    df: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS, known: str = "false"
) -> DataFrame:
    """Return edges (`a`, `b`) that connect fingerprints within Hamming distance `radius`.

    `df` must be materialized and have distinct, non-null `fingerprint` values. Each task reduces
    its edges to a forest with the same connected components, so dense clusters never emit all
    their pairs.

    Rows matching the SQL predicate `known` have already been compared with each other. They go
    into separate tiles, which are only compared with tiles of new rows.
    """
    prepare_workers(df.sparkSession)
    cells = Cells.suited_to(df.count(), radius, tile_rows)
    bucketed = df.selectExpr("fingerprint", f"({known}) IS TRUE AS known")
    bucketed = bucketed.withColumns(
        {"cell": cells.of("fingerprint"), "lot": xxhash64("fingerprint")}
    )
    known_tiles, new_tiles = (
        f"ceil(count_if({cond}) / {tile_rows})" for cond in ("known", "NOT known")
    )
    tile_counts = materialize(
        bucketed.groupBy("cell").agg(
            expr(f"{known_tiles} + {new_tiles} AS tiles"),
            expr(f"{known_tiles} AS first_new"),
        )
    )
    tile_expr = (
        "if(known, pmod(lot, first_new), first_new + pmod(lot, tiles - first_new))"
    )
    tiles = materialize(
        bucketed.join(tile_counts, "cell")
        .groupBy("cell", expr(f"{tile_expr} AS tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(
                batch["members"], batch["others"], batch["same"].to_pylist()
            )
            edge_chunks = (
                edges
                for left_tile, right_tile, same_tile in tile_pairs
                for edges in find_close_pairs(
                    left_tile.values, right_tile.values, radius, same_tile
                )
            )
            yield pa.record_batch([*_compact_links(edge_chunks)], ["a", "b"])

    return (
        repartition_across_cores(
            candidate_tile_pairs(tile_counts, cells),
            "cell",
            "tile",
            "other_cell",
            "other_tile",
        )
        .join(tiles, ["cell", "tile"])
        .join(
            tiles.toDF("other_cell", "other_tile", "others"),
            ["other_cell", "other_tile"],
        )
        .selectExpr(
            "members", "others", "cell = other_cell AND tile = other_tile AS same"
        )
        .mapInArrow(compare_tiles, "a long, b long")
    )


def candidate_tile_pairs(tile_counts: DataFrame, cells: Cells) -> DataFrame:
    """Return the tile pairs that include a new tile and are not pruned by the popcount bound.

    `tile_counts` has columns `cell`, `tiles` (tile count) and `first_new` (first new tile index).
    """
    min_other_tile = (
        "greatest(if(step = 0, tile, 0), if(tile < first_new, other_first_new, 0))"
    )
    return (
        tile_counts.withColumn(
            "step", expr(f"explode(array({', '.join(map(str, cells.steps()))}))")
        )
        .withColumn("other_cell", expr("cell + step"))
        .join(
            tile_counts.toDF("other_cell", "other_tiles", "other_first_new"),
            "other_cell",
        )
        .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
        .filter(f"{min_other_tile} < other_tiles")
        .withColumn(
            "other_tile", expr(f"explode(sequence({min_other_tile}, other_tiles - 1))")
        )
        .select("cell", "tile", "other_cell", "other_tile")
    )


def find_close_pairs(
    left_tile: pa.Array, right_tile: pa.Array, radius: int, same_tile: bool = False
) -> Iterator[np.ndarray]:
    """Yield pairs within `radius` as 2 x N arrays. Self-comparisons skip lower-triangle blocks."""
    left_tile = left_tile.to_numpy().view(np.uint64)
    right_tile = right_tile.to_numpy().view(np.uint64)
    chunk_rows = max(_CHUNK_PAIRS // len(right_tile), 1)
    for start in range(0, len(left_tile), chunk_rows):
        left = left_tile[start : start + chunk_rows]
        right = right_tile[start if same_tile else 0 :]
        distances = np.bitwise_count(left[:, None] ^ right)
        if same_tile:
            np.fill_diagonal(distances, 65)
        if distances.min() <= radius:
            row, column = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([left[row], right[column]]).view(np.int64)


def _compact_links(edge_chunks: Iterator[np.ndarray]) -> np.ndarray:
    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for edges in edge_chunks:
        pending.append(edges)
        n_pending += edges.shape[1]
        if n_pending > _MAX_PENDING_LINKS:
            pending = [_to_star_links(np.hstack(pending))]
            n_pending = 0
    return _to_star_links(np.hstack(pending))


def _to_star_links(edges: np.ndarray) -> np.ndarray:
    """Return edges from the minimum node of each connected component to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
