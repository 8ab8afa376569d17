"""Test product quantization against a brute-force k-means reference."""

import math
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm import arrays, queries
from hireledger.llm.compression import Codebooks, blocks, compress_vectors
from hireledger.llm.compression.hilbert import hilbert_keys
from hireledger.llm.grid import Grid, exact_total
from tests.comparing import assert_same_rows, records
from tests.llm.corpus import INVALID_VECTORS, embeddings, query_documents


def compute_reference_codes(rows, num_subspaces, num_centroids, rounds=4):
    width = max(-(-max(len(vector) for _, vector in rows) // num_subspaces), 1)
    rows = [(vec_id, [math.floor(1024 * c) for c in vector]) for vec_id, vector in rows]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded = np.array([x + [0] * (num_subspaces * width - len(x)) for _, x in rows])
    codebooks, assignments, errors = [], [], 0
    for points in np.split(padded, num_subspaces, axis=1):
        codebook = points[:num_centroids].copy()
        for remaining in range(rounds, -1, -1):
            distances = np.square(points[:, None] - codebook).sum(2)
            nearest = distances.argmin(1)
            for cluster in set(nearest) if remaining else []:
                codebook[cluster] = (
                    points[nearest == cluster].sum(0) // (nearest == cluster).sum()
                )
        codebooks.append(codebook.tolist())
        assignments.append(nearest.tolist())
        errors += distances.min(1)
    encoded = zip(rows, zip(*assignments), errors.tolist())
    return codebooks, [
        {"vec_id": r[0], "code": bytes(c), "error": e} for r, c, e in encoded
    ]


def assert_matches_reference_codes(df, rows, num_subspaces, num_centroids, **options):
    codebooks, encoded_df = compress_vectors(
        df, num_subspaces, num_centroids, **options
    )
    expected_codebooks, expected = compute_reference_codes(
        rows, num_subspaces, num_centroids
    )
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(encoded_df, expected)


def generate_clustered_vectors(count, dimensions, num_clusters=12, spread=0.01):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(num_clusters, dimensions))
    return centres[np.arange(count) % num_clusters] + spread * rng.normal(
        size=(count, dimensions)
    )


def test_sample_matches_reference_sql(spark, sample):
    sql = queries.read_query_sql("vector_codes")
    expected = query_documents(f"{sample}/embeddings.parquet", sql, "embeddings")
    assert_same_rows(queries.vector_codes(spark, sample), expected)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("count", [0, 300])
def test_null_labels_and_invalid_vectors_match_reference_sql(spark, tmp_path, count):
    rows = enumerate(
        [*INVALID_VECTORS, *generate_clustered_vectors(count, 8, spread=0.3).tolist()]
    )
    df = embeddings(spark, rows).selectExpr("*", "nullif(vec_id % 3, 0) AS label")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    sql = queries.read_query_sql("vector_codes")
    expected = query_documents(
        f"{tmp_path}/embeddings.parquet/*.parquet", sql, "embeddings"
    )
    assert len(expected) == count
    assert_same_rows(queries.vector_codes(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("block_rows", [1, 7, 64])
def test_codes_are_independent_of_block_size_with_many_duplicate_vectors(
    spark, block_rows
):
    points = generate_clustered_vectors(1500, 12)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    assert_matches_reference_codes(
        embeddings(spark, rows), rows, 3, 20, block_rows=block_rows
    )


def test_breaks_ties_by_lowest_index_and_floors_negative_values(spark):
    points = np.random.default_rng(4).integers(-3, 2, size=(400, 4)) / 1024 - 1e-9
    rows = list(enumerate(points.tolist()))
    assert_matches_reference_codes(embeddings(spark, rows), rows, 2, 9, block_rows=5)


def test_pads_short_vectors_and_drops_invalid_vectors(spark):
    valid_rows = [
        (5, [1.0, 2.0, 3.0, 4.0, -5.0]),
        (5, [-1.0]),
        (7, []),
        (None, [9e4, -9e4, 1e-30]),
    ]
    valid_rows += [
        (2**63 - 1, [0.5, 0.5]),
        (-4, [0.25, 0.0, 1.0]),
        (-4, [0.25, 0.0, 1.0]),
    ]
    df = embeddings(spark, [*valid_rows, *enumerate(INVALID_VECTORS, -20)])
    assert_matches_reference_codes(df, valid_rows, 4, 4)


def test_rejects_components_whose_errors_would_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        compress_vectors(embeddings(spark, [(1, [3e38] * 4), (2, [-3e38] * 4)]))


def test_encode_matches_fitted_codes_and_decode_approximates_input(spark):
    points = generate_clustered_vectors(240, 8)
    df = embeddings(spark, enumerate(points.tolist()))
    codebooks, encoded_df = compress_vectors(df, parts=2, entries=12)
    reencoded_df = codebooks.encode(df.filter("vec_id >= 100"))
    assert_same_rows(reencoded_df, records(encoded_df.filter("vec_id >= 100")))
    codes = encoded_df.selectExpr(
        "vec_id", "if(vec_id = 0, NULL, code) AS code"
    ).orderBy("vec_id")
    missing, *decoded = [
        row[0] for row in codes.select(codebooks.decode("code")).collect()
    ]
    assert missing is None and np.abs(decoded - points[1:]).max() < 0.05


def test_reloaded_codebooks_produce_same_codes(spark, tmp_path):
    df = embeddings(spark, enumerate(generate_clustered_vectors(60, 6).tolist()))
    codebooks, encoded_df = compress_vectors(
        df, 2, entries=5, rounds=1, grid=Grid(100, offset=7)
    )
    codebooks.save(spark, str(tmp_path))
    assert_same_rows(
        Codebooks.load(spark, str(tmp_path)).encode(df), records(encoded_df)
    )


@pytest.mark.parametrize(("dimensions", "levels"), [(1, 8), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, levels):
    cells = np.array([*product(range(2**levels), repeat=dimensions)])
    keys = [bytes(key) for key in hilbert_keys(cells, levels)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
    )


def test_candidates_include_nearest_centroid_for_every_point_in_bounding_box():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-6, 7, size=(30, 3))
    low = rng.integers(-8, 6, size=(200, 3))
    high = low + rng.integers(0, 4, size=low.shape)
    candidate_mask = blocks.candidate_centroid_mask(low, high, centroids)
    for is_candidate, *bounds in zip(candidate_mask, low, high + 1):
        points = np.array([*product(*map(range, *bounds))])
        assert is_candidate[
            np.square(points[:, None] - centroids).sum(2).argmin(1)
        ].all()
    assert candidate_mask.mean() < 0.2


@pytest.mark.parametrize("span", [1, 23_170, 23_171, 2**29])
@pytest.mark.parametrize("listed", [2, 7, 30])
def test_nearest_centroid_search_is_exact_across_32_bit_score_boundary(span, listed):
    rng, low = np.random.default_rng(listed), -(2**30)
    points = low + np.array([*product([0, span // 2, span], repeat=4)], np.int32)
    centroids = np.vstack([points[[0, -1]], rng.choice(points, 40)]).astype(np.int64)
    candidates = np.r_[
        0, 1, np.sort(rng.choice(np.arange(2, 42), listed - 2, replace=False))
    ]
    distances = np.square(points[:, None] - centroids[candidates]).sum(2)
    actual = blocks.CodebookSearcher(centroids, low, low + span).nearest(
        points, candidates
    )
    assert actual.tolist() == candidates[distances.argmin(1)].tolist()


@pytest.mark.parametrize("outliers", [[], [[9e4] * 4, [-7e4] * 4]])
def test_bounding_boxes_prune_most_clustered_blocks_to_one_candidate(spark, outliers):
    vectors = generate_clustered_vectors(6000, 4)
    grid = Grid()
    df = embeddings(spark, enumerate(vectors.tolist() + outliers))
    df = df.selectExpr("vec_id AS serial", "embedding")
    sorted_blocks = blocks.build_sorted_blocks(
        df, grid, grid.extent(df), 1, 4, 16
    ).toArrow()
    low, high = (
        arrays.lists_to_matrix(sorted_blocks[bound], 4) for bound in ("low", "high")
    )
    candidate_mask = blocks.candidate_centroid_mask(
        low, high, np.floor(1024 * vectors[:12]).astype(np.int64)
    )
    assert (candidate_mask.sum(1) == 1).mean() > 0.9


def test_single_candidate_block_uses_precomputed_sums_without_reading_points():
    rows = pa.record_batch(
        {"part": [0] * 3, "serial": [0, 1, 2], "point": [[1], [2], [6]]}
    )
    block = blocks.split_into_blocks(rows, width=1, block_rows=8)
    zeroed_block = block.drop_columns("points").append_column(
        "points", pa.array([[0, 0, 0]])
    )
    totals = blocks.BlockBatch(zeroed_block, np.array([[[100], [3]]])).totals()
    assert totals.tolist() == [[[0, 0], [9, 3]]]


def test_fitting_stops_early_on_convergence(spark):
    rows = list(enumerate(generate_clustered_vectors(120, 4).tolist()))
    with mock.patch(
        "hireledger.llm.compression.codebooks.exact_total", wraps=exact_total
    ) as spy:
        _, encoded_df = compress_vectors(
            embeddings(spark, rows), parts=1, entries=12, rounds=50
        )
    assert spy.call_count == 2
    assert_same_rows(encoded_df, compute_reference_codes(rows, 1, 12, rounds=50)[1])
