"""Test nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm import neighbours, queries
from hireledger.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    )


def nearest(rows, query_ids, k):
    ids = np.array([r[0] for r in rows])
    matrix = np.float32([r[1] for r in rows]).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    for query_id in query_ids:
        query_index = np.flatnonzero(ids == query_id)[0]
        scores = (matrix * matrix[query_index]).sum(1) / (norms * norms[query_index])
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        for rank, row in enumerate(top_k, 1):
            match = {"vec_id": int(ids[row]), "score": float(scores[row])}
            yield {"query_id": query_id, "rank": rank, **match}


def assert_recall(result, expected):
    actual_scores = {
        (row["query_id"], row["vec_id"]): row["score"] for row in records(result)
    }
    expected_scores = {
        (row["query_id"], row["vec_id"]): row["score"] for row in expected
    }
    hits = actual_scores.keys() & expected_scores.keys()
    assert len(actual_scores) == len(expected_scores) and len(hits) >= 0.98 * len(
        expected_scores
    )
    assert all(
        actual_scores[pair] == pytest.approx(expected_scores[pair], abs=1e-14)
        for pair in hits
    )


def test_recall_on_sample(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_records(sample, "embeddings")
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert_recall(
        queries.nearest_neighbours(spark, sample), nearest(rows, query_ids, 5)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_recall_across_tiles_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(0.5, size=(1500, 37))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = make_vectors_df(spark, rows)
    result = neighbours.build_index(df).search(
        df.filter("vec_id < 400"), 5, 3.0, 80_000
    )
    assert_recall(result, nearest(rows, range(400), 5))


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k():
    ids = [7, *range(100, 0, -1), *[2] * 50]
    rows = pa.table({"vec_id": ids, "embedding": [[0.0, 1.0]] + [[1.0, 0.0]] * 150})
    remaining_ids = neighbours.prune_duplicate_vectors(rows, k=2)["vec_id"].to_pylist()
    assert sorted(remaining_ids) == [1, 2, 2, 3, 7]


@pytest.mark.parametrize("block_bytes", [800, neighbours.BLOCK_BYTES])
def test_search_is_exact_with_duplicate_vectors_and_ids(spark, block_bytes):
    rows = [(vec_id, [1, vec_id % 3]) for vec_id in [*range(120), *[0] * 20, 3, 4, 4]]
    df = make_vectors_df(spark, rows)
    result = neighbours.build_index(df).search(df, k=5, block_bytes=block_bytes)
    assert_same_rows(result, nearest(rows, range(120), 5))


def test_similarity_estimates_are_unbiased_with_calibrated_standard_error(spark):
    points = np.random.default_rng(2).normal(0.3, size=(400, 128))
    quantizer = neighbours.build_index(
        make_vectors_df(spark, enumerate(points.tolist()))
    ).quantizers[128]
    bits, scale, error = quantizer.encode(points[:200])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    estimates = quantizer.rotate(points[200:]) @ quantizer.decode(bits, scale).T
    z_scores = (estimates - unit_vectors[200:] @ unit_vectors[:200].T) / error
    assert bits.shape == (200, 16)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1, 0]),
        (3, [2, 0]),
        (4, [1e-30, 0]),
        (1, [-3e38, 3e38]),
        (2, [0, 1]),
    ]
    valid_rows.append(valid_rows[-1])
    excluded_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, *enumerate(excluded_vectors, 10), (None, [1, 1])]
    )
    result = neighbours.build_index(df).search(df, k=9)
    assert_same_rows(result, nearest(valid_rows, [1, 2, 3, 4, 5], 9))


def test_query_with_rare_dimension_returns_neighbours_of_same_dimension(spark):
    rng = np.random.default_rng(4)
    rows_2d = [(vec_id, rng.normal(size=2).tolist()) for vec_id in (50, 51, 52)]
    rows_9d = [(vec_id, rng.normal(size=9).tolist()) for vec_id in range(7)]
    df = make_vectors_df(spark, rows_2d + rows_9d).coalesce(1)
    result = neighbours.build_index(df).search(
        df.filter("vec_id % 50 = 0"), 5, 3.0, 150
    )
    assert_same_rows(result, [*nearest(rows_2d, [50], 5), *nearest(rows_9d, [0], 5)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = make_vectors_df(spark, rows)
    assert neighbours.build_index(df).search(df, k=5).count() == 0
