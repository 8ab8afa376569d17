"""Tests for embedding whitening against an SVD reference and exact integer arithmetic."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm import queries
from hireledger.llm.grid import Grid
from hireledger.llm.whitening import (
    Scatter,
    Whitener,
    fit_whitener,
    identity_error,
    raw_moments,
)
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm.corpus import INVALID_VECTORS, embeddings


def compute_reference_whitening(rows, num_components):
    n = len(rows)
    dimensions = max(len(vector) for _, vector in rows)
    padded = ([*vector, *[0] * (dimensions - len(vector))] for _, vector in rows)
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for vector in padded], object
    )
    scaled = n * x - x.sum(0)
    centered = (scaled / n).astype(float)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    for component, (sigma, axis) in enumerate(
        zip(singular_values[:num_components], axes), 1
    ):
        whitened = (
            centered
            @ axis
            * np.sign(axis[np.abs(axis).argmax()])
            * math.sqrt(n)
            / sigma
        )
        for (vec_id, _), offsets, coordinate in zip(rows, scaled, whitened.tolist()):
            yield {
                "vec_id": vec_id,
                "component": component,
                "n": n,
                "deviation": sum(offsets * offsets),
                "whitened": coordinate,
                "explained": float(sigma**2 / np.square(singular_values).sum()),
                "identity_error": 0.0,
            }


@pytest.fixture
def whitened(spark, tmp_path):
    def whiten_rows(rows):
        embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
        return queries.whitened_embeddings(spark, str(tmp_path))

    return whiten_rows


def test_sample_whitening_matches_svd_reference(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_records(sample, "embeddings")
    ]
    result_df = queries.whitened_embeddings(spark, sample).drop("exact_deviation")
    assert_same_rows(result_df, compute_reference_whitening(rows, 8))


def test_pads_short_vectors_and_drops_invalid_vectors(whitened):
    valid_rows = [
        (5, [1.0, 2.0, -3.0]),
        (5, [-1.0]),
        (7, []),
        (None, [4.0, -1e-30, 0.5]),
    ]
    valid_rows += [(-4, [0.25, 0.0, 1.0])] * 3
    result_df = whitened([*valid_rows, *enumerate(INVALID_VECTORS, 20)]).drop(
        "exact_deviation"
    )
    assert_same_rows(result_df, compute_reference_whitening(valid_rows, 3))


def test_drops_zero_variance_components(whitened):
    rng = np.random.default_rng(1)
    rank_two_points = rng.integers(9, size=(40, 2)) @ rng.integers(9, size=(2, 12))
    rows = list(enumerate(rank_two_points.tolist()))
    assert_same_rows(
        whitened(rows).drop("exact_deviation"), compute_reference_whitening(rows, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0])] * 3])
def test_zero_variance_input_returns_no_components(whitened, rows):
    assert whitened(rows).collect() == []


def test_whitens_components_with_equal_variance(whitened):
    result = whitened(
        enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    ).collect()
    assert len(result) == 8
    assert all(row.explained == 0.5 and row.identity_error < 1e-12 for row in result)


def test_deviation_overflowing_int64_is_exact_as_decimal(whitened):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 3e8]), (3, [7.0, -5e8])]
    expected = {
        row["vec_id"]: (None, row["deviation"])
        for row in compute_reference_whitening(rows, 1)
    }
    actual = {
        row.vec_id: (row.deviation, row.exact_deviation)
        for row in whitened(rows).collect()
    }
    assert actual == expected


def test_whitening_is_invariant_to_offset_and_partitioning(spark):
    points = np.random.default_rng(2).normal(size=(900, 6)) * [
        1,
        0.5,
        0.2,
        0.1,
        0.01,
        0.002,
    ]
    points[::3] = points[0]
    df = embeddings(spark, enumerate(points.tolist()))
    baseline = fit_whitener(df.coalesce(1), 6)
    shifted = fit_whitener(df.repartition(7), 6, Grid(offset=10**12))
    assert (baseline.axes == shifted.axes).all() and (
        baseline.variances == shifted.variances
    ).all()
    assert_same_rows(shifted.whiten(df), records(baseline.whiten(df)))


def test_identity_error_is_computed_from_whitened_rows(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(3).normal(size=(50, 3)).tolist())
    )
    whitener = fit_whitener(df, 2)
    misscaled_whitener = replace(whitener, variances=whitener.variances / [1, 4])
    assert identity_error(misscaled_whitener.whiten(df), 2) == pytest.approx(3)


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.sampled_from([1, 63, 64, 65, 4097]), st.integers(1, 5), st.integers(0, 40))
def test_bit_plane_products_are_exact(num_rows, dimensions, bits):
    points = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits, size=(num_rows, dimensions)
    )
    exact = points.astype(object)
    assert raw_moments(points).tolist() == [
        *np.triu(exact.T @ exact).tolist(),
        [*exact.sum(0)],
    ]


def test_checkpointed_scatter_matches_full_computation_across_batch_shapes(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    grid = Grid(2**30, offset=100_000)
    shapes = (20, 3), (0, 9), (30, 5), (10, 2)
    batches = [rng.integers(-99, 99, shape).astype(float).tolist() for shape in shapes]
    Scatter.empty(grid).save(spark, f"{tmp_path}/0")
    for batch_id, batch in enumerate(batches):
        batch_df = embeddings(spark, enumerate([*batch, *INVALID_VECTORS]))
        scatter = Scatter.load(spark, f"{tmp_path}/{batch_id}").including(batch_df)
        scatter.save(spark, f"{tmp_path}/{batch_id + 1}")
    padded = [[*vector, 0, 0, 0][:5] for batch in batches for vector in batch]
    x = np.array(
        [[int(c) * 2**30 + 100_000 for c in vector] for vector in padded], object
    )
    assert (scatter.rows, scatter.sums.tolist()) == (len(x), x.sum(0).tolist())
    assert scatter.products.tolist() == np.triu(x.T @ x).tolist()


@pytest.mark.parametrize("count", [0, 40])
def test_saved_whitener_round_trips_and_cannot_be_overwritten(spark, tmp_path, count):
    df = embeddings(
        spark, enumerate(np.random.default_rng(9).normal(size=(count, 4)).tolist())
    )
    whitener = fit_whitener(df, components=3)
    with pytest.raises(FileNotFoundError):
        Whitener.load(spark, str(tmp_path))
    whitener.save(spark, str(tmp_path))
    loaded = Whitener.load(spark, str(tmp_path))
    assert_same_rows(loaded.whiten(df), records(whitener.whiten(df)))
    with pytest.raises(FileExistsError):
        whitener.save(spark, str(tmp_path))


def test_high_dimensional_products_are_exact_across_bands_at_counter_capacity():
    points = np.random.default_rng(8).integers(0, 1024, size=(4096, 70))
    points[1:, [0, 69]], points[0] = 1023, 0
    assert raw_moments(points)[:-1].tolist() == np.triu(points.T @ points).tolist()


@pytest.mark.parametrize("components", [2, 5])
def test_reconstruction_error_equals_variance_of_dropped_components(spark, components):
    points = np.random.default_rng(9).integers(-900, 900, size=(80, 5))
    df = embeddings(spark, enumerate((points / 1024).tolist()))
    whitener = fit_whitener(df, components, Grid(1024, offset=100_000))
    rows = (
        whitener.whiten(df)
        .select("vec_id", "whitened")
        .union(spark.sql("SELECT -1, NULL"))
    )
    rows = sorted(rows.select("vec_id", whitener.restore("whitened")).collect())
    null_result, *reconstructed = (vector for _, vector in rows)
    reconstruction_error = (
        np.square(1024 * np.array(reconstructed) - 0.5 - points).sum(1).mean()
    )
    assert null_result is None
    assert reconstruction_error == pytest.approx(
        whitener.total_variance - whitener.variances.sum(), abs=1e-6
    )
