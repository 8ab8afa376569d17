"""Tests for the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from hireledger.llm import quality, queries
from hireledger.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, quality int")
    )


def test_scores_match_reference_quadratic_discriminant(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.STATISTICS)
    classes = [
        rng.normal(size=(n, num_features))
        @ rng.normal(size=(num_features, num_features))
        for n in (40, 120)
    ]
    rows = [(point.tolist(), label) for label in (0, 1) for point in classes[label]]
    train_df = create_literal_df(spark, rows, "statistics array<double>, quality int")
    model = quality.fit_quality(train_df, pooling=0.2, shrinkage=0.3)

    points = np.vstack(classes)
    class_covariances = [np.cov(c.T, bias=True) for c in classes]
    densities = []
    for samples, covariance in zip(classes, class_covariances):
        covariance = 0.8 * covariance + 0.2 * (
            0.25 * class_covariances[0] + 0.75 * class_covariances[1]
        )
        covariance = 0.7 * covariance + 0.3 * np.diag(points.var(0))
        centered = points - samples.mean(0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(1)
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    assert np.allclose(model.probabilities(points), densities[1] / sum(densities))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    scores = records(queries.quality_scores(spark, sample))
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_records(sample, "labels")
    }
    assert len(scores) == len(read_parquet_records(sample, "documents"))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in scores
    )
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in scores)
    held_out = {r["doc_id"]: r["predicted"] for r in scores if r["held_out"]}
    for label in 0, 1:
        predictions = [
            held_out[doc_id] for doc_id in held_out if true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.usefixtures("nothing_is_small")
def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    high_quality = [
        (doc_id, generate_prose(doc_id, 30 + 3 * doc_id)) for doc_id in range(60)
    ]
    low_quality = [
        (100 + n, f"{generate_prose(n, 3).upper()}!! ### " * (10 + n))
        for n in range(30)
    ]
    known_labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in (high_quality + low_quality)[::2]
    ]
    known_labels = labels(
        spark, [*known_labels, known_labels[0], (-4, None), (None, 0), (999, 1)]
    )
    docs_df = documents(spark, high_quality + low_quality + EDGE_CASE_ROWS)

    scores = quality.score_quality(docs_df, known_labels).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (-1, -2)}) == 1
    filtered_df = quality.drop_low_quality(docs_df, known_labels)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        filtered_df.columns == docs_df.columns and ids.count(-10) == 2 and None in ids
    )
    assert set(range(60)) <= set(ids) and not set(range(100, 130)) & set(ids)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, known, score):
    scores_df = quality.score_quality(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, known)
    )
    assert [row.score for row in scores_df.collect()] == [score, score]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.drop_low_quality(documents(spark, []), labels(spark, [(1, 1)])).count()
        == 0
    )


def compute_reference_statistics(text):
    def arcsine_ratio(count, items):
        return math.asin(math.sqrt(count / (len(items) + 1)))

    def arcsine_byte_ratio(byte_values):
        return arcsine_ratio(sum(byte in byte_values for byte in data), data)

    data = (text or "").encode()
    words = [word.encode() for word in brute_force.words(text)]
    trigrams = [*zip(words, words[1:], words[2:])]
    byte_counts = Counter(data).values()
    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / max(len(words), 1)),
        -sum(count / len(data) * math.log(count / len(data)) for count in byte_counts),
        arcsine_byte_ratio(range(ord("A"), ord("Z") + 1)),
        arcsine_byte_ratio(b"0123456789"),
        arcsine_byte_ratio(b"!#$%&*<>[\\]^_`{|}~"),
        arcsine_byte_ratio(b",.:;?"),
        arcsine_byte_ratio(b"\n"),
        arcsine_ratio(sum(len(word) <= 3 for word in words), words),
        arcsine_ratio(
            sum(word == next_word for word, next_word in zip(words, words[1:])), words
        ),
        arcsine_ratio(len(words) - len(set(words)), words),
        arcsine_ratio(len(trigrams) - len(set(trigrams)), trigrams),
    ]


def test_statistics_match_python_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "BUY now now now now!! 50% off: #1 <b>\n" * 7),
        (2, generate_prose(2, 300)),
    ]
    for text, actual in (
        documents(spark, rows).select("text", quality.statistics("text")).collect()
    ):
        assert actual == pytest.approx(compute_reference_statistics(text))
