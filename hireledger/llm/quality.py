"""Document quality classifier using regularised quadratic discriminant analysis.

High- and low-quality documents are each modelled as a Gaussian over 12 text features that need no
word lists. Class covariances are shrunk towards the pooled covariance and a diagonal (Friedman,
"Regularized Discriminant Analysis", 1989). Fitting is a single aggregation over all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from hireledger.llm import arrays
from hireledger.llm.documents import KEY, filter_kept_rows, select_keyed_texts
from hireledger.llm.texts import Words, map_texts, to_utf8
from hireledger.sources.scratch import materialize

STATISTICS = (
    "words",
    "word_length",
    "byte_entropy",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "line_breaks",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
)
THRESHOLD = 0.3

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"!#$%&*<>[\\]^_`{|}~",
    "punctuation": b",.:;?",
    "line_breaks": b"\n",
}
# Keeps the covariance matrix positive definite when a feature has zero variance.
_MIN_VARIANCE = 1e-6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` per text. Sizes use a log transform and ratios an arcsine-sqrt one."""
    data, offsets = to_utf8(texts)
    histogram = np.stack(
        [np.bincount(t, minlength=256) for t in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.diff(offsets)
    frequency = histogram / np.maximum(n_bytes, 1)[:, None]

    words = Words(texts)
    n_words, hashes = words.counts, words.hashes()
    trigram_starts, n_trigrams = words.grams(3)
    _, distinct_words = arrays.distinct(hashes, n_words)
    _, distinct_trigrams = arrays.distinct(
        arrays.ngram_hashes(hashes, 3)[trigram_starts], n_trigrams
    )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(
            arrays.sums(words.sizes, n_words) / np.maximum(n_words, 1)
        ),
        "byte_entropy": -(frequency * np.log(np.where(histogram, frequency, 1))).sum(1),
        "short_words": arcsine_ratio(arrays.sums(words.sizes <= 3, n_words), n_words),
        "stutters": arcsine_ratio(
            arrays.sums(~arrays.changes(hashes, n_words), n_words), n_words
        ),
        "repeated_words": arcsine_ratio(n_words - distinct_words, n_words),
        "repeated_phrases": arcsine_ratio(n_trigrams - distinct_trigrams, n_trigrams),
    }
    for name, byte_values in _BYTE_CLASSES.items():
        features[name] = arcsine_ratio(histogram[:, list(byte_values)].sum(1), n_bytes)
    return np.column_stack([features[name] for name in STATISTICS])


def statistics(text: Column | str) -> Column:
    """Return the `STATISTICS` of the full text as an array; all zeros for null or empty text."""
    return map_texts(
        lambda t: arrays.matrix_to_lists(text_statistics(t)), "array<double>", text
    )


class _Gaussian:
    """A class-conditional density weighted by its prior. Factorises the covariance once."""

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        cholesky = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky)
        self._log_scale = np.log(prior) - np.log(np.diag(cholesky)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self._mean, self._whitening)
        return self._log_scale - np.square(whitened).sum(1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one Gaussian for each label (0 or 1) seen in training."""

    classes: dict[int, _Gaussian]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return P(label = 1). A single-class model returns its label, and an empty model 0.5."""
        if len(self.classes) < 2:
            return np.full(len(features), next(iter(self.classes), 0.5), float)
        log_odds = self.classes[1].log_density(features) - self.classes[0].log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features_col: Column | str) -> Column:
        @arrow_udf("double")
        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(arrays.lists_to_matrix(batch, len(STATISTICS)))
            )

        return quality_score(features_col)


def fit_quality(
    train_df: DataFrame, pooling: float = 0.5, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on the `statistics` column of all rows whose `quality` is 0 or 1.

    Each class covariance is blended with the pooled covariance using weight `pooling`, then with
    a diagonal matrix of the overall feature variances using weight `shrinkage`.
    """
    n_features = len(STATISTICS)
    upper = np.triu_indices(n_features)
    means_sql = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    products_sql = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in zip(*upper)
    )
    moments = (
        train_df.filter("quality IN (0, 1)")
        .groupBy("quality")
        .agg(
            *map(
                expr,
                [
                    "count(*) n",
                    f"array({means_sql}) mean",
                    f"array({products_sql}) products",
                ],
            )
        )
        .collect()
    )
    if not moments:
        return QualityModel({})

    priors = np.array([row.n for row in moments]) / sum(row.n for row in moments)
    means = np.array([row.mean for row in moments])
    covariances = np.zeros((len(moments), n_features, n_features))
    for covariance, row in zip(covariances, moments):
        covariance[upper] = covariance.T[upper] = row.products
        covariance -= np.outer(row.mean, row.mean)
    pooled = np.tensordot(priors, covariances, 1)
    variances = np.diag(pooled) + priors @ np.square(means - priors @ means)
    covariances = (1 - shrinkage) * ((1 - pooling) * covariances + pooling * pooled)
    covariances += np.diag(shrinkage * variances + _MIN_VARIANCE)
    labels = [int(row.quality) for row in moments]
    return QualityModel(dict(zip(labels, map(_Gaussian, priors, means, covariances))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality`) and score every row, reading each text once.

    Returns `doc_id`, `text_key` and a `score` from 0 to 1. The score depends only on the full text,
    so duplicate rows score the same; null text is treated as empty. Null or unmatched labels are
    ignored, and duplicate labels count once. Other columns are ignored. Empty input returns an
    empty result. See `QualityModel.probabilities` for training with fewer than two classes.
    """
    features = materialize(
        select_keyed_texts(docs).select(*KEY, statistics("text").alias("statistics"))
    )
    model = fit_quality(
        features.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    )
    return features.select(*KEY, model.score("statistics").alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, preserving all columns."""
    scores = score_quality(docs, labels)
    return filter_kept_rows(docs, scores.withColumn("kept", col("score") >= threshold))
