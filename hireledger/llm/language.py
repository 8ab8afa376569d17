"""Language identification with a string kernel.

Similarity is a blended-spectrum presence kernel: the number of character n-grams of length up to
`MAX_NGRAM_LENGTH` that two texts share, normalised by their n-gram counts. A one-vs-rest kernel
ridge regression is fitted for each language. The regressions are restricted to the span of a few
hundred landmark texts (the Nyström method), so training only needs to sum small matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_valid_utf8, struct, when

from hireledger.llm import arrays
from hireledger.llm.texts import map_texts
from hireledger.scaling.groups import PrecedingAggregate, running_by_slices
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize, short_lived_scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Bit width of the hash that identifies an n-gram.
_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of presence matrix entries processed per matrix multiplication.
_BATCH_CELLS = 2**22

# N-gram sets for a batch of texts: the sorted sets concatenated, and the size of each set.
NgramSets = tuple[np.ndarray, np.ndarray]


def extract_ngram_sets(texts: pa.Array) -> NgramSets:
    """Return the distinct n-gram hashes of each full text.

    Texts are lowercased, and ASCII non-letters are replaced with spaces.
    """
    # Pad before each text so that an n-gram starting in one text never extends into the next.
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text.lower() for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    codepoints = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    ).copy()
    np.putmask(
        codepoints,
        (codepoints < ord("a")) | ((codepoints > ord("z")) & (codepoints < 128)),
        ord(" "),
    )

    num_chars = lengths.sum()
    ngrams = np.empty((num_chars, MAX_NGRAM_LENGTH), np.uint32)
    hash_state = np.zeros(num_chars, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hash_state ^= hash_state >> 15
        hash_state += codepoints[offset : offset + num_chars]
        hash_state *= _HASH_MULTIPLIER
        ngrams[:, offset] = hash_state >> (32 - _NGRAM_HASH_BITS)
    return arrays.distinct(ngrams.ravel().view(np.int32), lengths * MAX_NGRAM_LENGTH)


def _iter_presence_vectors(
    sets: NgramSets, columns: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the sets as batches of unit row vectors. `columns` maps unknown n-grams to column 0."""
    ngrams, sizes = sets
    offsets = arrays.lengths_to_offsets(sizes)
    for row_slice in arrays.slice_by_budget(np.full(len(sizes), width), _BATCH_CELLS):
        matrix = np.zeros((row_slice.stop - row_slice.start, width), np.float32)
        for row, start, size in zip(matrix, offsets[row_slice], sizes[row_slice]):
            row.put(columns.take(ngrams[start : start + size]), size**-0.5)
        matrix[:, 0] = 0
        yield matrix


def _to_ngram_sets(lists: pa.ListArray) -> NgramSets:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


class Landmarks:
    """The landmark texts that the kernel is evaluated against."""

    def __init__(self, sets: NgramSets):
        self.sets = sets
        vocabulary = np.unique(sets[0])
        self.width = len(vocabulary) + 1
        self.columns = np.zeros(2**_NGRAM_HASH_BITS, np.int32)
        self.columns[vocabulary] = np.arange(1, self.width)

    def features(self, sets: NgramSets) -> Iterator[np.ndarray]:
        return _iter_presence_vectors(sets, self.columns, self.width)

    def kernel(self, sets: NgramSets) -> np.ndarray:
        """Return the kernel matrix, with one row per set and one column per landmark."""
        blocks = [
            [x @ y.T for y in self.features(self.sets)] for x in self.features(sets)
        ]
        return np.block(blocks).astype(np.float64)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return primal weights such that `features @ weights` equals `kernel @ coefficients`."""
        weights = np.zeros((self.width, coefficients.shape[1]), np.float32)
        offset = 0
        for batch in self.features(self.sets):
            weights += batch.T @ coefficients[offset : offset + len(batch)].astype(
                np.float32
            )
            offset += len(batch)
        return weights


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language and its share of the positive regression outputs."""
        batches = _iter_presence_vectors(
            extract_ngram_sets(texts), self.columns, len(self.weights)
        )
        outputs = np.concatenate([batch @ self.weights for batch in batches]).astype(
            np.float64
        )
        clipped = np.maximum(outputs, 1e-9)
        labels = pa.array(self.languages).take(outputs.argmax(1))
        scores = pa.array(clipped.max(1) / clipped.sum(1))
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def fit_language_model(
    examples: DataFrame,
    examples_per_language: int = 3000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    For each language, the `examples_per_language` distinct texts with the smallest hashes are
    sampled. The `landmarks` are split evenly across languages and taken from the start of each
    sample. The number of languages must not exceed `landmarks`. If there are no usable examples,
    the returned model has no languages.
    """
    valid_examples = examples.selectExpr(
        "lang", "make_valid_utf8(text) AS text", "xxhash64(text) AS lot"
    )
    valid_examples = valid_examples.filter(isnotnull("lang") & _has_letter("text"))
    text_hashes = materialize(valid_examples.select("lang", "lot").distinct())
    languages = sorted(
        row.lang for row in text_hashes.select("lang").distinct().take(landmarks + 1)
    )
    if len(languages) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros(0))

    text_hashes = running_by_slices(
        ["lang"], text_hashes, ["lot"], before=PrecedingAggregate("sum", "1")
    ).fillna(0)
    text_hashes = materialize(text_hashes.filter(col("before") < examples_per_language))
    selected = valid_examples.join(
        broadcast_if_small(text_hashes), ["lang", "lot"]
    ).distinct()
    ngrams = map_texts(
        lambda texts: arrays.list_array(*extract_ngram_sets(texts)),
        "array<int>",
        "text",
    )
    with short_lived_scratch():
        sample = materialize(
            selected.select("lang", "lot", "before", ngrams.alias("grams"))
        )
        landmark_rows = sample.filter(
            col("before") < landmarks // len(languages)
        ).toArrow()
        basis = Landmarks(
            _to_ngram_sets(landmark_rows.sort_by("lot")["grams"].combine_chunks())
        )
        gram_matrix, moments = _normal_equations(sample, basis, languages)
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel(basis.sets), moments, 1e-10
    )[0]
    return LanguageModel(languages, basis.columns, basis.fold(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), classifying each full text independently.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name, ascending. Duplicate rows and other columns are
    preserved, and empty input returns an empty result.
    """
    prediction = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if model.languages:
        text = make_valid_utf8("text")
        model_output = map_texts(model.predict, "language string, score double", text)
        prediction = when(_has_letter("text"), model_output).otherwise(prediction)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _has_letter(col_name: str) -> Column:
    return col(col_name).rlike(r"\p{L}")


def _normal_equations(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel and Y the one-hot labels."""
    num_landmarks = len(basis.sets[1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            kernel = basis.kernel(_to_ngram_sets(batch["grams"]))
            targets = np.asarray(batch["lang"])[:, None] == np.array(languages, object)
            total += kernel.T @ np.hstack([kernel, targets])
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total.ravel()[indices]})

    partial_sums = sample.select("lang", "grams").mapInArrow(
        sum_partition, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((num_landmarks, num_landmarks + len(languages)))
    total.put(sums["cell"].to_numpy(), sums["value"].to_numpy())
    return total[:, :num_landmarks], total[:, num_landmarks:]
