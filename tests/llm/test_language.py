"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, xxhash64

from hireledger.llm import language, queries
from tests.comparing import records, read_parquet_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

# Three synthetic languages: two share most letters, and the third uses a different script.
ALPHABETS = {
    "aa": ("bdgklmn", "aei"),
    "bb": ("klmnprs", "eio"),
    "cc": ("бдгклмн", "аеи"),
}


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f"   {text.lower()}   "
        return {
            padded[start : start + n]
            for start in range(len(text) + 3)
            for n in (1, 2, 3, 4)
        }

    texts = ["banana", "Bandana", "añana nab", "日本", ""]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    landmarks = language.Landmarks(language.extract_ngram_sets(pa.array(texts[:3])))
    assert np.allclose(
        landmarks.kernel(language.extract_ngram_sets(pa.array(texts))), expected
    )


def test_model_matches_kernel_ridge_regression_on_landmarks(spark):
    labels = [*ALPHABETS] * 8
    rows = [
        (n, generate_prose(n, 30, *ALPHABETS[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    docs = documents(spark, rows, "lang")
    model = language.fit_language_model(docs, landmarks=9, ridge=0.5)

    def extract_ngrams(text):
        return set(language.extract_ngram_sets(pa.array([text]))[0])

    def compute_kernel(left, right):
        left_ngrams, right = [*map(extract_ngrams, left)], [*map(extract_ngrams, right)]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right]
                for a in left_ngrams
            ]
        )

    rows_by_hash = docs.orderBy(xxhash64("text")).collect()
    landmarks = [
        t
        for lang in ALPHABETS
        for t in [r.text for r in rows_by_hash if r.lang == lang][:3]
    ]
    features = compute_kernel([text for _, text, _ in rows], landmarks)
    targets = np.array(labels)[:, None] == np.array([*ALPHABETS])
    weights = np.linalg.solve(
        features.T @ features + 0.5 * compute_kernel(landmarks, landmarks),
        features.T @ targets,
    )
    mixed_texts = [
        f"{generate_prose(n, 9, *ALPHABETS['aa'])} {generate_prose(n, n, *ALPHABETS['cc'])}"
        for n in (2, 30)
    ]
    class_scores = np.maximum(compute_kernel(mixed_texts, landmarks) @ weights, 1e-9)
    scores = model.predict(pa.array(mixed_texts)).field("score").to_pylist()
    assert scores == pytest.approx(class_scores.max(1) / class_scores.sum(1), abs=1e-4)


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_records(sample, "documents")
    }
    masked_label = expr("if(crc32(string(doc_id)) % 3 = 1, 'leak', lang)")
    docs = queries.read_corpus(spark, sample).withColumn("lang", masked_label)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = records(queries.document_languages(spark, str(tmp_path)))
    assert len(result) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in result
    )
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in result
    )
    assert (
        np.mean(
            [
                r["lang_pred"] == true_labels[r["doc_id"]]
                for r in result
                if r["held_out"]
            ]
        )
        > 0.98
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_model_fit_on_bounded_sample_handles_rare_languages_and_edge_cases(spark):
    labels = ["aa"] * 300 + ["bb", "cc"] * 15
    rows = [
        (n, generate_prose(n, 40, *ALPHABETS[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None), rows[0]]
    model = language.fit_language_model(
        documents(spark, rows, "lang"), 20, landmarks=30
    )
    assert model.languages == sorted(ALPHABETS)

    held_out = {
        n: (generate_prose(-n, 12, *ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 9)
    }
    held_out[50] = f"{'x' * 300_000} {generate_prose(0, 300, *ALPHABETS['cc'])}", "cc"
    held_out[51] = "12 + 3 = 15 😀", "und"
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in held_out.items()] + EDGE_CASE_ROWS,
    )
    result = language.identify_languages(docs, model).collect()
    expected = {doc_id: lang for doc_id, (_, lang) in held_out.items()} | dict.fromkeys(
        [-1, -2, -3], "und"
    )
    assert len(result) == docs.count() and all(0 <= row.score <= 1 for row in result)
    assert {
        row.doc_id: row.lang_pred for row in result if row.doc_id in expected
    } == expected


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit_language_model(documents(spark, [], "lang"))
    (row,) = language.identify_languages(documents(spark, [(1, "a")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert language.identify_languages(documents(spark, []), model).count() == 0
