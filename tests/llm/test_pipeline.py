"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from hireledger.sources.literals import create_literal_df
from hireledger.sources.scratch import materialize_alone
from tests.comparing import records
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_prose


def test_each_stage_processes_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    clean = [(doc_id, generate_prose(doc_id, 80 + doc_id)) for doc_id in range(90)]
    low_quality = [
        (100 + n, f"{generate_prose(n, 3).upper()}!! ### " * (10 + n))
        for n in range(30)
    ]
    duplicates = [(200 + doc_id, text) for doc_id, text in clean[:10]]
    near_duplicates = [
        (300 + doc_id, edited(text, 1, doc_id)) for doc_id, text in clean[5:20]
    ]
    rows = clean + low_quality + duplicates + near_duplicates + EDGE_CASE_ROWS
    sources = ["a", "b", "b", "c", None]
    docs_df = documents(
        spark, [(*row, sources[n % 5]) for n, row in enumerate(rows)], "source"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [
        (doc_id, int(not 100 <= doc_id < 200))
        for doc_id, _ in (clean + low_quality + near_duplicates)[::2]
    ]
    labels = create_literal_df(spark, labels, "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    stage_dfs = []

    def materialize_and_capture(*args):
        stage_dfs.append(materialize_alone(*args))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_alone", materialize_and_capture)
    token_rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert [df.columns for df in stage_dfs[:-1]] == [docs_df.columns] * 4
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(map(tuple, df.select("doc_id", "text").collect()))
        for df in stage_dfs[:-1]
    )

    def count_kept_ids(dedup_results):
        return Counter(row["doc_id"] for row in dedup_results if row["kept"])

    def count_ids(row_counts):
        return Counter(doc_id for doc_id, _ in row_counts.elements())

    assert {
        *clean,
        *duplicates,
        *near_duplicates,
    } <= filtered.keys() and not filtered.keys() & set(low_quality)
    assert count_ids(exact_deduped) == count_kept_ids(
        brute_force.exact_duplicates([*filtered.elements()])
    )
    assert count_ids(near_deduped) == count_kept_ids(
        brute_force.near_duplicates([*exact_deduped.elements()], width=5)
    )
    assert len(exact_deduped) - len(near_deduped) == len(near_duplicates)
    assert mixed.keys() < near_deduped.keys() and 1 < max(mixed.values()) <= 3
    assert Counter(row["doc_id"] for row in token_rows) == count_ids(mixed)
    assert all(row["lossless"] and row["kept"] == "mine" for row in token_rows)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    documents(spark, [], "source").write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_literal_df(spark, [], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.count() == 0
