"""Tests for repeated passage removal against a brute-force count of sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm import queries
from hireledger.llm.substrings import remove_repeated_passages, windows
from hireledger.llm.substrings.count_min import (
    CountMinSketch,
    estimate_repeats,
    build_sparse_sketch,
)
from hireledger.llm.texts import to_contiguous_strings
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    query_documents,
)
from tests.llm.memory import at_most_megabytes


def test_sample_matches_sql_reference(spark, sample):
    sql = queries.read_query_sql("repeated_passages")
    expected = query_documents(f"{sample}/documents.parquet", sql)
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("counters_per_key", [4, 0.01], ids=["roomy", "overfull"])
def test_removes_frequent_rare_and_periodic_passages_exactly(spark, counters_per_key):
    boilerplate = generate_prose("notice", 45)
    too_short = generate_prose("almost", 34)
    min_length_text = generate_prose("exactly", 35)
    texts = [
        f"{generate_prose(n, n)} {boilerplate if n % 2 else too_short} {generate_prose(-n, 40)}"
        for n in range(60)
    ]
    texts += [
        min_length_text,
        min_length_text.replace(" ", "\n\t"),
        min_length_text.upper(),
        f"{generate_prose('twice', 50)} " * 2,
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "a b c " * 13,
        "d e f " * 12 + "d",
        LONG_TEXT[-500:],
    ]
    texts += [edited(generate_prose("base", 200), 3, i) for i in range(5)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), 35, counters_per_key, 64
    )
    assert_same_rows(cleaned_df, brute_force.without_repeated_passages(rows, 35))


@pytest.mark.parametrize("window", [1, 11])
def test_handles_ties_and_overlaps_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) + f" {n}" for n in range(40)
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, bucket_passages=256
    )
    assert_same_rows(cleaned_df, brute_force.without_repeated_passages(rows, window))


def test_merged_sketch_matches_full_sketch_and_never_underestimates():
    def build_sketch(*partitions):
        merged = CountMinSketch(width=300)
        for partition in partitions:
            merged.merge(
                *build_sparse_sketch(partition, np.ones(len(partition)), merged.width)
            )
        return merged

    keys = np.arange(5000)
    partitions = keys[::2], keys[::3], keys
    merged = build_sketch(*partitions)
    assert (merged.counters == build_sketch(np.concatenate(partitions)).counters).all()
    assert (merged.estimate(keys) >= 1 + (keys % 2 == 0) + (keys % 3 == 0)).all()


def test_windows_of_large_repetitive_text_are_emitted_in_small_batches():
    text = to_contiguous_strings(pa.array(["once more and again " * 500_000]))
    num_windows = 2_000_000 - 34
    runs = pa.array([[{"first": 0, "length": num_windows, "bucket": None}]])
    passage_counts = Counter()
    with at_most_megabytes(300):
        for _, batch in windows.extract_passages(text, runs, 35, singly=True):
            assert batch["passage"].nbytes < 2**21
            passage_counts.update(
                dict(
                    row.values() for row in batch["passage"].value_counts().to_pylist()
                )
            )
        cleaned = windows.remove_duplicate_windows(
            text, runs, pa.array([[]], runs.type), 35
        )
    assert (len(passage_counts), passage_counts.total()) == (4, num_windows)
    assert [column[0].as_py() for column in cleaned.values()] == [
        2_000_000,
        2_000_000,
        "",
    ]


def test_sketch_finds_all_duplicates_with_few_false_positives(spark):
    numbers_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id % 29000) AS number"
    )
    occurrences_df = numbers_df.selectExpr("xxhash64(number) AS key", "1 AS weight")
    counts = dict(occurrences_df.groupBy("key").count().filter("count > 1").collect())
    estimates = dict(estimate_repeats(occurrences_df, shard_keys=2000).collect())
    assert all(estimates[key] >= count for key, count in counts.items())
    assert len(estimates) - len(counts) < 100


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
