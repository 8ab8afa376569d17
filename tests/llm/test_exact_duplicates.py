"""Test exact deduplication against dictionary-based and SQL references."""

import pytest

from hireledger.llm import exact_duplicates as grace
from hireledger.llm import queries
from tests.comparing import assert_same_rows, records
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    query_documents,
)


def test_sample_matches_reference_sql(spark, sample):
    sql = queries.read_query_sql("exact_duplicate_groups")
    expected = query_documents(f"{sample}/documents.parquet", sql)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_is_split_and_recursively_repartitioned(spark, monkeypatch):
    hot_key_rows = [
        (doc_id, "Hot" if doc_id % 2 else "hOT") for doc_id in range(1000, 1300)
    ]
    other_rows = [(doc_id, generate_prose(doc_id % 450, 5)) for doc_id in range(600)]
    rows = [
        *hot_key_rows,
        *[hot_key_rows[-1]] * 40,
        *other_rows,
        *EDGE_CASE_ROWS,
        (2000, LONG_TEXT + "!"),
    ]
    depths = []
    original_plan = grace._PartitionLevel._plan
    monkeypatch.setattr(
        grace._PartitionLevel,
        "_plan",
        lambda s, r: depths.append(s.depth) or original_plan(s, r),
    )

    groups = grace.find_exact_duplicates(documents(spark, rows), bucket_bytes=4000)
    assert_same_rows(groups.drop("text_key"), brute_force.exact_duplicates(rows))
    assert max(depths) >= 2


def test_hash_collisions_are_not_treated_as_duplicates():
    assert grace.first_occurrence_indices(
        [b"a", b"b", b"a", b"", b"b"], [-7] * 5
    ).tolist() == [0, 1, 0, 3, 1]


def test_deduplicates_identical_rows_and_distinguishes_texts_with_same_id(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "b"),
        (4, "B"),
        (None, "d"),
        (None, "a"),
    ]
    expected = documents(spark, [(1, "a"), (2, "c"), (3, "b"), (4, "B"), (None, "d")])
    deduplicated_df = grace.drop_exact_duplicates(
        documents(spark, rows), fold_case=False
    )
    assert_same_rows(deduplicated_df, records(expected))


def test_deduplication_is_order_independent_when_other_columns_differ(spark):
    rows = [(1, "same", f"source {i}") for i in range(20)]
    forward_df, reversed_df = (
        documents(spark, order, "source").coalesce(1) for order in (rows, rows[::-1])
    )
    deduplicated_rows = records(
        grace.drop_exact_duplicates(forward_df.sortWithinPartitions("source"))
    )
    assert len(deduplicated_rows) == 1
    assert_same_rows(grace.drop_exact_duplicates(reversed_df), deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert grace.drop_exact_duplicates(documents(spark, [])).count() == 0
