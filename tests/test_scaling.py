"""Check that skew-handling plans give exact results and distribute hot groups across tasks."""

import os
import random
import re
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from hireledger.operators import identity
from hireledger.operators.identity import one_edit_pairs
from hireledger.operators.kpis import department_breakdown
from hireledger.operators.overlaps import overlapping_applications
from hireledger.scaling.components import connected_components
from hireledger.scaling.groups import PrecedingAggregate, Groups
from hireledger.scaling.numbering import with_new_ids
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.literals import create_literal_df
from tests.building import application, make_candidate, make_dataframe
from tests.inspecting import plans_written
from tests.settings import NO_BROADCAST, with_settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where a third have a null key and other keys have at most three rows."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id DIV 4) AS key"
    )


def get_max_rows_per_task(df):
    pandas_df = df.withColumn("task", spark_partition_id()).toPandas()
    return pandas_df[pandas_df.key.isna()].task.value_counts().max()


@pytest.mark.usefixtures("tiny_tasks")
def test_hot_group_running_totals_are_exact_and_distributed(skewed):
    result_df = Groups(skewed, ["key"]).running(
        skewed,
        [desc("id")],
        total=PrecedingAggregate("sum", "id"),
        last=PrecedingAggregate("min", "id"),
    )
    ids_by_key = defaultdict(list)
    for row in sorted(result_df.collect(), key=lambda row: -row.id):
        prior_ids = ids_by_key[row.key]
        assert (row.total, row.last) == (
            (sum(prior_ids), prior_ids[-1]) if prior_ids else (None, None)
        )
        prior_ids.append(row.id)
    assert sum(map(len, ids_by_key.values())) == 3000
    assert get_max_rows_per_task(result_df) <= 500


@pytest.mark.usefixtures("tiny_tasks")
def test_group_totals_do_not_shuffle_hot_group_rows(skewed):
    result_df = Groups(skewed, ["key"]).with_totals(skewed, size="count(*)")
    assert result_df.where("key IS NULL AND size = 1000").count() == 1000
    assert get_max_rows_per_task(result_df) == 125


def test_candidate_join_splits_skewed_partition(spark, capsys):
    events_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "STRING(if(id % 3 = 0, 0, id)) AS candidate_id",
        "TIMESTAMP_NTZ'2025-01-01' + hash(id) * INTERVAL '0.001' SECOND AS application_time",
        "application_time + INTERVAL 5 HOURS AS offer_signed_time",
    )
    candidates_df = spark.range(90_000).selectExpr(
        "STRING(id) AS candidate_id", "id % 2 AS department"
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        # With only eight partitions, the skewed one has just five times the median row count.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with with_settings(spark, NO_BROADCAST | skew_join_settings):
        breakdown_df = department_breakdown(events_df, candidates_df)
        assert sum(row.total for row in breakdown_df.collect()) == 90_000
    breakdown_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "most_groups", [1, 100], ids=["too_many_for_bands", "by_bands"]
)
def test_exact_quantiles_match_numpy_across_distributions(
    spark, monkeypatch, most_groups
):
    monkeypatch.setattr("hireledger.scaling.quantiles.MAX_HOT_GROUPS", most_groups)
    rng = random.Random(1)
    groups = {
        "one": [5],
        "few": [1, 2, 3, 10],
        "constant": [7] * 200,
        "narrow": [10**12 + rng.randrange(500) for _ in range(400)],
        "signed": [rng.randint(-(10**15), 10**15) for _ in range(301)],
        "two_clumps": [-(2**63)] * 50 + [2**63 - 1] * 50,
        None: [int(rng.lognormvariate(10, 3)) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    result_df = exact_quantiles(
        create_literal_df(spark, rows, "key STRING, x LONG"), ["key"], "x", **quantiles
    )
    assert {key: (n, actual) for key, n, *actual in result_df.collect()} == {
        key: (
            len(xs),
            pytest.approx(
                np.quantile(np.array(xs, float), [*quantiles.values()]), 1e-14
            ),
        )
        for key, xs in groups.items()
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 200)
    chain = nodes[:120]
    star = nodes[120:180]
    ring = nodes[180:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += zip(ring, ring[1:] + ring[:1])
    components = defaultdict(list)
    for node, label in connected_components(
        create_literal_df(spark, edges, "a INT, b INT")
    ).collect():
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring))
    )


@pytest.mark.parametrize("arrivals", [[], [4, -3, 90], [2**63 - 1, -(2**63), 0, 5]])
def test_new_ids_increase_in_arrival_order(spark, arrivals):
    df = create_literal_df(spark, [(value,) for value in arrivals], "row_no LONG")
    rows_with_ids = with_new_ids(df, "row_no", "id", after=2**62).collect()
    ids = [row.id for row in sorted(rows_with_ids, key=lambda row: row.row_no)]
    assert len(ids) == len(arrivals) and all(a < b for a, b in zip([2**62, *ids], ids))


def test_overlap_detection_does_not_compare_duplicate_applications(spark):
    # Comparing the duplicates pairwise would take 1.8 billion comparisons.
    duplicates = [
        application(event_id, "busy", "2025-01-01", 48) for event_id in range(60_000)
    ]
    overlapping = application(-1, "busy", "2024-12-31", 30, job_id="JOB-2")
    pairs_df = overlapping_applications(
        make_dataframe(spark, "hiring_events", [*duplicates, overlapping])
    )
    counts_df = pairs_df.groupBy("event_id_a", "overlap_hours").count()
    assert [tuple(row) for row in counts_df.collect()] == [(-1, 6.0, 60_000)]


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(4)
    alphabet = "ab\U0001f600"
    texts = {""}
    for length in [*range(1, 22)] * 3:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(8):
            texts.add(text)
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )

    def is_one_edit_apart(a, b):
        prefix_length = len(os.path.commonprefix([a, b]))
        a, b = a[prefix_length:], b[prefix_length:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    pairs_df = one_edit_pairs(
        create_literal_df(spark, [(text,) for text in texts], "word STRING"), "word"
    )
    assert sorted((row.a.word, row.b.word) for row in pairs_df.collect()) == [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_deletion_variants_are_generated_only_for_large_blocks(spark, settings):
    similar_texts = [f"{number}-of-one-crowd" for number in range(80, 260)]
    other_texts = [
        f"{n:03d}" * 4 + suffix for n in range(60) for suffix in ("abc", "abcd", "wxyz")
    ]
    words_df = create_literal_df(
        spark, [(text,) for text in similar_texts + other_texts], "word STRING"
    )
    expected_df = words_df.toDF("a").join(
        words_df.toDF("b"), expr("a < b AND levenshtein(a, b) = 1")
    )
    patcher = mock.patch.object(
        identity, "_sharing_a_deletion", wraps=identity._sharing_a_deletion
    )
    with with_settings(spark, settings), patcher as deletion_spy:
        actual = one_edit_pairs(words_df, "word").select("a.word", "b.word").collect()
    assert sorted(map(tuple, actual)) == sorted(map(tuple, expected_df.collect()))
    assert {row.text for row in deletion_spy.call_args.args[0].collect()} == set(
        similar_texts
    )


def find_pairs_brute_force(words_df):
    pairs_df = words_df.toDF("a").join(
        words_df.toDF("b"), expr("a < b AND levenshtein(a, b) = 1")
    )
    return sorted(map(tuple, pairs_df.collect()))


def search_with_rows_per_task(words_df):
    """Return the pairs from `one_edit_pairs` and the number of rows it shuffles to each task."""
    df_class = type(words_df)
    with mock.patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as spy:
        pairs = one_edit_pairs(words_df, "word").select("a.word", "b.word").collect()
    (repartition_call,) = spy.call_args_list
    counts_df = (
        df_class.repartition(*repartition_call.args)
        .groupBy(spark_partition_id())
        .count()
    )
    return sorted(map(tuple, pairs)), [count for _, count in counts_df.collect()]


def test_each_string_is_shuffled_twice_without_hash_columns(spark):
    texts = [
        f"{n:03d}" * 4 + suffix for n in range(100) for suffix in ("abcd", "abcde")
    ]
    words_df = create_literal_df(spark, [(text,) for text in texts], "word STRING")
    with with_settings(spark, NO_BROADCAST), plans_written() as plans:
        pairs, rows_per_task = search_with_rows_per_task(words_df)
    assert pairs == find_pairs_brute_force(words_df)
    assert sum(rows_per_task) == 2 * len(texts)
    (shuffle_input,) = re.findall(r"Exchange .*\n(.*)", plans[0])
    assert "outside" not in shuffle_input and "Join" not in plans[0]


@pytest.mark.parametrize(
    "shape", ["same-{0}{0}{0}", "{0}-all-the-rest-1", "same-{0}-the-rest-"], ids=str
)
def test_strings_with_common_substring_are_all_matched_without_skew(
    spark, tiny_tasks, shape
):
    similar_texts = [shape.format(f"{n:05d}") for n in range(300)]
    typos = [
        text[:pos] + text[pos + 1 :] for pos, text in enumerate(similar_texts[:20])
    ]
    other_texts = [f"{n:04d}" * 5 for n in range(300)]
    words_df = create_literal_df(
        spark,
        [(text,) for text in {*similar_texts, *typos, *other_texts}],
        "word STRING",
    )
    pairs, rows_per_task = search_with_rows_per_task(words_df)
    assert pairs == find_pairs_brute_force(words_df)
    assert max(rows_per_task) < 1.5 * sum(rows_per_task) / len(rows_per_task)


def test_one_edit_pairs_preserve_other_columns_and_skip_null_and_equal_strings(spark):
    rows = [(1, "slip", "x"), (1, "slip", "x"), (2, "slip", None), (None, "slips", "y")]
    rows += [(number, None, "z") for number in range(40)]
    words_df = create_literal_df(spark, rows, "width INT, word STRING, text STRING")
    assert sorted(
        (*row.a, *row.b) for row in one_edit_pairs(words_df, "word").collect()
    ) == [
        (1, "slip", "x", None, "slips", "y"),
        (2, "slip", None, None, "slips", "y"),
    ]


def test_near_duplicate_emails_count_duplicate_ids_and_ignore_invalid_addresses(spark):
    # The email addresses are synthetic.
    emails = [
        "ann@x.test",
        " ANN@x.test ",
        "anne@x.test",
        "annx.test",
        "@",
        "a@",
        "",
        None,
    ]
    candidates_df = make_dataframe(
        spark, "candidates", [make_candidate("twin", email=email) for email in emails]
    )
    assert sorted(
        map(tuple, identity.near_duplicate_emails(candidates_df).collect())
    ) == [
        ("@", "a@", 1, 1),
        ("ann@x.test", "anne@x.test", 2, 1),
    ]
    assert identity.near_duplicate_emails(candidates_df.limit(0)).isEmpty()
