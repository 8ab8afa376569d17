"""Tests for source mixing: target sizes, sampled totals, unbiased sampling and determinism."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hireledger.llm import mixing, queries
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm.brute_force import words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

WEIGHTS = mixing.cyclic_weights([5, 2, 1])


def compute_target_sizes(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for row in plan:
        by_source[row["source"]].append(row)
    assert len(plan) == len(rows)
    for source, target in compute_target_sizes(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(r["source_size"] == sizes[source] for r in source_rows)
        assert all(r["target"] == pytest.approx(target) for r in source_rows)
        assert all(
            abs(r["copies"] - rate) < 1 and r["copies"] <= 3 for r in source_rows
        )
        sampled_size = sum(r["copies"] * r["size"] for r in source_rows)
        assert (
            abs(sampled_size - target) <= max(r["size"] for r in source_rows) / 2 + 1e-6
        )


def test_sample_mix_is_within_tolerance_of_targets(spark, sample):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_parquet_records(sample, "documents")
    ]
    plan = records(queries.source_mix(spark, sample))
    assert_near_targets(plan, rows)
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_plan_is_independent_of_partitioning_with_skewed_source_and_small_fan_in(spark):
    sources = ["hot", "hot", "hot", "Z", "é", "\U0001f600", "\uff5e", None]
    rows = [(n, generate_prose(n, 1 + n % 37), sources[n % 8]) for n in range(800)]
    rows += [
        (900, "tiny", "A"),
        (901, "", "blank"),
        *((*row, "odd") for row in EDGE_CASE_ROWS[8:]),
    ]
    docs = documents(spark, rows, "source")
    plan = records(mixing.plan_mix(docs, WEIGHTS, fan_in=7))
    assert_near_targets(plan, rows)
    assert_same_rows(mixing.plan_mix(docs.repartition(5), WEIGHTS, fan_in=7), plan)


@pytest.mark.usefixtures("tiny_tasks", "nothing_is_small")
def test_heavily_duplicated_document_is_partially_sampled(spark):
    rows = [(n, generate_prose(n, 10), "b") for n in range(200)]
    rows += [(None, generate_prose("again", 10), None)] * 100
    docs = documents(
        spark, [(*row, str(n)) for n, row in enumerate(rows)], "source", "row_name"
    )
    mixed = records(mixing.mix_sources(docs, WEIGHTS))
    sampled_counts = Counter(row["source"] for row in mixed)
    for source, target in compute_target_sizes({"b": 2000, None: 1000}).items():
        assert abs(10 * sampled_counts[source] - target) <= 5
    assert max(Counter(row["row_name"] for row in mixed).values()) <= 3
    assert_same_rows(mixing.mix_sources(docs.repartition(5), WEIGHTS), mixed)


def test_pivotal_sampling_preserves_inclusion_probabilities_and_total_size():
    probabilities = [0.1, 0.5, 0.9, 0.3, 0.0, 1.0, 0.7, 0.4]
    sizes = [30, 7, 1, 12, 5, 5, 0, 12]
    rng, outcomes = random.Random(0), []
    for _ in range(20_000):
        outcomes.append(
            mixing.pivotal_sample(probabilities, sizes, [rng.random() for _ in sizes])
        )
        assert sum(0 < probability < 1 for probability in outcomes[-1]) <= 1
    assert np.allclose(np.dot(outcomes, sizes), np.dot(probabilities, sizes))
    assert np.allclose(np.mean(outcomes, axis=0), probabilities, atol=0.012)


def test_mix_replicates_and_drops_whole_rows(spark):
    included_rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs = documents(spark, [*included_rows, (-4, "one", "unwanted")], "source")
    mixed = mixing.mix_sources(
        docs, mixing.named_weights({None: 1}), share=5, max_copies=2
    )
    assert_same_rows(mixed, records(documents(spark, included_rows * 2, "source")))


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix_sources(documents(spark, [], "source"), WEIGHTS).count() == 0
