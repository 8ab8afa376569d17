"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm import queries
from hireledger.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    near_duplicates,
)
from hireledger.llm.near_duplicates.minhash import tokenize_lowercase
from hireledger.llm.near_duplicates.tiles import link_tile, prune_tile
from hireledger.llm.texts import to_contiguous_strings
from tests.comparing import assert_same_rows, read_parquet_records
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
)


def signatures(resemblance, texts):
    return resemblance.signatures(
        *resemblance.hashed_sets(
            tokenize_lowercase(to_contiguous_strings(pa.array(texts)))
        )
    )


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}-{i}" for i in range(start, stop))


def test_sample_groups_match_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(sample, "documents")
    ]
    expected = brute_force.near_duplicates(rows, width=2)
    assert_same_rows(queries.near_duplicate_groups(spark, sample), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_matches_across_blocks_of_oversized_bucket(spark):
    base = generate_prose("base", 140)
    chain = [generate_prose("chain", 100)]
    for step in range(25):
        chain.append(edited(chain[-1], 2, step))
    variants = [edited(base, 1 + i % 4, i) for i in range(150)]
    boilerplate = [
        f"{generate_prose('notice', 70)} {generate_prose(i, 11)}" for i in range(40)
    ]
    at_threshold = [numbered("a", 0, 14), numbered("a", 0, 12)]
    below_threshold = [numbered("b", 0, 104), numbered("b", 0, 83)]
    texts = [
        *variants,
        *[variants[3].upper()] * 100,
        *chain,
        *boilerplate,
        *at_threshold,
        *below_threshold,
    ]
    texts += [
        edited(LONG_TEXT, 500, 0),
        f"{LONG_TEXT[:400_000]} {generate_prose('other end', 60_000)}",
    ]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS

    groups = near_duplicates(documents(spark, rows), block_bytes=16_000)
    assert_same_rows(
        groups.drop("text_key"), brute_force.near_duplicates(rows, width=5)
    )


def test_words_with_colliding_hashes_are_treated_as_distinct(spark):
    # The second word is crafted to have the same hash as the first.
    word = "responsibilities"
    colliding_word = "wiwuiveb0)4$_&28"
    assert (
        len(
            set(
                tokenize_lowercase(
                    to_contiguous_strings(pa.array([word, colliding_word]))
                ).hashes()
            )
        )
        == 1
    )
    rows = [
        *enumerate(
            [
                word,
                colliding_word,
                colliding_word.upper(),
                word.title(),
                f"a {word} a {colliding_word}",
            ]
        )
    ]
    groups = near_duplicates(documents(spark, rows), Resemblance(shingle_words=2))
    assert_same_rows(
        groups.drop("text_key"), brute_force.near_duplicates(rows, width=2)
    )


def test_link_tile_returns_one_edge_per_near_duplicate():
    texts = [edited(generate_prose("base", 300), 1, i) for i in range(400)]
    flags = [True] * len(texts)
    tile = pa.table(
        {"text": texts, "component": range(400), "host": flags, "asks": flags}
    )
    assert link_tile(tile, Resemblance()).to_pydict() == {
        "a": [0] * 399,
        "b": [*range(1, 400)],
    }


def test_prunes_boilerplate_only_candidates_using_signatures_alone():
    pages = [
        f"{generate_prose('site', 200)} {generate_prose(i, 110)}" for i in range(300)
    ]
    texts = [*pages, edited(pages[7], 2, 0)]
    resemblance = Resemblance()
    compact_signatures = map(
        bytes, (signatures(resemblance, texts) >> 1).astype(np.uint8)
    )
    is_host = np.arange(len(texts)) < 150
    tile = {
        "signature": [*compact_signatures],
        "component": range(301),
        "host": is_host,
        "asks": ~is_host,
    }
    assert prune_tile(pa.table(tile), resemblance)["component"].to_pylist() == [7, 300]


def test_posterior_matches_beta_tail_probability():
    similarity = np.linspace(0.8, 1, 20_001)
    for matches in 10, 20, 27:
        density = 33 * math.comb(32, matches) * similarity**matches
        density *= (1 - similarity) ** (32 - matches)
        tail = np.trapezoid(density, similarity)
        assert Resemblance().posteriors(32)[matches] == pytest.approx(tail, rel=1e-4)


def test_threshold_pairs_share_lsh_bucket_and_only_dissimilar_pairs_are_pruned():
    resemblance = Resemblance(shingle_words=1)
    match_rates = []
    for trial in range(500):
        texts = [numbered(trial, *span) for span in [(0, 90), (10, 100), (40, 130)]]
        minhashes = signatures(resemblance, texts)
        buckets = resemblance.buckets(minhashes)
        assert (buckets[0] == buckets[1]).any()
        assert resemblance.survivors(minhashes, 0, np.array([1, 2])).tolist() == [1]
        match_rates.append((minhashes[0] == minhashes[1]).mean())
    # With independent permutations, the match count follows a binomial distribution.
    expected_std = math.sqrt(0.8 * 0.2 / len(resemblance.multipliers))
    assert (np.mean(match_rates), np.std(match_rates)) == pytest.approx(
        (0.8, expected_std), abs=0.004
    )


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    for loose, strict in combinations(
        [Resemblance(miss_probability=10**-n) for n in (2, 4, 6)], 2
    ):
        assert (
            loose.bands < strict.bands
            and loose.least_matches[0] > strict.least_matches[0]
        )


def test_empty_input_returns_no_rows(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, []))
    assert (
        deduplicated_df.count() == 0
        and deduplicated_df.columns == documents(spark, []).columns
    )
