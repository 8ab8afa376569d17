"""Tests for SimHash deduplication against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from hireledger.llm import queries
from hireledger.llm.simhash import (
    close_fingerprints,
    drop_simhash_duplicates,
    simhash_duplicates,
)
from hireledger.llm.simhash.fingerprints import compute_fingerprints
from hireledger.llm.simhash.tiles import Cells, candidate_tile_pairs
from hireledger.llm.texts import to_contiguous_strings
from hireledger.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, records, read_parquet_records
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
)
from tests.llm.memory import at_most_megabytes


def compute_reference_simhash(text, shingle_size):
    words = brute_force.words(brute_force.folded(text))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    shingles = (
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_columns = zip(*(f"{h:064b}" for h in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def within(radius, fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_expected_groups(rows, shingle_size):
    fingerprints = [
        (doc_id, compute_reference_simhash(text, shingle_size)) for doc_id, text in rows
    ]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    groups = components(distinct, within(3, distinct))
    for doc_id, fingerprint in fingerprints:
        ids = [
            key
            for key, other in fingerprints
            if other in groups[fingerprint] and key is not None
        ]
        min_id = min(ids, default=None)
        dedup_result = {"component_id": min_id, "kept": doc_id == min_id}
        yield {"doc_id": doc_id, "fingerprint": fingerprint, **dedup_result}


def test_sample_groups_match_all_pairs_reference(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(sample, "documents")
    ]
    expected = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"}
        for row in compute_expected_groups(rows, 3)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_edge_cases_and_large_duplicate_clusters(spark):
    base = generate_prose("base", 900)
    texts = [edited(base, 1 + i % 5, i) for i in range(120)] + [base.upper()] * 90
    texts += [
        edited(LONG_TEXT, 20, 0),
        "two words",
        " Two\t\nwords ",
        "a tie of votes",
        "a b " * 9,
    ]
    rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    expected = [
        row | {"fingerprint": signed(row["fingerprint"])}
        for row in compute_expected_groups(rows, 3)
    ]
    result_df = simhash_duplicates(documents(spark, rows), shingle_words=3, tile_rows=4)
    assert_same_rows(result_df.drop("text_key", "anchor"), expected)
    anchors = dict(result_df.select("fingerprint", "anchor").collect())
    groups = components(anchors, within(3, anchors))
    assert anchors == {fingerprint: min(group) for fingerprint, group in groups.items()}


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(3, 10_000), (3, 16), (3, 1), (5, 8), (0, 8)]
)
def test_connected_components_are_independent_of_tile_size(spark, radius, tile_rows):
    rng, fingerprints = random.Random(5), set()
    for fingerprint in [
        0,
        2**64 - 1,
        2**63,
        2**32 - 1,
        *(rng.getrandbits(64) for _ in range(60)),
    ]:
        for _ in range(12):
            fingerprints.add(signed(fingerprint))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    fingerprints_df = create_literal_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = close_fingerprints(fingerprints_df, radius, tile_rows).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, within(radius, fingerprints)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    cluster_df = spark.range(2**12).toDF("fingerprint")
    edges = close_fingerprints(cluster_df).collect()
    assert len(set(components(range(2**12), edges).values())) == 1
    # Each of these fingerprints has 298 neighbors within Hamming distance 3.
    assert len(edges) < 7 * 2**12


def test_candidate_tile_pairs_have_popcounts_within_radius(spark):
    sizes_df = spark.range(65).selectExpr(
        "id AS cell", "1 + id % 2 AS tiles", "0 AS first_new"
    )
    tiles = [
        (popcount, tile) for popcount in range(65) for tile in range(1 + popcount % 2)
    ]
    expected = [(*a, *b) for a in tiles for b in tiles if a <= b and b[0] - a[0] <= 3]
    assert (
        sorted(map(tuple, candidate_tile_pairs(sizes_df, Cells(1, 3)).collect()))
        == expected
    )


def test_pruned_pair_fraction_increases_with_corpus_size(spark):
    fingerprints_df = spark.range(1500).select(xxhash64("id").alias("fingerprint"))
    candidate_rates = []
    for corpus_size in 10**4, 10**7, 10**10:
        cells = Cells.suited_to(corpus_size, radius=3, tile_rows=8192)
        cell_ids = (
            fingerprints_df.select(cells.of("fingerprint")).toArrow()[0].to_numpy()
        )
        cell_offsets = np.abs(cell_ids[:, None] - cell_ids)[
            np.triu_indices(len(cell_ids), 1)
        ]
        candidate_rates.append(np.isin(cell_offsets, cells.steps()).mean())
    assert (
        0.4 < candidate_rates[0] < 0.5
        and candidate_rates[1] < 0.05
        and candidate_rates[2] < 0.001
    )


def test_tile_fanout_is_bounded_for_large_radius():
    assert len(Cells.suited_to(10**11, radius=10, tile_rows=8192).steps()) < 10_000


def test_long_text_uses_bounded_memory():
    text = to_contiguous_strings(pa.array(["some words again and " * 50_000]))
    with at_most_megabytes(25 * text.nbytes / 2**20):
        compute_fingerprints(text, 3, 42)


def test_deduplication_keeps_min_id_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, generate_prose(1, 50)),
            (2, generate_prose(1, 50).upper()),
            (5, generate_prose(2, 50)),
        ],
    )
    deduped_df = drop_simhash_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and {
        row.doc_id for row in deduped_df.collect()
    } == {2, 5}


def test_empty_input_returns_no_rows(spark):
    assert simhash_duplicates(documents(spark, [])).count() == 0


def test_incremental_run_matches_full_run_without_previous_texts(spark, sample):
    docs_df = queries.read_corpus(spark, sample)
    previous_df = simhash_duplicates(docs_df.filter("doc_id % 2 = 1"))
    incremental_rows = records(
        simhash_duplicates(docs_df.filter("doc_id % 2 = 0"), earlier=previous_df)
    )
    assert_same_rows(simhash_duplicates(docs_df), incremental_rows)
    assert any(row["doc_id"] % 2 > row["component_id"] % 2 for row in incremental_rows)


def test_skips_only_pairs_of_previously_processed_tiles(spark):
    sizes_df = spark.range(12).selectExpr(
        "id AS cell", "3 AS tiles", "id % 4 AS first_new"
    )
    all_pairs = candidate_tile_pairs(
        sizes_df.withColumn("first_new", lit(0)), Cells(1, 3)
    ).collect()
    expected = [
        p for p in all_pairs if p.tile >= p.cell % 4 or p.other_tile >= p.other_cell % 4
    ]
    assert (
        sorted(candidate_tile_pairs(sizes_df, Cells(1, 3)).collect())
        == sorted(expected)
        != sorted(all_pairs)
    )


def test_new_document_merges_existing_groups_transitively(spark):
    text = generate_prose("bridge", 60)
    fingerprint = compute_reference_simhash(text, 5)
    # Two chains extend from the new fingerprint, Hamming distance 3 per hop. The last row is isolated.
    chains = [{7: 0o7, 3: 0o77}, {9: 0o700, 8: 0o7700}, {1: 2**64 - 1}]
    rows = [
        (
            doc_id,
            0,
            signed(fingerprint ^ mask),
            min(signed(fingerprint ^ other) for other in chain.values()),
        )
        for chain in chains
        for doc_id, mask in chain.items()
    ]
    previous_df = create_literal_df(
        spark, rows, "doc_id long, text_key long, fingerprint long, anchor long"
    )
    result_df = simhash_duplicates(documents(spark, [(20, text)]), earlier=previous_df)
    component_ids = dict(result_df.select("doc_id", "component_id").collect())
    assert component_ids == dict.fromkeys([3, 7, 8, 9, 20], 3) | {1: 1}
