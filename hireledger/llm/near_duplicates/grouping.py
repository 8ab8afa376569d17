"""Cluster near duplicates without enumerating all pairs in an LSH bucket.

Documents with identical shingle sets are collapsed first: they are matched by digest and verified
against their words. Each remaining document that shares an LSH bucket with another is assigned to a
block of bounded size, co-located with as much of its largest bucket as fits. Edges are then found
in two passes:

1. The documents in a block are compared with each other and with a representative (the minimum id,
   `envoy`) of each of their buckets. This connects a duplicate cluster of any size, spread over any
   number of blocks, in linear work.
2. If a bucket still contains several components, documents in the smaller ones probe every other
   block that holds a larger one, so every pair in a bucket is either connected or compared. Only
   signatures are shuffled for these probes; texts are joined in for those that survive pruning.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, octet_length, struct

from hireledger.llm import arrays
from hireledger.llm.documents import KEY, filter_kept_rows, select_keyed_texts
from hireledger.llm.near_duplicates.minhash import Resemblance, tokenize_lowercase
from hireledger.llm.near_duplicates.tiles import (
    shingle_sets_equal,
    link_tile,
    prune_tile,
)
from hireledger.llm.texts import map_texts
from hireledger.scaling.components import connected_components
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize, materialize_alone

BLOCK_BYTES = 2**20

# Estimated size of a document's signature and buckets, added to its text size when sizing blocks.
_ASSIGNMENT_BYTES = 1024


def near_duplicates(
    docs: DataFrame,
    resemblance: Resemblance = Resemblance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose full texts are near duplicates, ignoring ASCII case.

    Returns `doc_id`, `text_key`, `n_shingles`, `component_id` (the minimum id in the connected
    component) and `kept` (whether the row has that id) for each input row. Every edge is verified
    on the full shingle sets, and the similarity threshold is inclusive. A text shorter than a
    shingle counts as one shingle. Rows with a null id, null text or no words are never matched.
    Rows that share an id form one node and get the same result. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = select_keyed_texts(docs)
    weight = (octet_length("text").cast("long") + _ASSIGNMENT_BYTES).alias("weight")
    sketched = texts.select(*KEY, weight, _sketch(resemblance).alias("sketch"))
    sketches = materialize(sketched.select(*KEY, "weight", "sketch.*"))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    digest_matches = _find_duplicate_digests(valid_sketches)
    has_duplicate_rows = not digest_matches.filter("repeats > 1").isEmpty()
    verified = materialize_alone(_verify_duplicates, texts, digest_matches, resemblance)
    duplicate_edges = verified.filter("doc_id != original").selectExpr(
        "original AS a", "doc_id AS b"
    )
    deduplicated = valid_sketches.join(
        broadcast_if_small(verified), [*KEY], "left_anti"
    )
    members = _assign_blocks(_shared_buckets(deduplicated), block_bytes)

    def group_by_tile(df: DataFrame, assignments: DataFrame) -> GroupedData:
        assigned = df.join(broadcast_if_small(assignments), "doc_id")
        return (assigned.distinct() if has_duplicate_rows else assigned).groupBy(
            "block", "piece"
        )

    def prune_assignments(assignments: DataFrame) -> DataFrame:
        signature_tiles = group_by_tile(
            valid_sketches.select("doc_id", "signature"), assignments
        )
        return materialize(
            signature_tiles.applyInArrow(
                lambda t: prune_tile(t, resemblance), assignments.schema
            )
        )

    def find_edges(assignments: DataFrame) -> DataFrame:
        text_tiles = group_by_tile(texts.drop("text_key"), assignments)
        return text_tiles.applyInArrow(
            lambda t: link_tile(t, resemblance), "a long, b long"
        )

    components = _compute_components(
        duplicate_edges.union(find_edges(_plan_first_pass(members)))
    )
    second_pass_assignments = materialize(
        _plan_second_pass(members, components, block_bytes)
    )
    new_edges = materialize(find_edges(prune_assignments(second_pass_assignments)))
    if not new_edges.isEmpty():
        existing_edges = components.filter("doc_id != component").select(
            "component", "doc_id"
        )
        components = _compute_components(new_edges.union(existing_edges))

    return _with_components(sketches, components).selectExpr(
        *KEY, "n_shingles", "component AS component_id", "doc_id <=> component AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all their columns."""
    return filter_kept_rows(docs, near_duplicates(docs, resemblance))


def _sketch(resemblance: Resemblance) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = tokenize_lowercase(texts)
        hashes, sizes = resemblance.hashed_sets(words)
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes[:-1])))
        signatures = resemblance.signatures(hashes, sizes)
        fields = {
            "n_shingles": resemblance.exact_sets(words)[1],
            "digest": pa.array(digests, pa.binary()),
            # Discard the lowest bit of each hash, since it is always set.
            "signature": pa.array(
                map(bytes, (signatures >> 1).astype(np.uint8)), pa.binary()
            ),
            "buckets": arrays.matrix_to_lists(resemblance.buckets(signatures)),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    return map_texts(compute_sketches, schema, "text")


def _find_duplicate_digests(sketches: DataFrame) -> DataFrame:
    """Find rows that share a digest with another row.

    Returns each key, its row count (`repeats`) and the minimum key for its digest (`first`).
    """
    min_key = F.min(struct(*KEY)).alias("first")
    digest_counts = sketches.groupBy("digest").agg(min_key, expr("count(*) n"))
    duplicate_digests = broadcast_if_small(
        materialize(digest_counts.filter("n > 1").drop("n"))
    )
    grouped = sketches.join(duplicate_digests, "digest").groupBy(*KEY, "first")
    return materialize(grouped.agg(expr("count(*) AS repeats")))


def _verify_duplicates(
    texts: DataFrame, alike: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Return the keys of rows with the same shingle set as their digest's first row (`original`).

    Each row is compared only with that first row. Rows that differ despite a matching digest are
    treated as distinct texts.
    """

    @arrow_udf("boolean")
    def has_same_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(shingle_sets_equal(left, right, resemblance))

    candidates = materialize(texts.join(broadcast_if_small(alike), [*KEY]))
    is_first = struct(*KEY) == col("first")
    reference_texts = materialize(
        candidates.filter(is_first).selectExpr("first", "text AS model").distinct()
    )
    # Most pairs are identical, so replace them with empty strings to avoid sending them to the UDF.
    text_pair = (expr(f"if(text = model, '', {name})") for name in ("text", "model"))
    duplicates = (
        candidates.filter(~is_first)
        .join(reference_texts, "first")
        .filter(has_same_shingles(*text_pair))
    )
    return duplicates.selectExpr(*KEY, "first.doc_id AS original")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return a row per document and shared bucket, with its `size` and minimum id (`envoy`)."""
    entries = sketches.select("doc_id", "weight", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        expr("count(*) size"), expr("min(doc_id) envoy")
    )
    return materialize(
        entries.join(
            broadcast_if_small(materialize(buckets.filter("size > 1"))), "bucket"
        )
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a `block` based on its largest bucket, salting oversized buckets."""
    largest_buckets = materialize(
        members.groupBy("doc_id").agg(
            expr("min_by(envoy, (-size, envoy)) AS home"),
            expr("max(size) AS size"),
            expr("max(weight) AS weight"),
        )
    )
    num_blocks = math.ceil(
        (largest_buckets.agg(F.sum("weight")).first()[0] or 1) / block_bytes
    )
    salt = f"pmod(xxhash64(doc_id), ceil(size / {block_bytes} * weight))"
    assignments = largest_buckets.selectExpr(
        "doc_id", f"pmod(xxhash64(home, {salt}), {num_blocks}) AS block"
    )
    return materialize(
        members.drop("size").join(broadcast_if_small(assignments), "doc_id")
    )


def _plan_first_pass(members: DataFrame) -> DataFrame:
    """Build tile assignments for each block's documents and their bucket representatives.

    Each document adds at most one representative per band.
    """
    block_docs = members.selectExpr("doc_id", "block", "true AS host")
    representatives = members.selectExpr("envoy", "block", "false")
    assignments = (
        block_docs.union(representatives)
        .groupBy("doc_id", "block")
        .agg(expr("bool_or(host) AS host"))
    )
    return materialize(
        assignments.selectExpr("*", "doc_id AS component", "0 AS piece", "true AS asks")
    )


def _plan_second_pass(
    members: DataFrame, components: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tile assignments for buckets that still span multiple components and blocks.

    If a block's probe rows exceed `block_bytes`, they are split into pieces, and the block's own
    rows are replicated to each piece.
    """
    members = _with_components(members.filter("doc_id != envoy"), components)
    members = members.withColumn("rank", struct("members", "component"))
    buckets = members.groupBy("bucket").agg(
        expr("max(rank) AS top"),
        expr(
            "min(component) < max(component) AND min(block) < max(block) AS unsettled"
        ),
    )
    unresolved_buckets = materialize(
        buckets.filter("unsettled").select("bucket", "top")
    )
    members = materialize(
        members.join(broadcast_if_small(unresolved_buckets), "bucket")
    )
    target_blocks = materialize(
        members.groupBy("bucket", "block").agg(expr("max(rank) AS best"))
    )
    probe_docs = members.filter("rank < top").withColumnRenamed("block", "own_block")
    probes = probe_docs.join(broadcast_if_small(target_blocks), "bucket").filter(
        "block != own_block AND rank < best"
    )

    columns = ["doc_id", "component", "block", "weight"]
    assignments = members.selectExpr(*columns, "true AS host").union(
        probes.selectExpr(*columns, "false")
    )
    assignments = materialize(assignments.distinct())
    block_loads = (
        assignments.filter("NOT host").groupBy("block").agg(expr("sum(weight) AS load"))
    )
    oversized_blocks = materialize(block_loads.filter(col("load") > block_bytes))
    num_pieces = f"nvl(ceil(load / {block_bytes}), 1)"
    all_pieces = f"sequence(0, {num_pieces} - 1)"
    hashed_piece = f"array(pmod(xxhash64(doc_id, block), {num_pieces}))"
    return assignments.join(
        broadcast_if_small(oversized_blocks), "block", "left"
    ).selectExpr(
        *columns,
        "host",
        "NOT host AS asks",
        f"explode(if(host, {all_pieces}, {hashed_piece})) AS piece",
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return each linked `doc_id` with its `component` (minimum id) and its size (`members`)."""
    labels = connected_components(edges).toDF("doc_id", "label")
    component_stats = labels.groupBy("label").agg(
        expr("min(doc_id) AS component"), expr("count(*) AS members")
    )
    return materialize(
        labels.join(broadcast_if_small(materialize(component_stats)), "label").drop(
            "label"
        )
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    singleton_defaults = {
        "component": expr("nvl(component, doc_id)"),
        "members": expr("nvl(members, 1)"),
    }
    return df.join(broadcast_if_small(components), "doc_id", "left").withColumns(
        singleton_defaults
    )
