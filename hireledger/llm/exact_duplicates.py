"""Exact deduplication using Grace hash partitioning.

Records are partitioned into buckets by content hash, and each bucket is deduplicated with an
open-addressing hash table that compares full contents, so hash collisions cannot cause false
matches. Nearby duplicates are combined the same way map-side, so their text is shuffled only once.

Bucket sizes are computed before the shuffle. An oversized bucket, whether caused by chance or by a
heavily duplicated text, is salted into slices. The distinct records of each slice are spilled to
the shared scratch directory and repartitioned with a different hash until every bucket fits.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from hireledger.llm import arrays
from hireledger.llm.documents import KEY, filter_kept_rows, select_keyed_texts
from hireledger.llm.texts import (
    ROW_BYTES,
    map_texts,
    to_contiguous_strings,
    row_slices,
    to_utf8,
)
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.scratch import materialize

BUCKET_BYTES = 8 * 2**20

# Bucket capacity is at least this multiple of its largest record, so the recursion makes progress.
_MIN_RECORDS = 8
_COMBINED_SCHEMA = (
    "fingerprint long, text string, "
    "members array<struct<doc_id: long, text_key: long, copies: long, record: string>>"
)
_RESOLVED_SCHEMA = (
    "doc_id long, text_key long, keep_id long, group_size long, kept boolean, "
    "text_sha256 string, record string, spilled_as string, text string"
)


def find_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows with identical full text, ignoring ASCII case by default.

    Returns `doc_id`, `text_key`, `keep_id` (the largest id in the group), `group_size`, `kept` and
    `text_sha256` (of the normalised text) for each input row. Exactly one row per group is kept,
    even if that row is itself duplicated. Null text is treated as empty, and null ids sort lowest.
    A text longer than `bucket_bytes` gets a larger bucket. Other columns are ignored, and empty
    input returns an empty result.
    """
    records = select_keyed_texts(docs).selectExpr(
        "*", "1L AS copies", "string(NULL) AS record"
    )
    return _PartitionLevel(0, fold_case, bucket_bytes).resolve(records).drop("record")


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, fold_case))


def first_occurrence_indices(contents: list[bytes], hashes: list[int]) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    num_slots = 2 * len(contents) + 1
    slots: list[int | None] = [None] * num_slots
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hashes[index] % num_slots
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) % num_slots
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


@dataclass(frozen=True)
class _PartitionLevel:
    """One level of recursive partitioning.

    At depth > 0, each record represents `copies` input rows and is identified by `record`.
    """

    depth: int
    fold_case: bool
    bucket_bytes: int

    def resolve(self, records: DataFrame) -> DataFrame:
        bucket, oversized_buckets = self._plan(records)
        salt = xxhash64("members", spark_partition_id())
        resolved = materialize(
            records.mapInArrow(self._combine, _COMBINED_SCHEMA)
            .withColumns({"bucket": bucket, "salt": salt})
            .join(broadcast_if_small(oversized_buckets), "bucket", "left")
            .withColumn("slice", pmod("salt", "slices"))
            .drop("salt", "slices")
            .groupBy("bucket", "slice")
            .applyInArrow(lambda table: self._resolve_bucket(table), _RESOLVED_SCHEMA)
        )
        columns = [*KEY, "keep_id", "group_size", "kept", "text_sha256", "record"]
        if oversized_buckets.isEmpty():
            return resolved.select(columns)

        sliced = resolved.filter("spilled_as IS NOT NULL")
        spilled = sliced.filter("kept").selectExpr(
            *KEY, "text", "group_size AS copies", "spilled_as AS record"
        )
        resolved_spills = _PartitionLevel(
            self.depth + 1, self.fold_case, self.bucket_bytes
        ).resolve(spilled)
        spill_lookup = resolved_spills.selectExpr(
            "record AS spilled_as", "keep_id", "group_size", "kept AS won"
        )
        merged = sliced.drop("keep_id", "group_size").join(spill_lookup, "spilled_as")
        merged = merged.withColumn("kept", expr("kept AND won"))
        return (
            resolved.filter("spilled_as IS NULL")
            .select(columns)
            .union(merged.select(columns))
        )

    def _plan(self, records: DataFrame) -> tuple[Column, DataFrame]:
        """Return the bucket expression and the number of `slices` for each oversized bucket.

        The bucket count is chosen so that buckets are half full on average.
        """
        size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        fingerprint = map_texts(
            lambda t: pa.array(self._hashes(self._contents(t))), "long", "text"
        )
        sizes = materialize(
            records.select(fingerprint.alias("fingerprint"), size.alias("size"))
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
        num_buckets = math.ceil(2 * total_bytes / self.bucket_bytes)
        bucket = expr(f"pmod(xxhash64(fingerprint, {self.depth}), {num_buckets})")
        capacity = f"greatest({self.bucket_bytes}, {_MIN_RECORDS} * max(size))"
        slice_counts = sizes.groupBy(bucket.alias("bucket")).agg(
            expr(f"ceil(sum(size) / {capacity}) AS slices")
        )
        return bucket, materialize(slice_counts.filter("slices > 1"))

    def _contents(self, texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
        data, offsets = to_utf8(
            pc.ascii_lower(to_contiguous_strings(texts))
            if self.fold_case
            else to_contiguous_strings(texts)
        )
        return [data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]

    def _hashes(self, contents: list[bytes]) -> list[int]:
        return [
            xxhash.xxh3_64_intdigest(content, self.depth) >> 1 for content in contents
        ]

    def _combine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine each chunk into one row per distinct text, with its records in `members`."""
        for records in row_slices(batches, self.bucket_bytes // _MIN_RECORDS):
            contents = self._contents(records["text"])
            hashes = self._hashes(contents)
            first_indices = first_occurrence_indices(contents, hashes)
            unique_indices, group_sizes = np.unique(first_indices, return_counts=True)
            members = records.drop_columns("text").take(
                np.argsort(first_indices, kind="stable")
            )
            yield pa.record_batch(
                {
                    "fingerprint": np.array(hashes)[unique_indices],
                    "text": records["text"].take(unique_indices),
                    "members": arrays.list_array(
                        members.to_struct_array(), group_sizes
                    ),
                }
            )

    def _resolve_bucket(self, table: pa.Table) -> pa.Table:
        contents = self._contents(table["text"])
        first_indices = first_occurrence_indices(
            contents, table["fingerprint"].to_pylist()
        )
        digests = pa.array(hashlib.sha256(content).hexdigest() for content in contents)

        member_lists = table["members"].combine_chunks()
        members = pa.Table.from_struct_array(member_lists.flatten())
        members = members.append_column(
            "group", [np.repeat(first_indices, member_lists.value_lengths())]
        )
        members = members.sort_by([(name, "descending") for name in ("group", *KEY)])
        group_ids = members["group"].to_numpy()
        is_kept = arrays.changes(group_ids)
        starts, lengths = arrays.find_runs(is_kept)

        bucket = table["bucket"][0].as_py()
        slice_id = table["slice"][0].as_py()
        should_spill = slice_id is not None
        spill_keys = [
            f"{bucket}.{slice_id}.{group_id}" if should_spill else None
            for group_id in group_ids
        ]
        return pa.table(
            {
                "doc_id": members["doc_id"],
                "text_key": members["text_key"],
                "keep_id": members["doc_id"].take(starts.repeat(lengths)),
                "group_size": arrays.sums(members["copies"].to_numpy(), lengths).repeat(
                    lengths
                ),
                "kept": is_kept,
                "text_sha256": digests.take(group_ids),
                "record": members["record"],
                "spilled_as": pa.array(spill_keys, pa.string()),
                "text": table["text"].take(
                    pa.array(group_ids, mask=~(is_kept & should_spill))
                ),
            }
        )
