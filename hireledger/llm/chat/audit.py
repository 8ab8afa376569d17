"""Parse formatted conversations and compute checksums to validate their text and loss masks."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireledger.llm.chat.templates import INSTRUCT, MarkedTemplate

_DIGESTS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def audit_conversations(
    formatted: DataFrame, template: MarkedTemplate = INSTRUCT
) -> DataFrame:
    """Compute one audit row per conversation from the text and mask of `format_conversations`.

    `turns_sha256` hashes the role and message of the `n_turns` parsed turns, each followed by a
    newline. `loss_chars` and `loss_sha256` cover the unescaped text in the loss mask. Hashing is
    sequential, so all parts of a long conversation stream through one task in batches.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        parts = (part for rows in slices for part in rows.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            {"conv_id": key, **_compute_digests(group, template)}
            for key, group in conversations
        )
        for chunk in batched(rows, 1024):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    parts = formatted.select(
        "conv_id", "part", "is_whole", "text", "loss_mask", "rewrites_history"
    )
    unsplit = parts.where("is_whole")
    split = parts.where("NOT is_whole")
    split = split.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit.mapInArrow(digest_batches, schema).union(
        split.mapInArrow(digest_batches, schema)
    )


def _compute_digests(parts: Iterable[dict], template: MarkedTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        text = part["text"]
        totals["formatted_chars"] += len(text)
        totals["rewrites_history"] |= part["rewrites_history"]
        for role, message in template.parse(text, continued=part["part"] > 0):
            turns_hash.update(f"{role}\n{message}\n".encode())
            totals["n_turns"] += 1
        for span in part["loss_mask"]:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
