"""Two-pass substring deduplication.

The first pass counts all windows by anchor in a count-min sketch. The sketch never underestimates,
so a window with an estimated count of one is unique and only the rest are duplicate candidates. The
second pass groups the candidates by their actual words to eliminate false positives.

All windows that share an anchor are processed the same way. For a rare anchor, they are shuffled as
whole passages to the anchor's bucket. A frequent anchor would skew its bucket, so its windows are
counted individually in a regular aggregation, which combines duplicates before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from hireledger.llm.documents import select_keyed_texts
from hireledger.llm.substrings import windows
from hireledger.llm.substrings.count_min import COUNTERS_PER_KEY, estimate_repeats
from hireledger.llm.texts import map_texts, to_contiguous_strings, row_slices
from hireledger.scaling.groups import bucket_count
from hireledger.sources.scratch import materialize, materialize_alone

# Target number of passages per bucket. An anchor is rare if it has at most an eighth of that.
BUCKET_PASSAGES = 4096

# Join key for a row. It is never null, and rows with the same key have the same text.
_ROW_KEY = ["id_key", "text_key"]
_RUN_SCHEMA = "id_key long, text_key long, first int, length int"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    counters_per_key: float = COUNTERS_PER_KEY,
    bucket_passages: int = BUCKET_PASSAGES,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the input.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words, joined by single
    spaces) for each input row. All occurrences are removed, including those within one document or
    in duplicate rows, so no tie-breaking is needed. Null text is treated as empty, text shorter
    than a window keeps all its words, and long text is never truncated. IDs may be null or
    duplicated. Other columns are ignored, and empty input produces empty output. The last two
    arguments affect only performance, never the result.
    """
    texts = select_keyed_texts(docs).withColumn("id_key", coalesce("doc_id", lit(0)))
    candidate_runs = materialize_alone(
        _find_candidate_runs, texts, window, counters_per_key, bucket_passages
    )

    # Keep all three uses of this join in one plan so they reuse a single shuffle of the texts.
    texts = texts.join(candidate_runs, _ROW_KEY, "left")
    unique_runs = _unique_by_bucket(texts, window).union(
        _unique_by_aggregate(texts, window)
    )
    texts_with_runs = texts.join(
        _collect_runs_per_row(unique_runs, "cleared"), _ROW_KEY, "left"
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            text = to_contiguous_strings(batch["text"])
            runs = (batch["suspected"], batch["cleared"])
            result = windows.remove_duplicate_windows(text, *runs, window)
            yield pa.record_batch({"doc_id": batch["doc_id"], **result})

    return texts_with_runs.mapInArrow(
        remove_duplicates, "doc_id long, n_words long, n_removed long, text string"
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, counters: float, bucket_passages: int
) -> DataFrame:
    """Return each row's candidate duplicate runs in `suspected`; rare anchors get a `bucket`."""
    runs_col = map_texts(
        lambda batch: windows.anchored_runs(batch, window),
        "array<struct<key: long, first: int, length: int, weight: int>>",
        "text",
    )
    runs = materialize(texts.select(*_ROW_KEY, inline(runs_col)))
    estimates = materialize(estimate_repeats(runs, counters))

    is_rare = col("estimate") <= bucket_passages // 8
    num_rare_runs = estimates.filter(is_rare).agg(F.sum("estimate")).first()[0] or 1
    num_buckets = bucket_count(texts.sparkSession, num_rare_runs, bucket_passages)
    bucket = when(is_rare, pmod("key", lit(num_buckets)))
    return _collect_runs_per_row(
        runs.join(estimates, "key").withColumn("bucket", bucket), "suspected", "bucket"
    )


def _unique_by_bucket(texts: DataFrame, window: int) -> DataFrame:
    def find_unique_runs(bucket: pa.Table) -> pa.Table:
        row_indices, runs = windows.find_unique_windows(bucket, window)
        return pa.table({key: bucket[key].take(row_indices) for key in _ROW_KEY} | runs)

    passages = _select_candidate_passages(texts, window, frequent=False)
    return passages.groupBy("bucket").applyInArrow(find_unique_runs, _RUN_SCHEMA)


def _unique_by_aggregate(texts: DataFrame, window: int) -> DataFrame:
    run_cols = [*_ROW_KEY, "first", "length"]
    passage_counts = (
        _select_candidate_passages(texts, window, frequent=True)
        .groupBy("passage")
        .agg(count("*").alias("count"), *(F.min(name).alias(name) for name in run_cols))
    )
    return passage_counts.filter("count = 1").select(run_cols)


def _select_candidate_passages(
    texts: DataFrame, window: int, frequent: bool
) -> DataFrame:
    """Extract candidate text: per run for rare anchors, or per window for `frequent` ones."""

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            text = to_contiguous_strings(batch["text"])
            for row_indices, passages in windows.extract_passages(
                text, batch["suspected"], window, frequent
            ):
                yield pa.record_batch(
                    {key: batch[key].take(row_indices) for key in _ROW_KEY} | passages
                )

    matching_runs = F.filter("suspected", lambda run: run.bucket.isNull() == frequent)
    texts = texts.withColumn("suspected", matching_runs).filter("size(suspected) > 0")
    return texts.mapInArrow(
        extract_passage_batches, f"{_RUN_SCHEMA}, passage string, bucket long"
    )


def _collect_runs_per_row(
    runs: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    return runs.groupBy(_ROW_KEY).agg(
        collect_set(struct("first", "length", *extra_cols)).alias(output_col)
    )
