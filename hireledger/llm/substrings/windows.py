"""Sliding word windows: anchor selection, passage extraction and exact matching.

A window's anchor is its n-gram with the smallest hash (a minimizer). Equal windows have equal
anchors, so an anchor occurs at least as often as any of its windows. Adjacent windows usually share
an anchor, so a run of about a dozen can be counted, shuffled and verified as a single row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hireledger.llm import arrays
from hireledger.llm.texts import Words, to_contiguous_strings

_POSITION_MASK = np.uint64(2**32 - 1)


def anchored_runs(texts: pa.Array, window: int) -> pa.ListArray:
    """Group each text's consecutive windows into runs that share an anchor.

    Each run has the anchor's hash (`key`), its `first` window, its `length` and a `weight`: the
    number of distinct positions at which its windows select that anchor.
    """
    words = Words(texts)
    ngram_size = max(window // 3, 1)
    hashes = arrays.ngram_hashes(words.hashes(), ngram_size)
    window_starts, window_counts = words.grams(window)
    packed_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = (
        _sliding_minimum(packed_hashes, window - ngram_size + 1)[window_starts]
        & _POSITION_MASK
    ).view(np.int64)
    keys = hashes[anchor_positions].view(np.int64)

    is_run_start = arrays.changes(keys, window_counts)
    run_starts, run_lengths = arrays.find_runs(is_run_start)
    run_counts = arrays.sums(is_run_start, window_counts)
    fields = {
        "key": keys[run_starts],
        "first": (
            window_starts[run_starts] - np.repeat(words.offsets[:-1], run_counts)
        ).astype(np.int32),
        "length": run_lengths.astype(np.int32),
        "weight": arrays.sums(arrays.changes(anchor_positions), run_lengths).astype(
            np.int32
        ),
    }
    return arrays.list_array(pa.record_batch(fields).to_struct_array(), run_counts)


def extract_passages(
    texts: pa.Array, runs: pa.ListArray, window: int, singly: bool
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield the row index, text and `bucket` of each run, or of each window if `singly` is set.

    Individual windows overlap and repeat each word many times, so output is chunked to bound its
    size.
    """
    words = Words(texts)
    row_indices, starts, lengths = _flatten_runs(runs)
    run_indices = np.arange(len(row_indices))
    buckets = runs.flatten().field("bucket")
    if singly:
        run_indices = np.repeat(run_indices, lengths)
        starts = arrays.concat_ranges(starts, lengths).astype(np.int32)
        lengths = np.ones(len(starts), np.int32)
    word_counts = lengths + (window - 1)
    for chunk in arrays.slice_by_budget(word_counts, 2**18):
        chunk_rows = row_indices[run_indices[chunk]]
        word_indices = arrays.concat_ranges(
            words.offsets[chunk_rows] + starts[chunk], word_counts[chunk]
        )
        run_fields = {
            "first": pa.array(starts[chunk]),
            "length": pa.array(lengths[chunk]),
        }
        passages = words.joined(word_indices, word_counts[chunk])
        yield chunk_rows, run_fields | {
            "passage": passages,
            "bucket": buckets.take(run_indices[chunk]),
        }


def find_unique_windows(
    bucket: pa.Table, window: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the row indices and runs of windows that occur exactly once in the bucket."""
    words = Words(to_contiguous_strings(bucket["passage"]))
    window_starts, window_counts = words.grams(window)
    window_ids = arrays.ngram_ids(words.ids(), window_starts, window)
    is_unique = np.bincount(window_ids)[window_ids] == 1
    run_starts, run_lengths = arrays.find_runs(arrays.changes(is_unique, window_counts))
    run_starts, run_lengths = (
        run_starts[is_unique[run_starts]],
        run_lengths[is_unique[run_starts]],
    )
    row_indices = arrays.parent_indices(window_counts)[run_starts]
    first_windows = (
        bucket["first"].to_numpy()[row_indices]
        + window_starts[run_starts]
        - words.offsets[row_indices]
    )
    return row_indices, {
        "first": pa.array(first_windows, pa.int32()),
        "length": pa.array(run_lengths, pa.int32()),
    }


def remove_duplicate_windows(
    texts: pa.Array,
    candidate_runs: pa.ListArray,
    unique_runs: pa.ListArray,
    window: int,
) -> dict[str, pa.Array]:
    """Remove the words of every window that is in `candidate_runs` but not in `unique_runs`."""
    words = Words(texts)
    is_duplicate = np.zeros(words.offsets[-1], bool)
    for runs, flag in (candidate_runs, True), (unique_runs, False):
        row_indices, starts, lengths = _flatten_runs(runs)
        is_duplicate[
            arrays.concat_ranges(words.offsets[row_indices] + starts, lengths)
        ] = flag
    coverage = np.cumsum(is_duplicate)
    coverage[window:] -= coverage[:-window].copy()
    removed_counts = arrays.sums(coverage > 0, words.counts)
    return {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(removed_counts),
        "text": words.joined(
            np.flatnonzero(coverage == 0), words.counts - removed_counts
        ),
    }


def _flatten_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat_runs = runs.flatten()
    row_indices = arrays.parent_indices(runs.value_lengths().fill_null(0).to_numpy())
    return (
        row_indices,
        flat_runs.field("first").to_numpy(),
        flat_runs.field("length").to_numpy(),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
