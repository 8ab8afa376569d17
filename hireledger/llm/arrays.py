"""Vectorized NumPy helpers for ragged arrays, stored as flat values plus per-sequence lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    totals = np.zeros(
        len(lengths), np.uint64 if values.dtype == np.uint64 else np.int64
    )
    nonempty = lengths > 0
    totals[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=totals.dtype
    )
    return totals


def changes(values: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the elements that start a sequence or differ from the previous element."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    if lengths is not None:
        mask[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
    return mask


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def distinct(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the flat values and the new lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first = changes(values, lengths)
    return values.compress(is_first), sums(is_first, lengths)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into one n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, width):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def ngram_ids(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the n-grams of `width` ids at `starts` as collision-free integer ids."""
    if not len(starts):
        return np.zeros(0, np.int32)
    ngrams = np.ascontiguousarray(sliding_window_view(ids, width)[starts])
    arrow_type = pa.binary(width * ids.itemsize)
    packed = pa.Array.from_buffers(
        arrow_type, len(starts), [None, pa.py_buffer(ngrams)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that fit within `budget`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)
