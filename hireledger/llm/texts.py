"""Size-bounded Arrow batching and whitespace tokenization for text columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from hireledger.llm import arrays
from hireledger.session import add_package_to_workers

# Kernels use tens of bytes per byte of text, so slices must be small to fit in the CPU cache.
SLICE_BYTES = 2**18
# Per-row overhead added to the text size, which caps the rows per slice when texts are short.
ROW_BYTES = 256

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size, unless already configured.

    Spark's default allows text batches of up to 64 MB, and a task holds several copies of a batch
    off-heap.
    """
    add_package_to_workers(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")


def to_contiguous_strings(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert to a single contiguous array, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    # Casting a slice leaves offsets that do not start at zero, which `ascii_lower` misreads.
    return from_utf8(*to_utf8(texts))


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `budget` bytes without splitting any text."""
    return arrays.slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, budget
    )


def row_slices(
    batches: Iterator[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of about `budget` bytes, measured by the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], budget)
    )


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    budget=SLICE_BYTES,
) -> Column:
    """Apply a vectorized kernel to a text column in slices, passing nulls as empty strings."""
    prepare_workers(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch, budget):
                yield kernel(to_contiguous_strings(batch[row_slice]))
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_kernel, return_type)(text)


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and row offsets of a large string or large binary array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from raw bytes and row offsets; the inverse of `to_utf8`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def wrap_texts(
    texts: pa.LargeStringArray, prefix: str, suffix: str
) -> pa.LargeStringArray:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


class Words:
    """A batch of texts tokenized on ASCII whitespace (space and U+0009 to U+000D)."""

    def __init__(self, texts: pa.LargeStringArray):
        # Padding terminates each text's last word and keeps eight-byte reads in bounds.
        self._bytes, text_offsets = to_utf8(wrap_texts(texts, "", " " * 8))
        is_whitespace = (self._bytes == 0x20) | (
            self._bytes - np.uint8(0x09) <= 0x0D - 0x09
        )
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self._starts = self._edges[::2].copy()
        self.sizes = self._edges[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across batches."""
        hashes = self._eight_bytes(self._starts, self.sizes) + self.sizes.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.sizes > 8)
        block_counts = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        byte_offsets = 8 * arrays.concat_ranges(1, block_counts)
        tail_hashes = self._eight_bytes(
            self._starts[word_indices] + byte_offsets,
            self.sizes[word_indices] - byte_offsets,
        )
        hashes[long_words] += arrays.sums(
            arrays.mix64(tail_hashes + byte_offsets.view(np.uint64)), block_counts
        )
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based IDs, valid only within this batch."""
        return (
            self._take(np.arange(len(self.sizes)))
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def joined(self, word_indices: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Build one space-separated string for each sequence of word indices."""
        space = pa.scalar(" ", pa.large_string())
        return pc.binary_join(
            arrays.list_array(self._take(word_indices), lengths), space
        ).cast("string")

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's `width`-word n-grams and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), counts

    def _take(self, word_indices: np.ndarray) -> pa.LargeStringArray:
        words_and_separators = from_utf8(
            self._bytes, np.append(self._edges, len(self._bytes))
        )
        return words_and_separators.take(2 * word_indices)

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash the first `min(size, 8)` bytes at each start offset."""
        unaligned = np.ndarray(
            max(len(self._bytes) - 7, 0), "<u8", self._bytes, strides=(1,)
        )
        return arrays.mix64(
            unaligned[starts] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
        )


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning 0 for null."""
    return map_texts(lambda texts: pa.array(Words(texts).counts), "long", text)
