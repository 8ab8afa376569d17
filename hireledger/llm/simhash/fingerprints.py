"""64-bit SimHash fingerprints, where each bit is a majority vote over a text's shingle hashes."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from hireledger.llm import arrays
from hireledger.llm.texts import Words, map_texts, to_contiguous_strings, to_utf8

# Number of shingles processed per chunk, which bounds memory use on long texts.
_CHUNK_SIZE = 2**14


def fingerprint(text: Column | str, shingle_words: int = 5, seed: int = 42) -> Column:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, words are joined by one space, and every occurrence of a shingle
    counts. Text shorter than a shingle forms one shingle. Returns 0 if it is null or has no words.
    """
    return map_texts(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words, seed)),
        "long",
        text,
    )


def compute_fingerprints(
    texts: pa.LargeStringArray, shingle_words: int, seed: int
) -> np.ndarray:
    buffer, starts, ends, counts = _build_shingles(
        Words(pc.ascii_lower(texts)), shingle_words
    )
    text_indices = arrays.parent_indices(counts)
    bit_counts = np.zeros((len(counts), 64), np.int64)
    for offset in range(0, len(text_indices), _CHUNK_SIZE):
        chunk = slice(offset, offset + _CHUNK_SIZE)
        shingles = map(
            buffer.__getitem__, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        run_starts, _ = arrays.find_runs(arrays.changes(text_indices[chunk]))
        # Pack four 16-bit counters into each uint64; none can overflow within a chunk.
        counters = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), run_starts)
        bit_counts[text_indices[chunk][run_starts]] += counters.view(np.uint16)
    return np.packbits(2 * bit_counts > counts[:, None]).view("<i8")


def _build_shingles(
    words: Words, width: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined words, shingle start and end offsets, and shingle counts per text."""
    buffer, _ = to_utf8(
        to_contiguous_strings(
            words.joined(np.arange(len(words.sizes)), [len(words.sizes)])
        )
    )
    word_starts = arrays.lengths_to_offsets(words.sizes + 1)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_word_indices = arrays.concat_ranges(words.offsets[:-1], counts)
    ends = word_starts[first_word_indices + np.repeat(widths, counts)] - 1
    return buffer.tobytes(), word_starts[first_word_indices], ends, counts
