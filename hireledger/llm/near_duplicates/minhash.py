"""Shingling, MinHash signatures, LSH banding and sequential pruning of candidates."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireledger.llm import arrays
from hireledger.llm.texts import Words

# Number of hashes compared between successive checks of the posterior.
BATCH = 32
# Number of shingles permuted at once, chosen so that the products fit in the CPU cache.
_CHUNK_SIZE = 512


def tokenize_lowercase(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and false-negative tolerance for MinHash near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. The probability that a matching pair shares no band of `band_rows` hashes is at
    most `miss_probability`. A candidate pair is pruned once its posterior probability of matching
    falls below that same value.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    seed: int = 0

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the odd 32-bit hashes."""
        num_hashes = BATCH * math.ceil(self.bands * self.band_rows / BATCH)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum number of matching hashes a candidate needs after each batch to avoid pruning."""
        return [
            int(np.searchsorted(self.posteriors(num_compared), self.miss_probability))
            for num_compared in range(BATCH, len(self.multipliers) + 1, BATCH)
        ]

    def posteriors(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to `num_compared` - 1.

        Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum
        (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
        """
        p, n = self.percent / 100, num_compared + 1
        pmf = np.ones(1)
        for _ in range(n):
            pmf = np.convolve(pmf, [1 - p, p])
        return np.cumsum(pmf[:num_compared])

    def hashed_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, and the size of each set."""
        padded, starts, counts = self._layout(words.hashes(), words.counts)
        return arrays.distinct(
            arrays.ngram_hashes(padded, self.shingle_words)[starts], counts
        )

    def exact_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as collision-free ids, valid only within this batch."""
        padded, starts, counts = self._layout(words.ids(), words.counts)
        return arrays.distinct(
            arrays.ngram_ids(padded, starts, self.shingle_words), counts
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature: its minimum hash under each permutation."""
        odd_hashes = ((hashes >> 32).astype(np.uint32) | 1)[:, None]
        signatures = np.full((len(sizes), len(self.multipliers)), 2**32 - 1, np.uint32)
        permuted = np.empty((_CHUNK_SIZE, len(self.multipliers)), np.uint32)
        offsets = arrays.lengths_to_offsets(sizes).tolist()
        for signature, start, end in zip(signatures, offsets, offsets[1:]):
            for chunk_start in range(start, end, _CHUNK_SIZE):
                chunk = odd_hashes[chunk_start : min(chunk_start + _CHUNK_SIZE, end)]
                chunk_min = np.multiply(
                    chunk, self.multipliers, out=permuted[: len(chunk)]
                ).min(0)
                np.minimum(signature, chunk_min, out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each signature."""
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            keys = arrays.mix64(
                keys + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return candidates passing the sequential test against `query_index`, best match first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            hashes = signatures[:, batch * BATCH : (batch + 1) * BATCH]
            matches += (hashes[candidates] == hashes[query_index]).sum(1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates[np.argsort(-matches, kind="stable")]

    def _layout(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Zero-pad short, non-empty texts to the length of one shingle.

        Returns the padded words, the shingle start offsets and the shingle count per text.
        """
        padded_lengths = np.where(
            word_counts > 0, np.maximum(word_counts, self.shingle_words), 0
        )
        offsets = arrays.lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1], words.dtype)
        padded[arrays.concat_ranges(offsets[:-1], word_counts)] = words
        shingle_counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return (
            padded,
            arrays.concat_ranges(offsets[:-1], shingle_counts),
            shingle_counts,
        )
