"""Build a lattice of all vocabulary matches in a text using a suffix array."""

from collections.abc import Iterator, Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hireledger.llm import arrays

# Sentinel id for an out-of-vocabulary character.
NO_PIECE = -1


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix indices sorted by at least the first `depth` symbols, zero-padded at the end.

    Uses prefix doubling, but each pass packs as many ranks as fit in 63 bits instead of two.
    """
    present = np.bincount(symbols) > 0
    present[0] = False
    ranks = np.cumsum(present)[symbols]
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        keys = np.zeros(len(ranks), np.int64)
        for shift in range(0, ranks_per_key * sorted_depth, sorted_depth):
            keys <<= rank_bits
            keys[: max(len(ranks) - shift, 0)] |= ranks[shift:]
        order = np.argsort(keys)
        sorted_depth = ranks_per_key * sorted_depth
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


class Matcher:
    """Vocabulary stored as sorted keys for binary search. Symbols are indices into its alphabet."""

    def __init__(self, ids: Mapping[str, int]):
        texts = sorted(ids)
        self._ids = np.array([ids[text] for text in texts], np.int32)
        self._lengths = np.array([len(text) for text in texts], np.int32)
        self.depth = int(self._lengths.max())
        points = code_points("".join(texts))
        alphabet = np.unique(points)
        self._symbols = np.zeros(alphabet.max() + 2, np.uint32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)

        # Pad each piece with the min and max symbol to bound the suffixes that start with it.
        within_piece = np.arange(self.depth) < self._lengths[:, None]
        lower_bounds = np.zeros(within_piece.shape, np.uint32)
        lower_bounds[within_piece] = self._symbols[points]
        self._lowest = self._as_keys(lower_bounds)
        self._highest = self._as_keys(
            np.where(within_piece, lower_bounds, np.uint32(len(alphabet)))
        )

    def occurrences(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every match. Unknown characters match `NO_PIECE`."""
        symbols = self._symbols.take(points, mode="clip")
        order = suffix_array(symbols, self.depth)
        windows = sliding_window_view(np.pad(symbols, (0, self.depth - 1)), self.depth)
        suffixes = self._as_keys(windows[order])
        low = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._highest, "right") - low
        # Suffixes that begin with an unknown character sort first.
        low = np.append(low, 0)
        counts = np.append(counts, np.count_nonzero(symbols == 0))
        lengths = np.append(self._lengths, 1)
        ids = np.append(self._ids, np.int32(NO_PIECE))
        return (
            order[arrays.concat_ranges(low, counts)],
            np.repeat(lengths, counts),
            np.repeat(ids, counts),
        )

    def _as_keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"U{self.depth}").ravel()


class Lattice:
    """Segmentation graph whose nodes are positions and whose edges are matches within words.

    Positions that no edge spans are cut points shared by every path. The segments between them are
    independent, so edges are sorted by offset within their segment and all segments are processed
    in lockstep.
    """

    def __init__(self, matcher: Matcher, points: np.ndarray, word_lengths: np.ndarray):
        start, length, piece = matcher.occurrences(points)
        word_end = np.repeat(np.cumsum(word_lengths), word_lengths)
        end = start + length
        within_word = end <= word_end[start]
        start = start[within_word]
        end = end[within_word]
        piece = piece[within_word]

        self.size = len(points)
        max_end = np.zeros(self.size + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        self.cuts = np.flatnonzero(
            np.maximum.accumulate(max_end) <= np.arange(self.size + 1)
        )
        position = arrays.concat_ranges(0, np.diff(self.cuts))[start]
        order = np.argsort(
            position.astype(np.min_scalar_type(position.max())), kind="stable"
        )
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self._step_offsets = arrays.lengths_to_offsets(np.bincount(position)).tolist()

    def steps(self) -> Iterator[slice]:
        """Return slices of edges grouped by start offset in their segment, in ascending order."""
        return map(slice, self._step_offsets, self._step_offsets[1:])

    def path(self, backpointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack along the chosen incoming edges and return starts and pieces in text order."""
        path_edges = np.full(self.size, -1)
        is_cut = np.zeros(self.size + 1, bool)
        is_cut[self.cuts] = True
        positions = self.cuts[1:]
        while len(positions):
            edges = backpointers[positions]
            positions = self.start[edges]
            path_edges[positions] = edges
            positions = positions[~is_cut[positions]]
        starts = np.flatnonzero(path_edges >= 0)
        return starts, self.piece[path_edges[starts]]
