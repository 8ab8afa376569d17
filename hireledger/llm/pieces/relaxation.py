"""Select a path through a lattice by relaxing its edges from left to right."""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hireledger.llm.pieces.lattice import NO_PIECE, Lattice, Matcher
from hireledger.llm.pieces.model import PieceModel

# For steps with fewer edges than this, a plain loop is faster than vectorized operations.
_SMALL_EDGE_COUNT = 64
# Characters per chunk of a long word. Only one chunk's edges are held in memory at a time.
_STRETCH = 2**14

# State of the path ending at a position: (last piece id, piece length, path score).
PathState = tuple[int, int, float]
# Relaxes one edge: (start state, current end state, piece id, piece length) -> new end state.
EdgeRule = Callable[[PathState, PathState | None, int, int], PathState | None]


class UnigramRule:
    """Unigram segmentation: Viterbi search for the path with the highest total score."""

    def __init__(self, model: PieceModel):
        self._scores = np.append(model.scores, 0.0)

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return backpointers: the last edge of the chosen path to each position."""
        backpointers = np.full(lattice.size + 1, -1)
        best_scores = np.full(lattice.size + 1, -np.inf)
        for step in lattice.steps():
            path_scores = self._scores[lattice.piece[step]]
            if step.start:
                path_scores += best_scores[lattice.start[step]]
            improved = np.flatnonzero(path_scores > best_scores[lattice.end[step]])
            ends = lattice.end[step][improved]
            best_scores[ends], backpointers[ends] = (
                path_scores[improved],
                step.start + improved,
            )
        return backpointers

    def edge_rule(self) -> EdgeRule:
        scores = self._scores.tolist()

        def relax_edge(
            prev: PathState, current: PathState | None, piece: int, length: int
        ) -> PathState:
            path_score = prev[2] + scores[piece]
            return (
                current
                if current and current[2] >= path_score
                else (piece, length, path_score)
            )

        return relax_edge


class BpeRule:
    """BPE segmentation: equivalent to repeatedly merging the highest-scoring adjacent pair.

    BPE scores are merge ranks, so maximizing their sum does not give the BPE result. Instead, it
    is the unique path on which all adjacent pieces are compatible, meaning that BPE on the pair
    alone returns the same two pieces. Any merge across their boundary would occur in the full text
    just as in the pair. An edge is therefore accepted if it is compatible with the preceding edge.
    """

    def __init__(self, model: PieceModel):
        self._ids = model.normal_ids()
        self._texts = model.texts
        self._scores = model.scores
        self._size, self._stages = len(model.texts), max(map(len, self._ids))

        # Merge history of each piece: first symbol, last symbol and next merge score per stage.
        self._first, self._last = np.zeros((2, self._size * self._stages), np.int32)
        self._next = np.full(self._size * self._stages, -np.inf, np.float32)
        self._reachable = np.zeros(self._size + 1, bool)
        self._reachable[NO_PIECE] = True
        merge_scores = {}
        for text, id_ in self._ids.items():
            for stage, (symbols, score) in enumerate(
                self._merges(text), id_ * self._stages
            ):
                self._first[stage] = self._ids[symbols[0]]
                self._last[stage] = self._ids[symbols[-1]]
                self._next[stage] = score
            self._reachable[id_] = len(symbols) == 1
            for split in range(1, len(text)):
                if text[:split] in self._ids and text[split:] in self._ids:
                    pair = (
                        self._ids[text[:split]] * self._size + self._ids[text[split:]]
                    )
                    merge_scores[pair] = self._scores[id_]
        merge_scores[self._size**2] = -np.inf
        self._join_pairs = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[pair] for pair in sorted(merge_scores)], np.float32
        )

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return backpointers: the last edge of the chosen path to each position."""
        backpointers = np.full(lattice.size + 1, -1)
        for step in lattice.steps():
            if step.start and step.stop - step.start < _SMALL_EDGE_COUNT:
                return self._relax_one_by_one(lattice, backpointers, step.start)
            edges = step.start + np.flatnonzero(self._reachable[lattice.piece[step]])
            if step.start:
                edges = edges[backpointers[lattice.end[edges]] < 0]
                prev_pieces = lattice.piece[backpointers[lattice.start[edges]]]
                edges = edges[self._fit(prev_pieces, lattice.piece[edges])]
            backpointers[lattice.end[edges]] = edges
        return backpointers

    def edge_rule(self) -> EdgeRule:
        is_compatible = self._pair_test()

        def relax_edge(
            prev: PathState, current: PathState | None, piece: int, length: int
        ) -> PathState | None:
            return current or (
                (piece, length, 0.0) if is_compatible(prev[0], piece) else None
            )

        return relax_edge

    def _pair_test(self) -> Callable[[int, int], bool]:
        @lru_cache(maxsize=2**16)
        def is_compatible(left: int, right: int) -> bool:
            if NO_PIECE in (left, right):
                return self._reachable[right]
            pair = [self._texts[left], self._texts[right]]
            *_, (symbols, _) = self._merges("".join(pair))
            return symbols == pair

        return is_compatible

    def _relax_one_by_one(
        self, lattice: Lattice, backpointers: np.ndarray, first: int
    ) -> np.ndarray:
        is_compatible = self._pair_test()
        remaining = (
            column[first:].tolist()
            for column in (lattice.start, lattice.end, lattice.piece)
        )
        for edge, (start, end, piece) in enumerate(zip(*remaining), first):
            if backpointers[end] < 0 and is_compatible(
                lattice.piece.item(backpointers[start]), piece
            ):
                backpointers[end] = edge
        return backpointers

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each distinct pair and check that none crosses the piece boundary."""
        pairs = pa.array(left.astype(np.int64) * self._size + right).dictionary_encode()
        left, right = np.multiply(
            divmod(pairs.dictionary.to_numpy(), self._size), self._stages
        )
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_pair = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            idx = np.searchsorted(self._join_pairs, boundary_pair)
            boundary_score = np.where(
                self._join_pairs[idx] == boundary_pair, self._join_scores[idx], -np.inf
            )
            # Tied merges are applied leftmost first.
            left_score = self._next[left]
            right_score = self._next[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            compatible[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return compatible[pairs.indices.to_numpy()]

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Run BPE on a short text, yielding the symbols and next merge score at each stage."""
        symbols = list(text)
        while True:
            merged_ids = (self._ids.get(a + b) for a, b in zip(symbols, symbols[1:]))
            scores = [
                -math.inf if id_ is None else self._scores[id_] for id_ in merged_ids
            ]
            best_score = max(scores, default=-math.inf)
            yield symbols, best_score
            if best_score == -math.inf:
                return
            idx = scores.index(best_score)
            symbols = [
                *symbols[:idx],
                symbols[idx] + symbols[idx + 1],
                *symbols[idx + 2 :],
            ]


def segment_long_word(
    matcher: Matcher, relax_edge: EdgeRule, word: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Segment a word of any length in chunks, returning start offsets and piece ids.

    An edge can end up to one piece length past its chunk, so those path states carry over to the
    next chunk. Results are cached by chunk and carried states, which speeds up repetitive text
    such as horizontal rules.
    """

    @lru_cache(maxsize=16)
    def relax_chunk(chunk: bytes, carried_states: tuple) -> tuple[np.ndarray, tuple]:
        points = np.frombuffer(chunk, word.dtype)
        size = min(len(points), _STRETCH)
        edges = np.stack(matcher.occurrences(points))
        edges = edges[:, edges[0] < size]
        states = [*carried_states, *[None] * size]
        for start, length, piece in zip(
            *edges[:, np.argsort(edges[0], kind="stable")].tolist()
        ):
            end = start + length
            states[end] = relax_edge(states[start], states[end], piece, length)
        return np.array(states[1 : size + 1])[:, :2].T.astype(np.int32), tuple(
            states[size:]
        )

    # For each character, the id and length of the last piece on the path ending there.
    backpointers = np.empty((2, len(word)), np.int32)
    carried_states = ((NO_PIECE, 0, 0.0), *[None] * matcher.depth)
    for pos in range(0, len(word), _STRETCH):
        chunk = word[pos : pos + _STRETCH + matcher.depth].tobytes()
        backpointers[:, pos : pos + _STRETCH], carried_states = relax_chunk(
            chunk, carried_states
        )

    (pieces, lengths), is_end, pos = (
        backpointers,
        np.zeros(len(word), bool),
        len(word) - 1,
    )
    while pos >= 0:
        is_end[pos] = True
        pos -= lengths.item(pos)
    return np.flatnonzero(is_end) + 1 - lengths[is_end], pieces[is_end]
