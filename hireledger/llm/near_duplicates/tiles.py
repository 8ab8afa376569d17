"""Near-duplicate detection within a tile: LSH banding, Bayesian pruning, exact Jaccard check."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hireledger.llm import arrays
from hireledger.llm.near_duplicates.minhash import Resemblance, tokenize_lowercase
from hireledger.llm.texts import to_contiguous_strings, text_slices

_HOSTS_FIRST = [("host", "descending"), ("component", "ascending")]


class _ShingleSets:
    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self._members = members
        self._sizes = sizes
        self._starts = arrays.lengths_to_offsets(sizes)
        self._marked = np.zeros(members.max(initial=0) + 1, bool)

    def similar(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with `row` is at least `percent`."""
        shingles = self._members[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        self._marked[shingles] = True
        hits = self._marked.take(
            self._members.take(arrays.concat_ranges(self._starts[candidates], sizes))
        )
        self._marked[shingles] = False
        overlap = arrays.sums(hits, sizes)
        return candidates[
            (overlap > 0)
            & (100 * overlap >= percent * (len(shingles) + sizes - overlap))
        ]


def shingle_sets_equal(
    left: pa.Array, right: pa.Array, resemblance: Resemblance
) -> np.ndarray:
    """Return whether each pair of texts has identical shingle sets, comparing exact tokens."""
    equal = np.zeros(len(left), bool)
    for rows in text_slices(left):
        tokens = tokenize_lowercase(
            to_contiguous_strings(pa.concat_arrays([left[rows], right[rows]]))
        )
        members, sizes = resemblance.exact_sets(tokens)
        shingle_sets = np.split(members, np.cumsum(sizes[:-1]))
        equal[rows] = [
            *map(np.array_equal, shingle_sets, shingle_sets[len(shingle_sets) // 2 :])
        ]
    return equal


def link_tile(tile: pa.Table, resemblance: Resemblance) -> pa.Table:
    """Match probe rows (`asks`) against indexed rows (`host`) and merge their connected components.

    Pairs that are already connected are skipped, so a group of duplicates costs one exact check
    per member. Returns one edge (`a`, `b`) for each component that was merged into another.
    """
    tile = tile.sort_by(_HOSTS_FIRST)
    tokens = tokenize_lowercase(to_contiguous_strings(tile["text"]))
    signatures = resemblance.signatures(*resemblance.hashed_sets(tokens))
    shingle_sets = _ShingleSets(*resemblance.exact_sets(tokens))
    component_ids, initial_labels = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    labels = initial_labels.copy()

    for row, candidates in _iter_lsh_candidates(
        tile, resemblance.buckets(signatures), labels
    ):
        pending = resemblance.survivors(signatures, row, candidates)
        batch_size = 1
        while len(pending):
            matches = shingle_sets.similar(
                row, pending[:batch_size], resemblance.percent
            )
            if len(matches):
                labels_to_merge = labels[[row, *matches]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            pending = pending[labels[pending] != labels[row]]

    root_ids = component_ids.copy()
    root_ids[initial_labels] = component_ids[labels]
    return pa.table({"a": root_ids, "b": component_ids}).filter(
        root_ids != component_ids
    )


def prune_tile(tile: pa.Table, resemblance: Resemblance) -> pa.Table:
    """Return the rows of candidate pairs that pass the sequential test, using signatures only.

    `signature` stores one byte per hash. Truncated hashes match at least as often as full hashes,
    so this never prunes a pair that `link_tile` would keep.
    """
    tile = tile.sort_by(_HOSTS_FIRST)
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(tile), -1)
    keep_mask = np.zeros(len(tile), bool)
    buckets = resemblance.buckets(signatures)
    labels = tile["component"].to_numpy()
    for row, candidates in _iter_lsh_candidates(tile, buckets, labels):
        if len(likely_matches := resemblance.survivors(signatures, row, candidates)):
            keep_mask[row] = keep_mask[likely_matches] = True
    return tile.filter(keep_mask).drop_columns("signature")


def _iter_lsh_candidates(
    tile: pa.Table, buckets: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the `host` rows in its buckets but not yet in its component."""
    # Build an inverted index from bucket to rows. A row's candidates are the `host` rows before it.
    order = np.argsort(buckets.ravel(), kind="stable")
    postings = order // buckets.shape[1]
    starts, lengths = arrays.find_runs(arrays.changes(buckets.ravel()[order]))
    host_counts = np.repeat(
        arrays.sums(tile["host"].to_numpy()[postings], lengths), lengths
    )
    bucket_starts, candidate_counts = np.empty((2, *buckets.shape), np.int64)
    bucket_starts.put(order, np.repeat(starts, lengths))
    candidate_counts.put(
        order, np.minimum(arrays.concat_ranges(0, lengths), host_counts)
    )

    for row in np.flatnonzero(tile["asks"].to_numpy() & candidate_counts.any(1)):
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[
            postings.take(
                arrays.concat_ranges(bucket_starts[row], candidate_counts[row])
            )
        ] = True
        yield row, np.flatnonzero(is_candidate & (labels != labels[row]))
