"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and exact pairwise overlaps within a bounded group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash


class Shingler:
    """Hashes a text into its distinct shingles of ``width`` words, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, width: int):
        self._weights = np.array(
            [
                xxhash.xxh3_64_intdigest(b"%d" % position) | 1
                for position in range(width)
            ],
            np.uint64,
        )

    def __call__(self, text: str) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
        )
        if not len(word_hashes):
            return np.zeros(0, np.int64)
        shingle_hashes = np.sort(
            np.correlate(word_hashes, self._weights[: len(word_hashes)]).view(np.int64)
        )
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]


def iter_overlap_counts(sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each set's intersection sizes with all preceding sets, using an inverted index."""
    sizes = [len(shingles) for shingles in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    # An entry's posting list starts at ``posting_starts`` and has ``n_preceding`` earlier sets before the entry.
    posting_starts = np.empty_like(order)
    n_preceding = np.empty_like(order)
    posting_starts[order] = np.searchsorted(elements[order], elements[order])
    n_preceding[order] = np.arange(len(order)) - posting_starts[order]
    stop = 0
    for set_id, size in enumerate(sizes):
        start, stop = stop, stop + size
        lengths = n_preceding[start:stop]
        posting_indices = np.repeat(
            posting_starts[start:stop] + lengths - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        yield np.bincount(set_ids[posting_indices], minlength=set_id)


def majority_elements(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the elements that occur in more than half of the sets."""
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts > len(sets)]


def is_in_core(shingles: np.ndarray, centre: np.ndarray, min_percent: int) -> bool:
    """Return whether a set is close enough to ``centre`` to guarantee similarity to every other such set.

    In the worst case, two sets omit different elements of the centre and add different ones, so each may use
    only half of the allowed distance.
    """
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    distance = 100 * (len(centre) - n_shared) + min_percent * (len(shingles) - n_shared)
    return 2 * distance <= (100 - min_percent) * len(centre)


def iter_similar_sets(
    sets: Sequence[np.ndarray], min_percent: int
) -> Iterator[np.ndarray]:
    """For each set, yield a mask of the preceding sets whose Jaccard similarity to it is at least ``min_percent``.

    Each set is first replaced by its symmetric difference with the majority elements. This preserves pairwise
    differences and removes the long posting lists that near-duplicates would otherwise scan repeatedly.
    """
    majority = majority_elements(sets)
    deltas = [np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets]
    sizes, delta_sizes = (
        np.array([len(shingles) for shingles in group]) for group in (sets, deltas)
    )
    for set_id, n_shared in enumerate(iter_overlap_counts(deltas)):
        size_sums = sizes[:set_id] + sizes[set_id]
        n_different = delta_sizes[:set_id] + delta_sizes[set_id] - 2 * n_shared
        yield 100 * (size_sums - n_different) >= min_percent * (size_sums + n_different)
