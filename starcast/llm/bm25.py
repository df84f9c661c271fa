"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Each entry's score is normalized by its self-score (the score when its own text is the query). Scores
therefore range from 0 to 1, and a single threshold works for both short and long entries.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import inf
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from starcast.llm.ragged import Ragged

_SLOTS_PER_TERM = 8


class CollectionStatistics(NamedTuple):
    """A collection's entry count, total length, and document frequencies (`holders`) for the sorted `terms`."""

    entries: int
    length: int
    terms: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """Posting lists over `entries`, which are rows of 64-bit term hashes.

    When indexing one shard of a collection, pass the global `statistics` so scores match an unsharded index.
    """

    def __init__(
        self,
        entries: Ragged,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 64,
        statistics: CollectionStatistics | None = None,
    ):
        distinct_terms, term_freqs = entries.counted()
        entry_ids = distinct_terms.owners
        self.terms, term_ids, list_lengths = np.unique(
            distinct_terms.values, return_inverse=True, return_counts=True
        )
        global_stats = statistics or CollectionStatistics(
            len(entries), len(entries.values), self.terms, list_lengths
        )
        doc_freqs = global_stats.holders[
            np.searchsorted(global_stats.terms, self.terms)
        ]
        idf = np.log1p((global_stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = (
            entries.lengths[entry_ids]
            * global_stats.entries
            / max(global_stats.length, 1)
        )
        impacts = (
            idf[term_ids]
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * relative_lengths))
        )
        impacts /= distinct_terms.holding(impacts).reduce()[entry_ids]

        order = np.argsort(term_ids, kind="stable")
        self.block_size = block_size
        self.postings = Ragged.of_lengths(
            entry_ids[order].astype(np.int32), list_lengths
        )
        self.impacts = self.postings.holding(impacts[order])
        self.list_max = self.impacts.reduce(np.maximum)
        starts = self.postings.holding(np.arange(len(order)))
        starts = starts.where(
            (starts.values - starts.bounds[starts.owners]) % block_size == 0
        )
        self.block_max = starts.holding(
            np.maximum.reduceat(self.impacts.values, starts.values)
        )
        self._occupied = np.zeros(
            2 ** (_SLOTS_PER_TERM * len(self.terms)).bit_length(), bool
        )
        self._occupied[self._slots(self.terms)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._occupied) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `hashes` that match an indexed term, and the corresponding term ids."""
        positions = np.flatnonzero(self._occupied[self._slots(hashes)])
        term_ids = np.searchsorted(self.terms, hashes[positions]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def score(self, term_ids: Iterable[int], entry_id: int) -> float:
        """Score one entry against a query of distinct term ids."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        for cursor in cursors:
            cursor.advance(entry_id)
        return sum(cursor.impact for cursor in cursors if cursor.entry == entry_id)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry id, score) for every entry that scores at least `threshold`.

        `term_ids` must be distinct and `threshold` positive. With cursors sorted by entry, the pivot is the
        first entry at which the cumulative posting list maxima reach the threshold. It is scored only if the
        sum of its block maxima also does; otherwise the search skips past the nearest end of those blocks.
        """
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("entry"))
            upper_bounds = accumulate(cursor.list_max for cursor in cursors)
            pivot = next(
                (
                    cursor.entry
                    for cursor, bound in zip(cursors, upper_bounds)
                    if bound >= threshold
                ),
                inf,
            )
            if pivot == inf:
                return
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_around(pivot) for cursor in active)
            )
            if sum(block_maxima) < threshold:
                target = min(
                    min(block_ends) + 1,
                    cursors[len(active)].entry if len(active) < len(cursors) else inf,
                )
            elif active[0].entry < pivot:
                target = pivot
            else:
                if (score := sum(cursor.impact for cursor in active)) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one posting list. Once exhausted, its `entry` is infinity."""

    def __init__(self, index: Bm25Index, term_id: int):
        self._entries = memoryview(index.postings[term_id])
        self._impacts = memoryview(index.impacts[term_id])
        self._block_max = memoryview(index.block_max[term_id])
        self._block_size = index.block_size
        self._place, self.entry = 0, self._entries[0]
        self.list_max = index.list_max.item(term_id)

    @property
    def impact(self) -> float:
        return self._impacts[self._place]

    def advance(self, target: float) -> None:
        self._place = bisect_left(self._entries, target, self._place)
        self.entry = (
            self._entries[self._place] if self._place < len(self._entries) else inf
        )

    def block_around(self, entry_id: int) -> tuple[float, float]:
        """Return the maximum impact and last entry id of the block that would contain `entry_id`."""
        position = bisect_left(self._entries, entry_id, self._place)
        if position == len(self._entries):
            return 0.0, inf
        block = position // self._block_size
        return (
            self._block_max[block],
            self._entries[min((block + 1) * self._block_size, len(self._entries)) - 1],
        )
