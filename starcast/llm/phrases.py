"""Exact multi-pattern phrase matching."""

from collections.abc import Iterator

import numpy as np

from starcast.llm.ragged import Ragged
from starcast.llm.text import hash_ngrams

_SLOTS_PER_PHRASE = 16


class PhraseIndex:
    """Index of phrases, each a row of 64-bit symbols.

    Candidates are looked up by a hash of their first `prefix_length` symbols and then verified in full.
    """

    def __init__(self, phrases: Ragged, prefix_length: int):
        self._phrases, self._tables = phrases, {}
        prefix_sizes = np.minimum(phrases.lengths, prefix_length)
        for size in np.unique(prefix_sizes[prefix_sizes > 0]).tolist():
            phrase_ids = np.flatnonzero(prefix_sizes == size)
            ngrams = hash_ngrams(phrases.take(phrase_ids), size)
            prefix_hashes = ngrams.values[ngrams.bounds[:-1]]
            bitmap = np.zeros(
                2 ** (_SLOTS_PER_PHRASE * len(prefix_hashes)).bit_length(), bool
            )
            bitmap[prefix_hashes.view(np.int64) & (len(bitmap) - 1)] = True
            order = np.argsort(prefix_hashes)
            self._tables[size] = bitmap, prefix_hashes[order], phrase_ids[order]

    def find(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (row index, start offset, phrase index) for every match."""
        for size, (bitmap, prefix_hashes, phrase_ids) in self._tables.items():
            ngrams = hash_ngrams(texts, size)
            positions = np.flatnonzero(
                bitmap[ngrams.values.view(np.int64) & (len(bitmap) - 1)]
            )
            left, right = (
                np.searchsorted(prefix_hashes, ngrams.values[positions], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(ngrams.bounds, positions, "right") - 1
            candidates = np.column_stack(
                [rows, positions - ngrams.bounds[rows], left, right]
            )[left < right]
            for row, start, low, high in candidates.tolist():
                for phrase_id in phrase_ids[low:high].tolist():
                    phrase = self._phrases[phrase_id]
                    if (
                        texts[row][start : start + len(phrase)].tobytes()
                        == phrase.tobytes()
                    ):
                        yield row, start, phrase_id
