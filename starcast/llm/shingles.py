"""Near-duplicate criteria, and near-duplicate detection among a few hundred texts within a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.ragged import Ragged
from starcast.llm.setsketch import band_keys, similarity
from starcast.llm.text import Words, hash_ngrams

# Skip exact verification if a pair's estimate is more than this many standard errors below the threshold.
_SCREENING_STD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityCriteria:
    """Texts are near duplicates if their word shingle sets have a Jaccard similarity of at least `percent`.

    `miss_chance` bounds the false negative rate: the probability that two texts at the threshold share no LSH band.
    """

    shingle_words: int = 5
    percent: int = 80
    registers: int = 256
    miss_chance: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or not self.band_size:
            raise ValueError(f"no sketch can serve {self}")

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies `miss_chance`, since larger bands yield fewer false positives."""
        sizes = range(1, self.registers + 1)
        miss_rates = {
            size: (1 - (self.percent / 100) ** size) ** (self.registers // size)
            for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= self.miss_chance), default=0
        )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
        words yields one shingle, and a text with no words yields none.
        """
        word_hashes = Words.split(pc.ascii_lower(texts)).hashes()
        return hash_ngrams(
            word_hashes.padded(self.shingle_words), self.shingle_words
        ).distinct()

    def join_linked(
        self, sets: Ragged, sketches: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return new component labels in which near-duplicate sets share a label. The first set keeps its own.

        A pair that is not yet connected must share an LSH band and pass screening on its estimated
        similarity before its exact Jaccard similarity is checked.
        """
        labels = labels.copy()
        sizes = sets.lengths
        bands = band_keys(sketches, self.band_size)
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets = sets.holding(shingle_ids)
        last_seen_row = np.full(len(unique_shingles), -1)
        threshold = self.percent / 100
        min_estimate = threshold - _SCREENING_STD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )
        for row in range(len(sets) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            if len(candidates):
                candidates = candidates[
                    similarity(
                        sketches[row],
                        sizes[row],
                        sketches[candidates],
                        sizes[candidates],
                    )
                    >= min_estimate
                ]
                last_seen_row[sets[row]] = row
                candidate_sets = sets.take(candidates)
                overlap = candidate_sets.holding(
                    last_seen_row[candidate_sets.values] == row
                ).reduce(dtype=np.int64)
                matches = candidates[
                    100 * overlap
                    >= self.percent * (sizes[row] + sizes[candidates] - overlap)
                ]
                labels[np.isin(labels, labels[matches])] = labels[row]
        return labels
