"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy processing of many texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored as flat values and row offsets. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def stacked(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build one row of consecutive integers for each start and length."""
        ends = np.cumsum(lengths, dtype=np.int64)
        values = np.repeat(starts + lengths - ends, lengths)
        values += np.arange(len(values))
        return cls(values, np.concatenate([[0], ends]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.bounds[row_index] : self.bounds[row_index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.bounds)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        indices = Ragged.ranges(self.bounds[row_indices], self.lengths[row_indices])
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the row of `lookup_table` it indexes, flattening within each row."""
        gathered = lookup_table.take(self.values)
        return Ragged(gathered.values, gathered.bounds[self.bounds])

    def padded(self, min_length: int) -> "Ragged":
        """Right-pad non-empty rows with zeros to at least `min_length` values."""
        padding = np.where(
            self.lengths > 0, np.maximum(min_length - self.lengths, 0), 0
        )
        return Ragged.of_lengths(
            np.insert(self.values, np.repeat(self.bounds[1:], padding), 0),
            self.lengths + padding,
        )

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row to one value with `ufunc`. Empty rows yield 0."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=result.dtype
        )
        return result

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        return sorted_rows.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> "Ragged":
        return self.counted()[0]
