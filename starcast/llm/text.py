"""Vectorised word, term and n-gram extraction, and helpers for processing texts in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from starcast.llm.ragged import Ragged
from starcast.session import apply_defaults

# To bound memory use, a task processes about this much text at a time, or a single longer text.
CHUNK_BYTES = 2 * 2**20
# Keep Arrow batches small: each is buffered off-heap several times on its way to a Python worker.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000k"}
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
CLOSING_MARKS = ".,;:!?"
_PENDING_COUNTS = 1_000_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

Batches = Iterator[pa.RecordBatch]


def whole_text(column: Column | str = "text") -> Column:
    """Normalise a text column, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of texts and the matching slices of any other arguments."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _iter_chunk_slices(columns[0])
            ]
        )

    apply_defaults(SparkSession.active(), _SMALL_BATCHES)
    # Mark the UDF nondeterministic, or the optimizer duplicates the call in every filter on its result.
    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text, *args: udf(whole_text(text), *args)


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition of a DataFrame with a `text` column, passed as an iterator of chunks."""
    apply_defaults(df.sparkSession, _SMALL_BATCHES)
    return df.mapInArrow(lambda batches: func(split_into_chunks(batches)), schema)


def split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches with a `text` column into chunks of about `CHUNK_BYTES` of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_chunk_slices(batch["text"])
    )


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    split_indices = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def preaggregate_counts(counts: Iterable[pa.Table]) -> Batches:
    """Partially sum `count` by all other columns in bounded memory, leaving the final aggregation to Spark."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        keys = [name for name in tables[0].column_names if name != "count"]
        totals = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.select([*keys, "count_sum"]).rename_columns([*keys, "count"])

    pending = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending)) > _PENDING_COUNTS:
            pending = [sum_counts(pending)]
            if len(pending[0]) > _PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from sum_counts(pending).to_batches()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: rows of indices into a vocabulary, so each distinct word is processed once."""

    vocabulary: pa.Array
    index: Ragged

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Split texts losslessly before each space whose next byte cannot start a whitespace character."""
        content = _to_byte_rows(texts)
        space_offsets = np.flatnonzero(content.values[:-1] == ord(" "))
        next_bytes = content.values[space_offsets + 1]
        return cls._of_runs(
            *_split_at_offsets(
                content,
                space_offsets[
                    (next_bytes > ord(" ")) & ~np.isin(next_bytes, _WIDE_SPACE_BYTES)
                ],
            )
        )

    @classmethod
    def bare(cls, words: pa.Array) -> "Words":
        """Split off each word's final punctuation mark if it follows an ASCII letter.

        Parts that consist only of ASCII letters are lowercased.
        """
        content = _to_byte_rows(words)
        last_offsets = content.bounds[1:][content.lengths > 1] - 1
        last_offsets = last_offsets[
            np.isin(content.values[last_offsets], list(CLOSING_MARKS.encode()))
        ]
        parts, bounds = _split_at_offsets(
            content,
            last_offsets[
                np.isin(content.values[last_offsets - 1], list(ascii_letters.encode()))
            ],
        )
        return cls._of_runs(
            pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts), bounds
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into lowercase runs of letters and digits."""
        words = cls.split(texts)
        parts = cls._of_lists(
            pc.split_pattern_regex(
                pc.utf8_lower(words.vocabulary), f"[^{TERM_CHARACTERS}]+"
            )
        )
        return cls(parts.vocabulary, words.index.expand(parts.index))

    @classmethod
    def _of_runs(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            Ragged(encoded.indices.to_numpy().astype(np.intp), bounds),
        )

    @classmethod
    def _of_lists(cls, word_lists: pa.Array) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        index = Ragged.of_lengths(
            encoded.indices.to_numpy().astype(np.intp),
            word_lists.value_lengths().to_numpy(),
        )
        non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(
            encoded.dictionary,
            index if non_empty.all() else index.where(non_empty[index.values]),
        )

    def each(self, word_values: np.ndarray) -> Ragged:
        """Map each word of each text to its entry in `word_values`, which is aligned with the vocabulary."""
        return self.index.holding(word_values[self.index.values])

    def hashes(self) -> Ragged:
        return self.each(hash_strings(self.vocabulary))


def _to_byte_rows(strings: pa.Array) -> Ragged:
    contiguous = pa.concat_arrays([strings]).cast(pa.large_string())
    lengths = pc.binary_length(contiguous).to_numpy()
    return Ragged.of_lengths(
        np.frombuffer(contiguous.buffers()[2] or b"", np.uint8, lengths.sum()), lengths
    )


def _split_at_offsets(
    content: Ragged, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split byte rows at `offsets` and at row boundaries, returning the strings and each row's bounds in them."""
    is_boundary = np.zeros(len(content.values) + 1, bool)
    is_boundary[offsets] = is_boundary[content.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    strings = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content.values)
    )
    return strings, np.searchsorted(boundaries, content.bounds)


def to_code_points(strings: pa.Array) -> Ragged:
    """Convert each string to a row of unsigned 32-bit code points."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(code_points, pc.utf8_length(strings).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that are stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(hashes: Ragged, size: int) -> Ragged:
    """Compute a rolling hash for every window of `size` consecutive hashes in each row, in order."""
    rolling_hashes = hashes.values.copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-shift] += hashes.values[shift:]
    starts = Ragged.ranges(hashes.bounds[:-1], np.maximum(hashes.lengths - size + 1, 0))
    return starts.holding(mix_hashes(rolling_hashes[starts.values]))


def to_binary(rows: Iterable[np.ndarray]) -> pa.Array:
    """Serialise each numeric row to one binary value."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def from_binary(values: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialise equal-length binary values into the rows of a matrix."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)
