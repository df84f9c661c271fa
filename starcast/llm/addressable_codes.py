"""A file format for token ids in directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is replaced by its frequency rank within the file, and the rank is split into chunks, low bits
first. Level 0 stores the first chunk of every token, level 1 the second chunk of tokens that need one,
and so on. Each level has a continuation bitmap, and the number of set bits before a token gives its
position in the next level. A rank directory returns that count in constant time, which allows random
access to any token without decoding its neighbors.

A file consists of MAGIC followed by arrays, each serialized as a 64-bit byte length, little-endian
values and padding to an 8-byte boundary. In order: document ids, their null mask, document token
offsets, token ids sorted by rank, chunk widths, and each level's chunks, bitmap and rank directory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.ragged import Ragged
from starcast.llm.tokens import ID_TYPE

MAGIC = b"TOKDAC01"
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
# Number of 64-bit bitmap words per rank directory entry.
_BLOCK_WORDS = 8


@dataclass(frozen=True)
class Level:
    """Packed `width`-bit chunks, their continuation bitmap, and the count of set bits before each bitmap block."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, width: int, values: np.ndarray, has_next: np.ndarray) -> "Level":
        lanes = _pad_to_multiple(
            values.astype(np.uint8) & (2**width - 1), 8 // width
        ).reshape(-1, 8 // width)
        chunks = sum(lanes[:, lane] << (lane * width) for lane in range(8 // width))
        bitmap = _pad_to_multiple(
            np.packbits(has_next, bitorder="little"), 8 * _BLOCK_WORDS
        ).view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(
            width, chunks, bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation flags at the given positions."""
        bit_offsets = positions * self.width
        chunks = (self.chunks[bit_offsets // 8] >> (bit_offsets % 8)) & (
            2**self.width - 1
        )
        return chunks.astype(ID_TYPE), (
            (self.bitmap.view(np.uint8)[positions // 8] >> (positions % 8)) & 1
        ).astype(bool)

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation flags for positions in [start, stop)."""
        start_byte = start // 8
        stop_byte = stop // 8 + 1
        window = slice(start % 8, start % 8 + stop - start)
        packed = self.chunks[start_byte * self.width : stop_byte * self.width]
        lanes = [
            (packed >> shift) & (2**self.width - 1) for shift in range(0, 8, self.width)
        ]
        has_next = np.unpackbits(
            self.bitmap.view(np.uint8)[start_byte:stop_byte], bitorder="little"
        ).view(bool)
        return np.column_stack(lanes).ravel()[window].astype(ID_TYPE), has_next[window]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        block, bit_offset = np.divmod(positions, 64 * _BLOCK_WORDS)
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] << (64 - prefix_bits)
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    """Zero-pad to a multiple, adding at least one element so the position past the end is addressable."""
    return np.pad(values, (0, multiple - len(values) % multiple))


def encode_file(
    doc_ids: pa.Array, token_ids: Ragged, widths: Sequence[int] = CHUNK_WIDTHS
) -> Iterator[bytes]:
    """Serialize the documents and yield the bytes of the token file. Unused levels are omitted."""
    if not set(widths) <= {1, 2, 4, 8}:
        raise ValueError(f"chunks must be 1, 2, 4 or 8 bits wide, got {widths}")
    counts = np.bincount(token_ids.values)
    ids_by_rank = np.argsort(-counts, kind="stable")
    values = np.argsort(ids_by_rank).astype(ID_TYPE)[token_ids.values]
    levels = []
    for width in widths:
        has_next = values >= 2**width
        levels.append(Level.build(width, values, has_next))
        values = values.compress(has_next) >> width
        if not len(values):
            break
    else:
        raise ValueError(
            f"{sum(widths)} bits cannot tell {np.count_nonzero(counts)} ids apart"
        )

    yield MAGIC
    for array in (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_ids.bounds.astype("<i8"),
        ids_by_rank[: np.count_nonzero(counts)].astype(ID_TYPE),
        np.array([level.width for level in levels], np.uint8),
        *(
            part
            for level in levels
            for part in (level.chunks, level.bitmap, level.directory)
        ),
    ):
        yield array.nbytes.to_bytes(8, "little") + array.tobytes() + bytes(
            -array.nbytes % 8
        )


class TokenFileReader:
    """Reads a token file in place from a byte buffer, which may be memory-mapped."""

    def __init__(self, content: bytes | pa.Buffer | np.ndarray):
        remaining = np.frombuffer(content, np.uint8)
        if remaining[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token file")
        remaining = remaining[len(MAGIC) :]

        def read_array(dtype: str | np.dtype) -> np.ndarray:
            nonlocal remaining
            size = int.from_bytes(remaining[:8].tobytes(), "little")
            if len(remaining) < 8 + size:
                raise ValueError("the token file is cut short")
            values, remaining = (
                remaining[8 : 8 + size],
                remaining[8 + size + -size % 8 :],
            )
            return values.view(dtype)

        self.doc_ids = pa.array(read_array("<i8"), mask=read_array("?"))
        self.bounds = read_array("<i8")
        self._by_rank = read_array(ID_TYPE)
        self._levels = [
            Level(width, read_array("u1"), read_array("<u8"), read_array("<u4"))
            for width in read_array("u1").tolist()
        ]

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def at(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions. Each token costs one rank query per level it spans."""
        offsets = np.asarray(positions, np.int64)
        if ((offsets < 0) | (offsets >= len(self))).any():
            raise IndexError(f"the file has {len(self)} tokens")
        ranks = np.zeros(len(offsets), ID_TYPE)
        pending = np.arange(len(offsets))
        shift = 0
        for level in self._levels:
            chunks, has_next = level.at(offsets)
            ranks[pending] |= chunks << shift
            pending = pending[has_next]
            offsets = level.rank(offsets[has_next])
            shift = shift + level.width
        return self._by_rank[ranks]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop). It is contiguous on every level, so only its ends need rank queries."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        return self._by_rank[self._ranks_between(self._levels, start, stop)]

    def _ranks_between(self, levels: list[Level], start: int, stop: int) -> np.ndarray:
        level, *remaining_levels = levels
        ranks, has_next = level.between(start, stop)
        if remaining_levels:
            next_range = level.rank(np.array([start, stop])).tolist()
            ranks[np.flatnonzero(has_next)] |= (
                self._ranks_between(remaining_levels, *next_range) << level.width
            )
        return ranks

    def documents(self, start: int, count: int) -> Ragged:
        """Return the token ids of up to `count` consecutive documents, beginning at index `start`."""
        bounds = self.bounds[start : start + count + 1]
        return Ragged(self.between(int(bounds[0]), int(bounds[-1])), bounds - bounds[0])
