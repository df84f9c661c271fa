"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece with more than capacity / (k + 1) and at most capacity / k tokens belongs to size class k, and a
sequence of that class holds exactly k pieces. This needs only one open sequence per class and no
global state, so each task packs its own partition in a single pass with no shuffle.

Standard harmonic packing can leave up to half of a slot empty. Here, a document that would need too much
padding is split: its head exactly fills a slot of the next class, and the remainder is reclassified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.text import Batches, map_chunks, whole_text
from starcast.llm.tokens import ID_TYPE, broadcast_encoder

_SEQUENCES_SCHEMA = (
    "n_tokens bigint, ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_BATCH_TOKENS = 2**20


class Piece(NamedTuple):
    """A contiguous slice of token ids, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of at most `capacity` tokens, using size classes 1 to `classes`.

    A piece is not split if it leaves at most the fraction `max_padding` of its slot empty; at 0.5, no
    document that fits a class is split. Pieces too small for any class, and those left over at the
    end, are concatenated into mixed sequences, each filled to capacity before the next is started.
    """

    capacity: int = 4096
    classes: int = 16
    max_padding: float = 0.02

    def __post_init__(self):
        if not 1 <= self.classes < self.capacity:
            raise ValueError(
                f"classes must lie between 1 and the capacity, got {self.classes}"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence as soon as it is complete."""
        mixed_sequence = []
        remaining_capacity = self.capacity
        for pieces, is_complete in self._by_class(documents):
            if is_complete:
                yield pieces
                continue
            for piece in pieces:
                while len(piece.ids) >= remaining_capacity:
                    head, piece = piece.cut(remaining_capacity)
                    yield [*mixed_sequence, head]
                    mixed_sequence = []
                    remaining_capacity = self.capacity
                if len(piece.ids):
                    mixed_sequence.append(piece)
                    remaining_capacity -= len(piece.ids)
        if mixed_sequence:
            yield mixed_sequence

    def _by_class(
        self, documents: Iterable[Piece]
    ) -> Iterator[tuple[list[Piece], bool]]:
        """Yield pieces grouped by size class, with a flag for whether the group is a complete sequence."""
        open_bins = defaultdict(list)
        for remainder in documents:
            while len(remainder.ids):
                piece, remainder = remainder.cut(self._head_length(len(remainder.ids)))
                slots = self.capacity // len(piece.ids)
                open_bins[slots].append(piece)
                if slots > self.classes or len(open_bins[slots]) == slots:
                    yield open_bins.pop(slots), slots <= self.classes
        for slots in sorted(open_bins):
            yield open_bins[slots], False

    def _head_length(self, length: int) -> int:
        slots = self.capacity // length
        fits = slots > self.classes or slots * length >= max(
            1, (1 - self.max_padding) * self.capacity
        )
        return length if fits else self.capacity // (slots + 1)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize and pack (doc_id, text) rows into training sequences with sequence_id, n_tokens, ids and pieces.

    `ids` holds little-endian unsigned 32-bit integers, without padding. Every row is treated as a document,
    including duplicates and rows with a null id, and ends with `end_id`; an empty text yields only that id.
    Each partition ends with one partially filled sequence. Partitions are sorted first, so a retried
    task produces the same sequences.
    """
    encoder = broadcast_encoder(tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES_SCHEMA))

    def tokenize(chunks: Batches) -> Iterator[Piece]:
        for chunk in chunks:
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.value.encode(chunk["text"], end_id)
            ):
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(chunks: Batches) -> Batches:
        for sequences in batched(
            packer.pack(tokenize(chunks)), _BATCH_TOKENS // packer.capacity + 1
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(pieces) for pieces in sequences], schema
            )

    texts = documents.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    sequences = map_chunks(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _SEQUENCES_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def _build_sequence_row(pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "n_tokens": offset,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ids and their CRC-32, mapping documents to sequences."""
    ids_expr = f"substring(ids, int(offset * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize}))"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", expr(ids_expr)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
