import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.packing import HarmonicPacker, Piece, pack_documents, explode_pieces
from starcast.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    read_input_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support import create_df


def pack_lengths(packer: HarmonicPacker, lengths: list[int]) -> list[list[Piece]]:
    return list(
        packer.pack(
            Piece(doc_id, length, 0, np.arange(length))
            for doc_id, length in enumerate(lengths)
        )
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@for_all(
    st.lists(st.integers(1, 300), max_size=40),
    st.integers(9, 100),
    st.integers(1, 8),
    st.floats(0, 1),
)
def test_every_token_is_packed_exactly_once(
    lengths, capacity, num_classes, max_padding
):
    sequences = pack_lengths(
        HarmonicPacker(capacity, num_classes, max_padding), lengths
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= capacity
        for sequence in sequences
    )
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert actual == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_sequence_of_size_class_k_holds_k_documents():
    sequences = pack_lengths(
        HarmonicPacker(60, 5, max_padding=0.5),
        [31, 21, 16, 30, 20, 60, 17, 13, 14, 15, 13],
    )
    lengths = [[len(piece.ids) for piece in sequence] for sequence in sequences]
    assert lengths == [[31], [21, 30], [60], [16, 20, 17], [13, 14, 15, 13]]


def test_splits_off_slot_sized_prefix_when_padding_exceeds_limit():
    sequences = pack_lengths(HarmonicPacker(60, 5), [45] * 4)
    assert [[len(piece.ids) for piece in sequence] for sequence in sequences] == [
        [30, 30],
        [30, 30],
        [15] * 4,
    ]


def test_edge_case_rows_round_trip_regardless_of_row_order(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    input_dfs = (
        with_conflicting_columns(create_df(spark, data, TEXTS_SCHEMA)).coalesce(1)
        for data in (rows, rows[::-1], [])
    )
    packed_dfs = [
        pack_documents(df, resolve_tokenizer_path(queries.TOKENIZER_FILENAME), 2)
        for df in input_dfs
    ]
    assert (
        packed_dfs[0].collect() == packed_dfs[1].collect()
        and packed_dfs[2].collect() == []
    )
    actual = Counter(
        (piece.doc_id, *token)
        for piece in explode_pieces(packed_dfs[0]).collect()
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    expected = zip(rows, token_ids([text for _, text in rows]))
    assert actual == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )


def test_query_packs_sample_documents_with_little_padding(spark, folders):
    documents = read_input_rows(folders["small"], "documents")
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in documents),
            token_ids([row["text"] for row in documents]),
        )
    )
    sequences = defaultdict(list)
    for piece in (
        queries.packed_pieces(spark, folders["small"]).orderBy("offset").collect()
    ):
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        sequences[piece.sequence_id].append(piece)
    boundaries = [
        list(accumulate((piece.length for piece in pieces), initial=0))
        for pieces in sequences.values()
    ]
    assert [row[:-1] for row in boundaries] == [
        [piece.offset for piece in pieces] for pieces in sequences.values()
    ]
    assert max(row[-1] for row in boundaries) <= 4096
    assert (
        sum(row[-1] for row in boundaries)
        == sum(map(len, tokens_by_doc.values()))
        > 0.97 * 4096 * len(sequences)
    )
