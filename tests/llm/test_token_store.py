import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.addressable_codes import TokenFileReader, encode_file
from starcast.llm.ragged import Ragged
from starcast.llm.token_store import (
    read_manifest,
    read_tokens,
    lookup_tokens,
    write_tokens,
)
from starcast.llm.tokens import TokenEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    read_input_rows,
    random_prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary):
    encoder = TokenEncoder(Path(resolve_tokenizer_path(vocabulary)).read_text())
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for batch in (texts, texts[:-1], []):
        assert [
            row.tolist() for row in encoder.encode(pa.array(batch, pa.string()), 2)
        ] == token_ids(batch, vocabulary)


def encode_token_file(ids: np.ndarray, *widths: tuple) -> bytes:
    return b"".join(
        encode_file(
            pa.array([1]), Ragged.of_lengths(ids.astype(np.uint32), [len(ids)]), *widths
        )
    )


@pytest.mark.parametrize("widths", [(8, 4, 4, 8), (1, 2, 4, 8, 8), (4,) * 5])
@pytest.mark.parametrize("length", [1, 8, 511, 512, 513, 20_000])
def test_reader_supports_random_access_and_range_reads(widths, length):
    rng = np.random.default_rng(length)
    ids = rng.zipf(1.1, length) % 100_000
    reader = TokenFileReader(encode_token_file(ids, widths))
    positions = rng.permutation(length)
    assert np.array_equal(reader.at(positions), ids[positions])
    for start, stop in [
        (0, length),
        (length, length),
        *np.sort(rng.integers(0, length + 1, (20, 2))).tolist(),
    ]:
        assert np.array_equal(reader.between(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.at([length])


def test_compresses_frequent_ids_and_detects_corruption():
    content = encode_token_file(
        49_000 - np.random.default_rng(0).zipf(1.4, 200_000) % 49_000
    )
    assert len(content) < 1.4 * 200_000
    for corrupted in (content[:-100], content[1:]):
        with pytest.raises(ValueError):
            TokenFileReader(corrupted)
    with pytest.raises(ValueError, match="apart"):
        encode_token_file(np.arange(300), (8,))


def test_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "a"),
        (20, "b"),
    ]
    rows += [(2**40 + i, random_prose(i, 30)) for i in range(60)]
    output_dir = str(tmp_path / "token ids")
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    write_tokens(
        with_conflicting_columns(create_df(spark, rows[::-1], TEXTS_SCHEMA)),
        output_dir,
        tokenizer_path,
        2,
        file_tokens=300,
    )
    Path(output_dir, "left-by-a-lost-task.dac").write_bytes(b"")

    ids = token_ids([text for _, text in rows])
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, tokens, offset in zip(rows, ids, offsets)
    ]
    assert read_manifest(spark, output_dir).count() > 10
    assert_rows(read_tokens(spark, output_dir), expected)
    token_stream = sum(ids, [])
    positions_df = spark.range(-97, len(token_stream) + 500, 97).toDF("position")
    assert_rows(
        lookup_tokens(positions_df, output_dir), list(enumerate(token_stream))[::97]
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            create_df(spark, rows, TEXTS_SCHEMA), output_dir, tokenizer_path, 2
        )


def test_round_trip_of_empty_table(spark, tmp_path):
    write_tokens(
        create_df(spark, [], TEXTS_SCHEMA),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_query_round_trips_input_documents(spark, folders):
    documents = sorted(
        read_input_rows(folders["small"], "documents"), key=lambda row: row["doc_id"]
    )
    ids = token_ids([row["text"] for row in documents])
    docs_with_offsets = zip(documents, accumulate(map(len, ids), initial=0), ids)
    expected = [
        (row["doc_id"], offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for row, offset, tokens in docs_with_offsets
    ]
    assert_rows(queries.stored_token_ids(spark, folders["small"]), expected)
