"""Test that vectorized text operations match plain Python applied to each text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import text
from starcast.llm.text import (
    Words,
    preaggregate_counts,
    to_code_points,
    split_into_chunks,
    hash_ngrams,
    make_text_udf,
)

property_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
batches = st.lists(st.text("abAÉ1 .\n\x0b 😀", max_size=25), max_size=6)


def decode_words(words: Words) -> list[list[str]]:
    return [words.vocabulary.take(row).to_pylist() for row in words.index]


@property_settings
@given(batches)
def test_words_terms_and_code_points_match_reference(texts):
    array = pa.array(texts, pa.string())
    assert decode_words(Words.split(array)) == [
        re.findall(r"[^\x20\x09-\x0D]+", doc) for doc in texts
    ]
    assert decode_words(Words.terms(array)) == [
        regex.findall(r"[\p{L}\p{N}]+", doc.lower()) for doc in texts
    ]
    assert [row.tolist() for row in to_code_points(array)] == [
        list(map(ord, doc)) for doc in texts
    ]


@property_settings
@given(batches, st.integers(1, 4))
def test_ngrams_are_counted_within_each_text(texts, ngram_size):
    words = Words.split(pa.array(texts, pa.string()))
    distinct, counts = hash_ngrams(words.hashes(), ngram_size).counted()
    expected = [
        Counter(zip(*(row[shift:] for shift in range(ngram_size))))
        for row in decode_words(words)
    ]
    assert [sorted(row) for row in distinct.holding(counts)] == [
        sorted(row.values()) for row in expected
    ]


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(text, "CHUNK_BYTES", 100)
    texts = ["a" * length for length in (0, 40, 40, 40, 500, 0, 10, 95, 10)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_into_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) < 100 for chunk in chunks)


@pytest.mark.parametrize("pending", [4, 1_000])
def test_preaggregated_counts_sum_to_totals(monkeypatch, pending):
    monkeypatch.setattr(text, "_PENDING_COUNTS", pending)
    totals = Counter()
    for batch in preaggregate_counts(
        pa.table({"key": np.arange(size), "count": np.ones(size, int)})
        for size in range(6)
    ):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}


def test_text_udf_receives_valid_utf8_and_is_evaluated_once_when_filtered(spark):
    malformed_df = spark.sql(
        "SELECT explode(array(string(X'61FF'), null, 'drop')) AS text"
    )
    filtered_df = malformed_df.select(
        make_text_udf(lambda texts: texts, "string")("text").alias("seen")
    ).filter("seen != 'drop'")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.seen for row in filtered_df.collect()] == ["a�", ""]
