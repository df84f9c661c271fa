from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.fingerprints import (
    fingerprint_text,
    fingerprint_texts,
    fingerprint_similarity,
    compute_signatures,
    weighted_minhash,
)
from starcast.llm.ragged import Ragged
from tests.llm.support import EDGE_CASE_TEXTS, random_words
from tests.support import create_df


@pytest.mark.parametrize("size", [1, 3, 40])
def test_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    terms = rng.integers(0, 2**64, size, np.uint64)
    weights = rng.lognormal(0, 1.5, (4, size))
    bags = Ragged.of_lengths(np.arange(4 * size), [size] * 4)
    signatures = weighted_minhash(np.tile(terms, 4), weights.ravel(), bags, 3_000)
    expected = np.minimum(weights[0], weights).sum(axis=1) / np.maximum(
        weights[0], weights
    ).sum(axis=1)
    np.testing.assert_allclose(
        (signatures[0] == signatures).mean(axis=1), expected, atol=0.03
    )


def test_terms_are_weighted_by_frequency():
    bags = [
        random_words(0, 100),
        random_words(0, 100) * 2,
        random_words(0, 75) + random_words(1, 25),
        random_words(2, 100),
    ]
    signatures = compute_signatures(pa.array(map(" ".join, bags)), 2_000)
    counts = list(map(Counter, bags))
    expected = [
        (counts[0] & other).total() / (counts[0] | other).total() for other in counts
    ]
    np.testing.assert_allclose(
        (signatures[0] == signatures).mean(axis=1), expected, atol=0.035
    )


def test_fingerprint_depends_only_on_its_text(spark):
    pairs = list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:] + EDGE_CASE_TEXTS[:1])) + [
        ("one", "ONE!"),
        ("a b c d", "a b c e"),
    ]
    expected = {
        text: compute_signatures(pa.array([text or ""]), 64)[0]
        for pair in pairs
        for text in pair
    }
    df = create_df(spark, pairs, "text string, other string")
    df = df.select(
        "*",
        fingerprint_text().alias("own"),
        fingerprint_texts("text", "other").alias("both"),
    )
    for row in df.withColumn(
        "near", fingerprint_similarity("own", df["both"][1])
    ).collect():
        assert [row.own, *row.both] == [
            expected[text].tobytes() for text in (row.text, row.text, row.other)
        ]
        assert row.near == (expected[row.text] == expected[row.other]).mean()
    assert (
        np.array_equal(expected["one"], expected["ONE!"]) and not expected[None].any()
    )
    assert df.limit(0).select(fingerprint_text()).collect() == []
