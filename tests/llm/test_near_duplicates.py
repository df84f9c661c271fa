import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import near_duplicates as operator
from starcast.llm import queries, queries_sql, setsketch
from starcast.llm.near_duplicates import (
    BlockLimits,
    drop_near_duplicates,
    find_near_duplicates,
)
from starcast.llm.ragged import Ragged
from starcast.llm.shingles import SimilarityCriteria
from starcast.plans import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    documents,
    read_input_rows,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, create_df, run_sql

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)


def build_sketches(*sets: np.ndarray, registers: int = 256) -> np.ndarray:
    return setsketch.compute_sketches(
        Ragged.of_lengths(np.concatenate(sets), list(map(len, sets))), registers
    )


@pytest.mark.parametrize("size", [0, 1, 10, 5_000])
def test_merged_sketches_equal_sketch_of_union(size):
    first, second, union = build_sketches(
        ELEMENTS[:size], ELEMENTS[size // 2 : 2 * size], ELEMENTS[: 2 * size]
    )
    assert np.array_equal(setsketch.merge(first, second), union)


@pytest.mark.parametrize("size", [1, 30, 30_000])
def test_registers_are_logarithms_of_exponential_minima(size):
    minima = setsketch.BASE ** -build_sketches(ELEMENTS[:size], registers=2_048).astype(
        float
    )
    assert minima.mean() * setsketch.RATE * size == pytest.approx(1, abs=0.08)


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 1_000), (0, 800), (100, 1_050), (700, 2_500), (1_000, 2_000)],
)
def test_joint_estimate_maximizes_likelihood(start, stop):
    left, right = build_sketches(
        ELEMENTS[:1_000], ELEMENTS[start:stop], registers=2_048
    )
    (estimate,) = setsketch.similarity(
        left, 1_000, right[None], np.array([stop - start])
    )
    assert estimate == pytest.approx(
        (min(stop, 1_000) - start) / max(stop, 1_000), abs=0.03
    )

    u = 1_000 / (1_000 + stop - start)
    base = setsketch.BASE
    grid = np.linspace(0, min(u / (1 - u), (1 - u) / u), 2_001)[1:-1]
    exclusive_fractions = (u - (1 - u) * grid, 1 - u - u * grid)
    p_greater, p_less = (
        -np.log1p(-fraction * (base - 1) / base) / np.log(base)
        for fraction in exclusive_fractions
    )
    counts = np.array(
        [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    )
    log_likelihoods = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihoods.argmax()], abs=2e-3)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokens = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {
            tuple(row[i : i + shingle_size])
            for i in range(max(len(row) - shingle_size + 1, 1))
            if row
        }
        for row in tokens
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return edited


def build_near_duplicate_corpus() -> list[str | None]:
    """Build near-threshold variants, a long edit chain, overlapping excerpts, boilerplate, exact duplicates and edge cases."""
    rng = random.Random(1)
    chain = [random_words(2, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [
        apply_random_edits(random_words(1, 150), rng.randrange(8), rng)
        for _ in range(70)
    ]
    excerpts = [
        random_words(3, 400)[start : start + 200]
        for start in rng.sample(range(200), 25)
    ]
    boilerplate_docs = [
        random_words(4, 100) + random_words(100 + seed, rng.randrange(4, 60))
        for seed in range(50)
    ]
    texts = [
        *map(" ".join, chain + variants + excerpts + boilerplate_docs),
        *[random_prose(5, 50)] * 60,
        "two words",
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("size", "percent", "limits"),
    [(5, 80, BlockLimits()), (3, 85, BlockLimits(documents=2))],
    ids=["whole", "split"],
)
def test_clusters_match_brute_force(spark, monkeypatch, size, percent, limits):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    texts = build_near_duplicate_corpus()
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityCriteria(size, percent), limits
    )
    assert_rows(actual, brute_force_clusters(texts, size, percent))


def test_finds_all_matches_when_all_documents_share_one_leader(spark, monkeypatch):
    def assign_single_leader(df):
        return df.selectExpr("0L AS leader", "doc_id", "n_shingles")

    monkeypatch.setattr(operator, "_circles", assign_single_leader)
    texts = [" ".join(random_words(1, 150)), *build_near_duplicate_corpus()]
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityCriteria(3, 85), BlockLimits(documents=15)
    )
    assert_rows(actual, brute_force_clusters(texts, 3, 85))


def test_similarity_threshold_is_exact_and_inclusive():
    tokens = [str(i) for i in range(100)]
    criteria = SimilarityCriteria(1, 85)
    for length, labels in ((85, [0, 0]), (84, [0, 1])):
        shingles = criteria.shingles(
            pa.array([" ".join(tokens), " ".join(tokens[:length])])
        )
        assert (
            criteria.join_linked(
                shingles, setsketch.compute_sketches(shingles, 256), np.arange(2)
            ).tolist()
            == labels
        )


def test_skewed_groups_shuffle_each_text_a_bounded_number_of_times(spark, monkeypatch):
    rng = random.Random(0)
    assignment_counts = []
    link_tiles = operator._link_tiles
    monkeypatch.setattr(
        operator,
        "_link_tiles",
        lambda *args: assignment_counts.append(args[1].count()) or link_tiles(*args),
    )
    variants = [apply_random_edits(random_words(1, 200), 1, rng) for _ in range(600)]
    boilerplate_docs = [
        random_words(2, 70) + random_words(10 + seed, 30) for seed in range(600)
    ]
    clusters = find_near_duplicates(
        documents(spark, list(map(" ".join, variants + boilerplate_docs))),
        limits=BlockLimits(documents=20),
    )
    assert clusters.filter("kept").count() == 601
    # The boilerplate alone determines about 5 of a text's 42 LSH bands, each of which may have a different leader.
    within_blocks, across_blocks = assignment_counts
    assert within_blocks < 5 * 1_200 and across_blocks == 0


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    text = random_prose(1, 40)
    other_text = random_prose(2, 40)
    rows = [
        (5, text),
        (5, text),
        (-(2**63), text.upper()),
        (None, text),
        (None, text),
        (7, other_text),
        (7, other_text),
    ]
    rows += [(8, "b"), (8, "a"), (9, None), (10, None), (11, "")]
    expected_rows = [
        rows[2],
        (None, text),
        (None, text),
        (7, other_text),
        (8, "a"),
        (9, None),
        (10, None),
        (11, ""),
    ]
    input_df, expected_df = (
        with_conflicting_columns(create_df(spark, data, TEXTS_SCHEMA))
        for data in (rows, expected_rows)
    )
    assert_rows(drop_near_duplicates(input_df), expected_df)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_groups_only_rows_with_duplicate_ids(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    materialized = []
    materialize = operator.materialize
    monkeypatch.setattr(
        operator,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    rows = [
        (None, "x"),
        (None, "x"),
        *((doc_id, f"text {doc_id}") for doc_id in range(50)),
    ]
    deduplicated = operator._deduplicate_by_id(
        create_df(spark, [(7, "zebra"), *rows, *rows[-1:] * 30], TEXTS_SCHEMA)
    )
    assert [tuple(row) for row in deduplicated.orderBy("doc_id").collect()] == rows
    assert [df.count() for df in materialized] == [2, 2]


def test_query_matches_reference_sql(spark, folders):
    table = pa.Table.from_pylist(read_input_rows(folders["medium"], "documents"))
    expected = run_sql(queries_sql.DUPLICATE_GROUPS_SQL, documents=table)
    assert_rows(queries.duplicate_groups(spark, folders["medium"]), expected)
