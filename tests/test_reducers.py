"""Tests that tile reducers match a dense reference, especially with pruned posting lists and tied values."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.operators import reducers
from starcast.plans import tile_math
from starcast.plans.tile_math import Tile

property_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
seeds = st.integers(0, 2**32)
counts = st.sampled_from([1, 2, 5, 40, 500])

# Values that tie exactly, tie only after rounding, and round to 0.
VALUES = [
    1.0,
    0.5,
    0.5 + 1e-13,
    0.5 - 2e-10,
    0.25,
    1e-10,
    -0.25,
    -0.5,
    -0.5 - 1e-13,
    -1.0,
]


def build_tile(
    left: np.ndarray,
    right: np.ndarray,
    posting_columns: dict | None = None,
    **row_columns,
) -> Tile:
    """Build a tile from two dense matrices and optional extra columns. NaN marks a missing entry."""
    records = []
    for row, values in enumerate(left):
        keys = np.flatnonzero(~np.isnan(values))
        if len(keys):
            records.append(
                {
                    "is_row": True,
                    "row_id": row,
                    "row_key": keys,
                    "row_value": values[keys],
                }
            )
            for name, data in row_columns.items():
                records[-1][f"row_{name}"] = (
                    data[row, keys] if data.ndim == 2 else data[row].item()
                )
    for key, values in enumerate(right):
        ids = np.flatnonzero(~np.isnan(values))[::-1]
        records.append(
            {
                "is_row": False,
                "list_key": key,
                "list_id": ids,
                "list_value": values[ids],
            }
        )
        for name, data in (posting_columns or {}).items():
            records[-1][f"list_{name}"] = np.broadcast_to(data, right.shape)[key, ids]
    column_names = {name for record in records for name in record}
    return Tile(
        pa.table(
            {name: [record.get(name) for record in records] for name in column_names}
        ),
        long_list=3,
    )


def random_sparse_matrix(
    rng: np.random.Generator, density: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    values = rng.choice(rng.choice(VALUES, rng.integers(1, 8)), shape)
    return np.where(rng.random(shape) < density, values, np.nan)


def skewed_densities(rng: np.random.Generator, length: int) -> np.ndarray:
    return np.where(
        np.arange(length) < rng.integers(1, 4), rng.choice([0.5, 1.0]), 0.03
    )


def random_user_vectors(rng: np.random.Generator) -> np.ndarray:
    """Generate a weight matrix of 120 users by 25 items, often with many duplicates of a few users."""
    weights = random_sparse_matrix(rng, skewed_densities(rng, 25), (120, 25))
    is_duplicate = rng.random(120) < rng.choice([0, 0.4, 0.95])
    return weights[np.where(is_duplicate, rng.integers(0, 4, 120), np.arange(120))]


def round_half_up(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.floor(np.abs(values) * 1e9 + 0.5) / 1e9


def dense_similarities(
    weights: np.ndarray, sizes: np.ndarray, jaccard: bool
) -> np.ndarray:
    dot_products = np.nan_to_num(weights) @ np.nan_to_num(weights).T
    return (
        dot_products / np.maximum(sizes[:, None] + sizes - dot_products, 1)
        if jaccard
        else round_half_up(dot_products)
    )


def best(values: np.ndarray, mask: np.ndarray, k: int) -> list[int]:
    return sorted(
        np.flatnonzero(mask).tolist(), key=lambda index: (-values[index], index)
    )[:k]


@property_settings
@given(seeds, counts, st.booleans())
def test_nearest_users_matches_dense_reference(seed, k, jaccard):
    rng = np.random.default_rng(seed)
    weights = random_user_vectors(rng)
    sizes = (~np.isnan(weights)).sum(axis=1)
    if jaccard:
        weights = weights / weights
    similarities = dense_similarities(weights, sizes, jaccard)

    neighbor_lists = reducers.nearest_users(
        build_tile(weights, weights.T, {"size": sizes}, size=sizes), jaccard, k
    )
    for (
        (user,),
        (neighbors,),
        (values,),
        (num_positive,),
        (num_nonzero,),
        _,
    ) in neighbor_lists:
        row = similarities[user]
        expected = [
            neighbor
            for neighbor in best(row, np.arange(len(row)) != user, k)
            if row[neighbor] != 0
        ]
        length = min(k, max(num_positive, k - (len(row) - 1 - num_nonzero)))
        assert neighbors[:length].tolist() == expected
        assert values[:length].tolist() == row[expected].tolist()


@property_settings
@given(seeds, st.sampled_from([[False], [True], [False, True]]))
def test_sum_weighted_deviations_matches_dense_reference(seed, jaccard_flags):
    rng = np.random.default_rng(seed)
    weights = random_user_vectors(rng)
    is_rated = ~np.isnan(weights)
    sizes = is_rated.sum(axis=1)
    deviations = is_rated * rng.uniform(-1, 1, is_rated.shape)
    is_requested = rng.random(is_rated.shape) < skewed_densities(rng, 25)
    values = [weights / weights if jaccard else weights for jaccard in jaccard_flags]

    entries = np.where(is_requested, np.nan_to_num(values[0]), values[0])
    posting_columns = {"size": sizes, "deviation": deviations.T}
    tile = build_tile(
        entries,
        values[0].T,
        posting_columns,
        size=sizes,
        asked=is_requested,
        rated=is_rated,
    )
    actual = {jaccard: np.zeros((2, *is_rated.shape)) for jaccard in jaccard_flags}
    for user, item, is_jaccard, *sums in reducers.sum_weighted_deviations(
        tile, jaccard_flags
    ):
        if len(is_jaccard):
            actual[is_jaccard[0]][:, user, item] += sums
    for jaccard, vectors in zip(jaccard_flags, values):
        similarities = dense_similarities(vectors, sizes, jaccard)
        np.fill_diagonal(similarities, 0)
        expected = [
            is_requested * (similarities @ deviations),
            is_requested * (np.abs(similarities) @ is_rated),
        ]
        np.testing.assert_allclose(actual[jaccard], expected, rtol=0, atol=1e-12)
        assert np.array_equal(actual[jaccard][1] == 0, expected[1] == 0)


def generate_scoring_case(seed: int) -> tuple[np.ndarray, ...]:
    """Return random neighbor weights, deviations and means, plus the expected weighted deviations and scores."""
    rng = np.random.default_rng(seed)
    num_users, num_items = 150, 100
    deviations = random_sparse_matrix(
        rng, skewed_densities(rng, num_users)[:, None], (num_users, num_items)
    )
    weights = np.round(
        random_sparse_matrix(
            rng, skewed_densities(rng, num_users) * 0.7, (num_users, num_users)
        ),
        2,
    )
    weights[weights == 0] = np.nan
    np.fill_diagonal(weights, 0)
    means = rng.choice([1.0, 2.0, 3.0, 3.0 + 1e-13, 5 - 1e-10, 5.0], num_users)
    weight_sums = np.abs(np.nan_to_num(weights)) @ ~np.isnan(deviations)
    is_scored = (weight_sums > 0) & np.isnan(deviations)
    weighted_devs = (
        np.nan_to_num(weights)
        @ np.nan_to_num(deviations)
        / np.where(is_scored, weight_sums, np.nan)
    )
    scores = round_half_up(
        means[:, None]
        + weighted_devs
        * np.where(weighted_devs > 0, 5 - means[:, None], means[:, None] - 1)
    )
    return weights, deviations, means, weighted_devs, scores


@property_settings
@given(seeds, counts)
def test_select_top_items_matches_dense_reference(seed, top_n):
    weights, deviations, means, _, scores = generate_scoring_case(seed)
    tile = build_tile(
        weights, deviations, user_avg=means, top_n=np.full(len(means), top_n)
    )
    actual = {
        row
        for batch in reducers.select_top_items(tile, 1.0, 5.0)
        for row in zip(*batch[:3])
    }
    expected = set()
    for user, row in enumerate(scores):
        enough_above_mean = (row > round_half_up(means[user])).sum() >= top_n
        expected |= {
            (user, item, row[item])
            for item in best(
                row, ~np.isnan(row), top_n if enough_above_mean else len(row)
            )
        }
    assert actual == expected


@property_settings
@given(seeds, counts)
def test_select_top_users_matches_dense_reference(seed, top_n):
    weights, deviations, means, weighted_devs, scores = generate_scoring_case(seed)
    tile = build_tile(weights, deviations, user_avg=means)
    actual = {
        row
        for batch in reducers.select_top_users(tile, 1.0, 5.0, top_n)
        for row in zip(*batch)
    }
    has_positive_deviation = round_half_up(weighted_devs) > 0
    assert actual == {
        (user, item, column[user])
        for item, column in enumerate(scores.T)
        for user in best(column, has_positive_deviation[:, item], top_n)
    }


def test_column_deduplication_compares_postings_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        tile_math, "hash_array", lambda values: np.zeros(len(values), np.uint64)
    )
    weights = np.array(
        [[0.6, 0.8]] * 4 + [[0.8, 0.6], [0.6, np.nan], [0.6, -0.8], [0.6, 0.8]]
    )
    tile = build_tile(weights, weights.T)
    tile.fold_copies(keep=1)
    assert tile.copies.tolist() == [5, 0, 0, 0, 1, 1, 1, 0]


def track_product_counts(monkeypatch, tile: Tile) -> list[int]:
    """Patch the tile's dot product methods and return a list that records the number of products per call."""
    product_counts = []
    dot = tile.dot
    hot_dot = tile.hot_dot
    monkeypatch.setattr(
        tile, "dot", lambda cells: product_counts.append(len(cells.cell)) or dot(cells)
    )
    monkeypatch.setattr(
        tile,
        "hot_dot",
        lambda row, cols: product_counts.append(tile.column_hot[cols].size)
        or hot_dot(row, cols),
    )
    return product_counts


@pytest.mark.parametrize(
    "weights",
    [
        np.random.default_rng(0).uniform(-1, 1, (3_000, 1)),
        np.tile([0.6, -0.8], (3_000, 1)),
    ],
    ids=["one item that everyone rated", "copies of one account"],
)
def test_product_count_per_user_is_bounded_on_skewed_data(monkeypatch, weights):
    num_users = len(weights)
    tile = build_tile(weights, weights.T)
    product_counts = track_product_counts(monkeypatch, tile)
    assert (
        sum(len(batch[1][0]) for batch in reducers.nearest_users(tile, False, 10))
        == 10 * num_users
    )
    assert sum(product_counts) < 50 * num_users


@pytest.mark.parametrize("jaccard", [False, True])
@pytest.mark.parametrize("hits", [2, 3])
def test_product_count_scales_linearly_with_users_given_multiple_hot_items(
    monkeypatch, hits, jaccard
):
    def count_products(num_users: int) -> int:
        rng = np.random.default_rng(0)
        weights = np.full((num_users, hits + num_users), np.nan)
        for row in weights:
            items = [
                *range(hits),
                *(hits + rng.choice(num_users, rng.integers(4, 12), replace=False)),
            ]
            values = rng.normal(size=len(items))
            row[items] = 1 if jaccard else values / np.linalg.norm(values)
        sizes = (~np.isnan(weights)).sum(axis=1)
        tile = build_tile(weights, weights.T, {"size": sizes}, size=sizes)
        product_counts = track_product_counts(monkeypatch, tile)
        similarities = dense_similarities(weights, sizes, jaccard)
        np.fill_diagonal(similarities, -1)
        actual = [batch[1][0] for batch in reducers.nearest_users(tile, jaccard, 10)]
        assert np.array_equal(
            actual, np.argsort(-similarities, axis=1, kind="stable")[:, :10]
        )
        return sum(product_counts)

    assert count_products(3_000) <= 2.3 * count_products(1_500)
