"""Tests for the accuracy and scalability of similarity search when many users rate the same movies."""

from dataclasses import replace

import numpy as np
import pytest

from starcast.operators.approximate import (
    build_approximate_model,
    approximate_neighbors,
    tune_max_raters,
)
from starcast.operators.hits import split_off_hot_items
from starcast.operators.knn import NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import find_overlap_candidates, find_overlapping_users
from starcast.operators.similarity import to_postings
from starcast.plans.tiles import TileLimits
from tests.dense import (
    DenseModel,
    generate_power_law_ratings,
    generate_hot_item_ratings,
)
from tests.support import TOLERANCE, assert_rows, create_df


@pytest.fixture(scope="module")
def popular(spark):
    ratings = generate_power_law_ratings(10_000)
    test = ratings.sample(frac=0.15, random_state=0)
    train = ratings.drop(test.index)
    return (
        RatingMatrix.of(spark.createDataFrame(train)),
        DenseModel(train),
        test.query("user_id < 1000"),
    )


def test_approximate_neighbors_keep_high_recall_when_raters_are_capped(popular):
    matrix, dense_model, _ = popular
    assert 300 < tune_max_raters(matrix, 10, 0.9) < matrix.summary.longest_column / 4
    neighbors = approximate_neighbors(matrix).filter("user_id < 1000").toPandas()
    cosines = dense_model.units[:1_000] @ dense_model.units.T
    np.fill_diagonal(cosines, 0)
    np.testing.assert_allclose(
        neighbors.similarity,
        cosines[neighbors.user_id, neighbors.neighbor_id],
        rtol=0,
        atol=TOLERANCE,
    )
    top_10_cutoff = np.partition(cosines, -10, axis=1)[:, -10]
    assert (
        neighbors.similarity >= top_10_cutoff[neighbors.user_id] - TOLERANCE
    ).sum() >= 0.85 * 10 * 1_000


def test_approximate_predictions_are_close_to_exact_on_popular_movies(spark, popular):
    matrix, _, test = popular
    test = spark.createDataFrame(test)
    exact, approx = (
        model.predict(test).orderBy("user_id", "item_id").toPandas()
        for model in (
            NeighborModel.fit(matrix, users=test),
            build_approximate_model(matrix, users=test),
        )
    )
    assert (approx.prediction - exact.prediction).abs().mean() <= 0.1
    assert (approx.prediction - approx.rating).abs().mean() <= 1.03 * (
        exact.prediction - exact.rating
    ).abs().mean()


@pytest.mark.parametrize("hits", [2, 3])
def test_candidate_count_grows_sublinearly_with_user_count(spark, hits):
    def count_candidates(num_users: int) -> int:
        cells = RatingMatrix.of(
            spark.createDataFrame(generate_hot_item_ratings(num_users, hits))
        ).cells
        return (
            split_off_hot_items(
                to_postings(cells, "cosine"), list(range(hits)), depth=3
            )
            .filter("key = 0")
            .count()
        )

    assert count_candidates(40_000) < 2 * count_candidates(10_000)


@pytest.mark.parametrize("users", [1_000, 4_000])
def test_shared_hot_items_do_not_generate_candidate_pairs(spark, users):
    rows = [
        (user, item, 3.0)
        for user in range(users)
        for item in (-1, -2, *range(4 * user, 4 * user + 4))
    ]
    duplicate_user_rows = [
        (users + user, item, rating) for user, item, rating in rows if user % 100 == 0
    ]
    expected = [(user, users + user) for user in range(0, users, 100)]
    assert_rows(
        find_overlap_candidates(
            RatingMatrix.of(create_df(spark, rows + duplicate_user_rows))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "row_entries"), [(0.5, 200_000), (0.3, 5), (1.0, 5)]
)
def test_prefix_filtering_has_no_false_negatives(spark, threshold, row_entries):
    ratings = generate_power_law_ratings(400).query("item_id < 14")
    matrix = replace(
        RatingMatrix.of(spark.createDataFrame(ratings)), limits=TileLimits(row_entries)
    )
    dense_model = DenseModel(
        ratings[ratings.groupby("user_id").item_id.transform("size") >= 5]
    )
    pairs = zip(*np.nonzero(np.triu(dense_model.jaccard[0]) >= threshold))
    expected = [
        (int(dense_model.users[i]), int(dense_model.users[j])) for i, j in pairs
    ]
    assert expected
    assert_rows(
        find_overlapping_users(matrix, threshold).select("user_id", "other_user_id"),
        expected,
    )
