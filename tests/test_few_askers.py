"""Test that a small batch of prediction requests shuffles only the ratings of the query users' neighbors."""

import pytest

from starcast.operators import knn
from starcast.operators.knn import NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.plans.tiles import multiply
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def model(spark):
    other_ratings = [
        (user, item, rating)
        for user in range(2, 200)
        for item, rating in [(1, 1.0), (2, 5.0)]
    ]
    matrix = RatingMatrix.of(
        create_df(spark, [(1, 0, 4.0), (1, 1, 2.0), *other_ratings])
    )
    schema = "user_id bigint, zero_count bigint, neighbor_ids array<bigint>, similarities array<double>"
    return NeighborModel(
        matrix, create_df(spark, [(1, 0, [2], [0.5]), (3, 0, [4], [1.0])], schema), 1
    )


def track_shuffled_rows(monkeypatch, module) -> list[int]:
    shuffled_row_counts = []

    def multiply_spy(rows, postings, *args, **kwargs):
        shuffled_row_counts.append(postings.count())
        return multiply(rows, postings, *args, **kwargs)

    monkeypatch.setattr(module, "multiply", multiply_spy)
    return shuffled_row_counts


def test_predict_shuffles_only_neighbor_ratings(spark, model, monkeypatch):
    shuffled_row_counts = track_shuffled_rows(monkeypatch, knn)
    assert_rows(
        model.predict(create_df(spark, [(1, 2)], "user_id bigint, item_id bigint")),
        [(1, 2, 1.0, 5.0)],
    )
    assert shuffled_row_counts == [2]
