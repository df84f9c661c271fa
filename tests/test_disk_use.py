"""Test that each step cleans up its shuffle files and intermediate tables before the next step starts."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import SparkFiles
from starcast.operators import evaluation
from starcast.operators.graph import influence
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import find_positive_neighbors
from starcast.operators.similarity import compute_all_similarities
from starcast.storage.scratch import few_rows, materialize, checkpoint_root
from starcast.storage.tables import publish


@pytest.fixture(scope="module")
def history(spark):
    pairs_df = spark.range(200).selectExpr(
        "id div 5 AS user_id", "(id div 5 + id % 5) % 12 AS item_id"
    )
    rating_expr = "1D + pmod(hash(user_id, item_id), 5) AS rating"
    return materialize(
        pairs_df.selectExpr("*", rating_expr, "timestamp(0) AS rated_at")
    )


@pytest.fixture(scope="module")
def matrix(history):
    return RatingMatrix.of_history(history)


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.range(40).selectExpr(
        "id AS user_id", "(id + 5 + id % 2) % 12 AS item_id", "5D AS rating"
    )


@contextmanager
def leaving_tables(spark, count: int) -> Iterator[None]:
    existing_tables = set(Path(checkpoint_root(spark)).glob("scratch-*/**/_SUCCESS"))
    yield
    assert (
        len(
            set(Path(checkpoint_root(spark)).glob("scratch-*/**/_SUCCESS"))
            - existing_tables
        )
        == count
    )


@contextmanager
def leaving_no_shuffles() -> Iterator[None]:
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    existing_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files


def test_neighbor_search_materializes_result_and_cleans_up_shuffle_files(spark, matrix):
    with leaving_no_shuffles(), leaving_tables(spark, 1):
        neighbors_df = find_positive_neighbors(matrix, 3)
        assert neighbors_df.collect()


def test_influence_cleans_up_intermediate_iterations(spark, matrix):
    neighbors_df = find_positive_neighbors(matrix, 3)
    with leaving_tables(spark, 1):
        assert sum(
            row.influence for row in influence(matrix.users, neighbors_df, 6).collect()
        ) == pytest.approx(40)


def test_publishing_similarities_cleans_up_shuffle_files(matrix, tmp_path):
    with leaving_no_shuffles():
        assert publish(
            compute_all_similarities(matrix, "cosine"), str(tmp_path)
        ).collect()


def test_precision_recall_retains_only_relevant_items_and_recommendations(
    spark, matrix, held_out
):
    with leaving_tables(spark, 2):
        assert (
            evaluation.compute_precision_recall(matrix, held_out, [12], 3).first().hits
            == 40
        )


def test_mae_by_activity_retains_only_predictions(spark, matrix, held_out):
    with leaving_tables(spark, 1):
        assert (
            sum(
                row.test_rows
                for row in evaluation.mae_by_activity(matrix, held_out, 3).collect()
            )
            == 40
        )


def test_small_aggregate_cleans_up_shuffle_files(history):
    summary_df = history.groupBy("rating").count()
    with leaving_no_shuffles():
        assert len(few_rows(summary_df).collect()) == 5


def test_predictors_are_evaluated_sequentially_on_large_inputs(
    matrix, held_out, monkeypatch
):
    thread_ids = set()

    def few_rows_spy(summary_df):
        thread_ids.add(threading.get_ident())
        return few_rows(summary_df)

    monkeypatch.setattr(evaluation, "SIDE_BY_SIDE_ROWS", 100)
    monkeypatch.setattr(evaluation, "few_rows", few_rows_spy)
    assert evaluation.compare_predictors(matrix, held_out, 3).count() == 8
    assert len(thread_ids) == 1
