"""Tests for predictors and related operators, using inputs small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from starcast.functions.numeric import mean_and_std, round_stable, within_tolerance
from starcast.functions.scale import HALF_STAR_SCALE, RatingScale
from starcast.learning.biases import fit_biases
from starcast.learning.likes import LikeModel
from starcast.operators import graph, normalize
from starcast.operators.approximate import select_strongest_raters
from starcast.operators.baseline import BaselineModel
from starcast.operators.custom import make_function_predictor, evaluate_predictors
from starcast.operators.evaluation import compute_precision_recall, sample_ratings
from starcast.operators.knn import NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import build_full_neighborhoods
from starcast.operators.ratings import current_ratings, create_single_pair
from starcast.sources.tables import RATINGS_SCHEMA
from starcast.storage.scratch import materialize
from tests.support import assert_rows, create_df, sorted_rows

PAIRS_SCHEMA = "user_id bigint, item_id bigint"

# Users 1 and 2 are similar, 3 is negatively correlated with both, 4 shares no items with them and 5 has zero variance.
RATINGS_BY_USER = {
    1: {10: 5, 11: 1},
    2: {10: 5, 11: 1, 12: 5, 13: 1},
    3: {10: 1, 14: 5},
    4: {15: 4, 16: 2},
    5: {10: 4, 12: 4},
}


@pytest.fixture(scope="module")
def ratings(spark):
    return create_df(
        spark,
        [
            (user, item, float(rating))
            for user, row in RATINGS_BY_USER.items()
            for item, rating in row.items()
        ],
    )


@pytest.fixture(scope="module")
def matrix(ratings):
    return RatingMatrix.of(ratings)


def test_invalid_or_undated_rating_does_not_override_valid_rating(spark):
    early = datetime(2020, 1, 1)
    late = datetime(2021, 1, 1)
    history = [
        (1, 1, 5.0, None),
        (1, 1, 2.0, early),
        (1, 1, 3.0, early),
        (1, 1, None, late),
        (1, 1, 10.0, late),
    ]
    assert_rows(
        current_ratings(create_df(spark, history, RATINGS_SCHEMA)), [(1, 1, early, 3.0)]
    )


def test_deviations_depend_on_rating_scale_bounds(spark):
    low_ratings_df = create_df(
        spark, [(1, 1, 0.5), (1, 2, 1.5), (2, 1, 0.5), (2, 2, 1.0)]
    )
    whole_star_df, half_star_df = (
        normalize.normalize(low_ratings_df, scale).filter("item_id = 1")
        for scale in (RatingScale(), HALF_STAR_SCALE)
    )
    assert_rows(whole_star_df.select("user_id", "deviation"), [(1, 0.0), (2, 1.0)])
    assert_rows(half_star_df.select("user_id", "deviation"), [(1, -1.0), (2, -1.0)])


def test_constant_ratings_have_zero_weight_despite_float_error(spark):
    cells = RatingMatrix.of(
        create_df(spark, [(1, item, 3.3) for item in range(3)])
    ).cells
    assert cells.filter("weight != 0 OR user_norm != 0").isEmpty()


def test_normalized_rows_can_be_read_by_user_and_by_item(spark, ratings, tmp_path):
    path = str(tmp_path)
    normalize.save_normalized(normalize.normalize(ratings), path)
    assert_rows(
        normalize.read_normalized_by_user(spark, path, 4),
        [(4, 15, 4.0, 3.0, 0.5), (4, 16, 2.0, 3.0, -0.5)],
    )
    assert_rows(
        normalize.read_normalized_by_item(spark, path, 12),
        [(2, 12, 5.0, 3.0, 1.0), (5, 12, 4.0, 4.0, 0.0)],
    )


def test_saved_baseline_applies_fallbacks_in_single_and_batch_prediction(
    spark, ratings, tmp_path
):
    BaselineModel.fit(ratings).save(str(tmp_path))
    model = BaselineModel.load(spark, str(tmp_path))
    expected = [
        (1, 12, 4.0, "baseline"),
        (5, 16, 2.5, "baseline"),
        (5, 99, 4.0, "user_avg"),
        (None, 12, 38 / 12, "global_avg"),
    ]
    assert_rows(model.predict(create_df(spark, expected, PAIRS_SCHEMA)), expected)
    assert [model.predict_one(*row[:2]) for row in expected] == pytest.approx(
        [row[2] for row in expected]
    )


def test_zero_similarity_ranks_above_negative_similarity(matrix):
    neighbors_df = (
        build_full_neighborhoods(matrix, 10)
        .filter("user_id = 1")
        .select("place", "neighbor_id", "similarity")
    )
    assert_rows(
        neighbors_df, [(1, 2, 0.5**0.5), (2, 4, 0.0), (3, 5, 0.0), (4, 3, -0.5)]
    )


def test_negative_similarity_neighbor_contributes_only_within_top_k(
    spark, matrix, tmp_path
):
    model = NeighborModel.fit(matrix, 4).save(str(tmp_path))
    assert_rows(
        model.sweep(create_single_pair(spark, 1, 14), [3, 4]).select("k", "prediction"),
        [(3, 3.0), (4, 1.0)],
    )
    assert (
        NeighborModel.fit(matrix, 3)
        .predict(create_single_pair(spark, 1, 14))
        .first()
        .prediction
        == 3.0
    )
    with pytest.raises(ValueError, match="only 4"):
        model.sweep(create_single_pair(spark, 1, 14), [5])


def test_precision_recall_counts_only_new_likes_of_known_users(spark, matrix):
    # User 1's ranked recommendations are items 12, 14, 15, 16, 13.
    test_df = create_df(
        spark,
        [
            (1, 14, 5.0),
            (1, 14, 4.0),
            (1, 13, 4.0),
            (1, 10, 5.0),
            (1, 12, 3.0),
            (99, 10, 5.0),
        ],
    )
    expected = [(1, 1, 0, 0, 0.0, 0.0), (2, 1, 1, 1, 0.5, 0.5), (5, 1, 2, 1, 0.4, 1.0)]
    assert_rows(compute_precision_recall(matrix, test_df, (1, 2, 5), k=1), expected)


def test_fit_biases_alternates_updates_starting_with_items(spark):
    # After the first iteration, both item biases are 0 and the user biases are 2 / 3 and -1.
    biases_df = fit_biases(
        create_df(spark, [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 1.0)]),
        2,
        item_damping=1,
        user_damping=1,
    )
    expected = [
        ("item", 1, 2, 1 / 9),
        ("item", 2, 1, -1 / 3),
        ("user", 1, 2, 20 / 27),
        ("user", 2, 1, -19 / 18),
    ]
    assert_rows(biases_df, expected)


def test_influence_weights_edges_by_similarity_and_redistributes_dangling_mass(spark):
    # After the first iteration, the PageRank scores are 2.0625, 1, 0.575 and 0.3625.
    edges = [(1, 2, 1, 0.6), (1, 3, 2, 0.2), (2, 1, 1, 0.6), (3, 1, 1, 0.2)]
    neighbors_df = create_df(
        spark, edges, "user_id bigint, neighbor_id bigint, place int, similarity double"
    )
    influence_df = graph.influence(
        spark.range(1, 5).toDF("user_id"), neighbors_df, iterations=2
    )
    assert_rows(
        influence_df, [(1, 1.56578125), (2, 1.541875), (3, 0.6653125), (4, 0.22703125)]
    )


@pytest.mark.parametrize(("steps", "start"), [(3, 1), (4, 0.15)])
def test_random_walk_follows_likes_to_unrated_items(spark, steps, start):
    ratings_df = create_df(
        spark,
        [(9, 1, 5.0), (9, 3, 2.0), (2, 1, 4.0), (2, 2, 4.0), (2, 3, 5.0), (2, 4, 3.0)],
    )
    assert_rows(
        graph.random_walk_recommendations(ratings_df, 9, steps=steps),
        [(1, 2, start * 0.85**3 / 2 / 3)],
    )


def test_popular_item_is_limited_to_strongest_raters(matrix):
    assert_rows(
        select_strongest_raters(matrix, 2).filter("item_id = 10").select("user_id"),
        [(1,), (3,)],
    )


def test_custom_predictor_evaluation_fills_missing_predictions_with_global_mean(spark):
    train_df = create_df(spark, [(1, 1, 2.0)])
    test_df = create_df(spark, [(1, 3, 5.0), (2, 3, 5.0)])
    predictors = {
        "sum": make_function_predictor(
            lambda user_ids, item_ids: (user_ids + item_ids).astype(float)
        ),
        "picky": lambda _, pairs_df: pairs_df.filter("user_id = 1").withColumn(
            "prediction", lit(5.0)
        ),
    }
    assert_rows(
        evaluate_predictors(train_df, test_df, predictors),
        [("sum", 2, 0, 0.5), ("picky", 2, 1, 1.5)],
    )


def test_sampling_is_deterministic_per_seed_and_draws_duplicates_independently(spark):
    df = spark.range(4_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS user_id", "1L AS item_id", "3D AS rating"
    )
    sample = sorted_rows(sample_ratings(df, 400))
    assert len(sample) == 400 and 160 < sample.count((0, 1, 3.0)) < 240
    assert (
        sorted_rows(sample_ratings(df.repartition(3), 400))
        == sample
        != sorted_rows(sample_ratings(df, 400, seed=1))
    )


def test_like_model_handles_all_positive_labels(spark):
    model = LikeModel.fit(
        RatingMatrix.of(create_df(spark, [(1, 1, 4.0), (1, 2, 5.0), (2, 1, 5.0)]))
    )
    assert_rows(model.predict(create_single_pair(spark, 3, 1)), [(3, 1, 1.0)])


def test_connected_components_span_long_chains_and_ignore_one_way_edges(spark):
    chain = [(i * 37) % 101 for i in range(1, 101)]
    edges = [*zip(chain, chain[1:]), *zip(chain[1:], chain), (200, 1)]
    users_df = create_df(spark, [(user,) for user in [*chain, 200]], "user_id bigint")
    components_df = graph.find_mutual_components(
        users_df, create_df(spark, edges, "user_id bigint, neighbor_id bigint")
    )
    assert_rows(components_df, [*((user, 1, 100) for user in chain), (200, 200, 1)])


def test_k_core_prunes_until_convergence(spark):
    core_rows = [(user, item, 3.0) for user in (0, -1) for item in (0, -1)]
    chain_rows = [
        (step + 1, item, 3.0) for step in range(6) for item in (step, step + 1)
    ]
    expected = [
        ("user", 0, 2, 2),
        ("user", -1, 2, 2),
        ("item", 0, 3, 2),
        ("item", -1, 2, 2),
    ]
    assert_rows(
        graph.find_k_core(create_df(spark, core_rows + chain_rows), 2, 2), expected
    )


def test_numeric_helpers_handle_edge_cases(spark):
    values_df = create_df(
        spark, [(1 / 1024,), (-1 / 1024,), (-1e-12,), (1e300,), (None,)], "x double"
    )
    assert [repr(row[0]) for row in values_df.select(round_stable("x")).collect()] == [
        "0.000976563",
        "-0.000976563",
        "0.0",
        "1e+300",
        "None",
    ]
    assert values_df.filter(within_tolerance(col("x"), lit(0.0), 1e-4)).count() == 1
    assert_rows(spark.range(1, 4, 2).agg(*mean_and_std("id")), [(2.0, 1.0)])
    assert_rows(spark.range(0).agg(*mean_and_std("id")), [(0.0, 0.0)])
