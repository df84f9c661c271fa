"""Evaluation metrics for predictions and recommendations on held-out ratings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from starcast.functions.numeric import round_stable
from starcast.functions.scale import LIKE_THRESHOLD
from starcast.operators.baseline import PREDICTION_COLUMNS, BaselineModel
from starcast.operators.knn import DEFAULT_K, SWEEP_KS, NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.personalized import predict_by_each
from starcast.operators.ratings import PAIR_KEYS, distinct_pairs
from starcast.operators.recommend import recommend
from starcast.operators.similarity import COSINE, SIMILARITIES
from starcast.plans.joins import lookup
from starcast.plans.parallel import SIDE_BY_SIDE_ROWS, run_concurrently
from starcast.plans.ranking import explode_range
from starcast.storage.scratch import few_rows, materialize, materialize_result

# An error of at most half a star counts as close.
CLOSE_ERROR = 0.5


def absolute_error(prediction: str = "prediction") -> Column:
    """Return the absolute difference between the prediction and the row's rating."""
    return expr(f"abs({prediction} - rating)")


def mae(prediction: str = "prediction", name: str = "mae") -> Column:
    """Return an aggregate expression for the mean absolute error; null if there are no rated rows."""
    return avg(absolute_error(prediction)).alias(name)


def compute_mae(predictions: DataFrame) -> float | None:
    """Compute the mean absolute error of rows with a prediction and a rating."""
    return predictions.agg(mae()).first().mae


def summarize_errors(
    predictions: DataFrame, predictors: Mapping[str, str], name_col: str | None = None
) -> DataFrame:
    """Compute one row of error metrics per predictor in a single pass.

    `predictors` maps names to prediction columns. With `name_col`, each predictor is evaluated only
    on the rows where that column equals its name.
    """

    def build_metrics(name: str, column: str) -> Column:
        matches_predictor = col(name_col) == name if name_col else lit(True)
        error = when(matches_predictor, absolute_error(column))
        return struct(
            lit(name).alias("predictor"),
            count(when(matches_predictor, col("rating"))).alias("test_rows"),
            avg(error).alias("mae"),
            stddev_pop(error).alias("error_std"),
            avg((round_stable(error) <= CLOSE_ERROR).cast("int")).alias("close_share"),
        )

    summaries = array(
        *(build_metrics(name, column) for name, column in predictors.items())
    )
    return predictions.agg(summaries.alias("summaries")).select(
        inline_outer("summaries")
    )


def compare_predictors(
    matrix: RatingMatrix, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Run `summarize_errors` for all eight built-in predictors, trained on the same ratings."""
    similarity_predictors = dict.fromkeys(SIMILARITIES, "prediction")
    knn_predictors = {"knn": "prediction"}
    summaries = run_concurrently(
        test.sparkSession,
        lambda: few_rows(
            summarize_errors(
                BaselineModel.of_matrix(matrix).predict_all(test), PREDICTION_COLUMNS
            )
        ),
        lambda: few_rows(
            summarize_errors(
                predict_by_each(matrix, test), similarity_predictors, "weighted_by"
            )
        ),
        lambda: few_rows(
            summarize_errors(NeighborModel.fit(matrix, k).predict(test), knn_predictors)
        ),
        at_once=1 if matrix.summary.rating_count > SIDE_BY_SIDE_ROWS else 3,
    )
    return reduce(DataFrame.union, summaries)


def knn_sweep(
    matrix: RatingMatrix,
    test: DataFrame,
    ks: Sequence[int] = SWEEP_KS,
    similarity: str = COSINE,
) -> DataFrame:
    """Return test_rows, mae and covered_rows (rows whose item a neighbor rated) per neighborhood size k."""
    model = NeighborModel.fit(matrix, max(ks), similarity, users=test)
    # An all-null row, ignored by every metric, keeps each k in the result when the test set is empty.
    null_row = test.sparkSession.sql("SELECT bigint(null), bigint(null), double(null)")
    predictions = model.sweep(test.select(*PAIR_KEYS, "rating").union(null_row), ks)
    return predictions.groupBy("k").agg(
        count("rating").alias("test_rows"),
        mae(),
        count_if("covered").alias("covered_rows"),
    )


def mark_smallest_winning_k(
    sweep: DataFrame, baseline_predictions: DataFrame
) -> DataFrame:
    """Add baseline_mae, beats_baseline and is_min_k to a `knn_sweep` result, which is assumed to be small."""
    beats_baseline = coalesce(
        round_stable("mae") < round_stable("baseline_mae"), lit(False)
    )
    return (
        sweep.withColumn("baseline_mae", baseline_predictions.agg(mae()).scalar())
        .withColumn("beats_baseline", beats_baseline)
        .withColumn(
            "is_min_k",
            expr("beats_baseline AND k = min(k) OVER (PARTITION BY beats_baseline)"),
        )
    )


def mae_by_activity(
    matrix: RatingMatrix, test: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute baseline and k-NN MAE, bucketed by the user's and the item's number of training ratings."""

    def bucketize(count_col: str) -> Column:
        return expr(
            f"""CASE WHEN {count_col} IS NULL THEN 'none' WHEN {count_col} < 10 THEN 'few'
                     WHEN {count_col} < 100 THEN 'some' ELSE 'many' END"""
        )

    scored = materialize_result(
        test.sparkSession,
        lambda: NeighborModel.fit(matrix, k).predict(test).drop("item_dev"),
    )
    scored = BaselineModel.of_matrix(matrix).predict_all(scored)
    scored = lookup(lookup(scored, matrix.items, "item_id"), matrix.users, "user_id")
    return scored.groupBy(
        bucketize("item_count").alias("user_band"),
        bucketize("rater_count").alias("item_band"),
    ).agg(
        count("*").alias("test_rows"),
        mae("baseline_prediction", "baseline_mae"),
        mae(name="knn_mae"),
    )


def error_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return the approximate abs_error at each pct, using a mergeable sketch with a rank error of 1/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    errors = percentile_approx(absolute_error(), fractions, accuracy)
    quantiles = predictions.agg(
        lit(list(percentiles)).alias("pct"), errors.alias("abs_error")
    )
    return quantiles.select(inline(arrays_zip("pct", "abs_error")))


def sample_ratings(ratings: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` rows without replacement. The result is deterministic regardless of partitioning.

    Rows are ordered by a hash of their content. Duplicate rows are numbered first, so that each
    is sampled independently.
    """
    numbered = explode_range(
        ratings.groupBy(*PAIR_KEYS, "rating").count(), "1", "count"
    )
    row_hash = xxhash64(lit(seed), *PAIR_KEYS, "rating", "position")
    return (
        numbered.orderBy(row_hash, *PAIR_KEYS, "rating")
        .limit(size)
        .select(*PAIR_KEYS, "rating")
    )


def estimate_knn_mae(
    matrix: RatingMatrix,
    test: DataFrame,
    size: int = 2_000,
    seed: int = 0,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Estimate the k-NN MAE from a sample, computing neighbors only for the sampled users."""
    sample = materialize(sample_ratings(test, size, seed))
    predictions = NeighborModel.fit(matrix, k, users=sample).predict(sample)
    estimate = predictions.agg(
        count("*").alias("sampled_rows"), mae(name="mae_estimate")
    )
    return estimate.select(test.groupBy().count().scalar().alias("test_rows"), "*")


def compute_precision_recall(
    matrix: RatingMatrix,
    test: DataFrame,
    cutoffs: Sequence[int] = (3, 10, 50),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compute precision and recall of k-NN recommendations at each top_n cutoff.

    A hit is a recommended item that the user liked in `test` and had not rated in training. Only
    known users with at least one such relevant item are evaluated.
    """
    likes = distinct_pairs(test.filter(col("rating") >= LIKE_THRESHOLD))
    likes = lookup(
        likes.join(matrix.cells, PAIR_KEYS, "left_anti"), matrix.users, "user_id"
    )
    likes = materialize(likes.filter("user_avg IS NOT NULL").select(*PAIR_KEYS))
    model = NeighborModel.fit(matrix, k, users=likes)
    recommended = materialize_result(
        test.sparkSession, lambda: recommend(model, max(cutoffs), likes).drop("score")
    )
    user_hits = (
        likes.join(recommended, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("liked"),
            *(expr(f"count_if(place <= {n}) AS hits_{n}") for n in cutoffs),
        )
    )
    metric_structs = ", ".join(
        f"""struct({n} AS top_n, count(*) AS user_count, ifnull(sum(hits_{n}), 0) AS hits,
            count_if(hits_{n} > 0) AS users_with_hit, avg(hits_{n} / {n}) AS mean_precision,
            avg(hits_{n} / liked) AS mean_recall)"""
        for n in cutoffs
    )
    return user_hits.selectExpr(f"array({metric_structs}) AS rates").select(
        inline_outer("rates")
    )
