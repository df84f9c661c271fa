"""Evaluation of user-defined predictors."""

from collections.abc import Callable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pandas_udf

from starcast.operators.baseline import predict_mean
from starcast.operators.evaluation import mae
from starcast.operators.ratings import PAIR_KEYS, distinct_pairs
from starcast.plans.joins import lookup

# (training ratings, distinct user-item pairs) -> those pairs with a `prediction` column.
# A null prediction or a missing row means that the predictor cannot score that pair.
Predictor = Callable[[DataFrame, DataFrame], DataFrame]


def evaluate_predictors(
    train: DataFrame, test: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Return test_rows, unanswered_rows and mae for each predictor.

    Predictors never see the test ratings. Missing predictions are imputed with the global mean,
    so a predictor cannot lower its error by dropping hard rows from the evaluation.
    """
    pairs = distinct_pairs(test)
    test_with_mean = predict_mean(train, test, "global", "global_avg")

    def evaluate(name: str, predictor: Predictor) -> DataFrame:
        predictions = predictor(train, pairs).select(*PAIR_KEYS, "prediction")
        return lookup(test_with_mean, predictions, PAIR_KEYS).agg(
            lit(name).alias("predictor"),
            expr("count(*) AS test_rows"),
            expr("count_if(prediction IS NULL) AS unanswered_rows"),
            mae("ifnull(prediction, global_avg)"),
        )

    return reduce(DataFrame.union, (evaluate(*entry) for entry in predictors.items()))


def make_function_predictor(
    predict_fn: Callable[[pd.Series, pd.Series], pd.Series],
) -> Predictor:
    """Create a predictor from a vectorized function that maps user id and item id Series to ratings."""
    predict_udf = pandas_udf(
        lambda user_ids, item_ids: predict_fn(user_ids, item_ids), "double"
    )
    return lambda train, pairs: pairs.withColumn("prediction", predict_udf(*PAIR_KEYS))


def make_median_predictor(*keys: str) -> Predictor:
    """Create a predictor of the exact median rating per key, or the global median if no keys are given.

    Medians are computed from a histogram, so memory per group scales with its number of distinct ratings.
    """

    def predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
        histogram = train.groupBy(*keys, "rating").agg(count("*").alias("times"))
        medians = histogram.groupBy(*keys).agg(
            expr("percentile(rating, 0.5, times) AS prediction")
        )
        return (
            lookup(pairs, medians, keys)
            if keys
            else pairs.withColumn("prediction", medians.scalar())
        )

    return predict


MEDIAN_PREDICTORS = {
    "global_median": make_median_predictor(),
    "user_median": make_median_predictor("user_id"),
    "item_median": make_median_predictor("item_id"),
}
