"""Predict the probability that a user likes a movie."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit

from starcast.functions.scale import LIKE_THRESHOLD
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import PAIR_KEYS
from starcast.plans.joins import lookup
from starcast.storage.scratch import materialize

# Each feature is the damped mean of a signal over a user's or an item's ratings.
_SIGNALS = {"user_id": ("liked", "rating"), "item_id": ("liked", "deviation")}
_FEATURES = [
    f"{key}_{signal}" for key, signals in _SIGNALS.items() for signal in signals
]
_DAMPING = 3


@dataclass(frozen=True)
class LikeModel:
    """Logistic regression on per-user and per-item rating averages and like rates."""

    totals: dict[str, DataFrame]
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, matrix: RatingMatrix, regularization: float = 1e-3) -> "LikeModel":
        """Fit the model on the rating matrix.

        Training features use leave-one-out means to avoid target leakage.
        """
        signals = ("liked", "rating", "deviation")
        labeled_df = matrix.cells.withColumn(
            "liked", expr(f"double(rating >= {LIKE_THRESHOLD})")
        )
        means = labeled_df.selectExpr(
            *(f"ifnull(avg({name}), 0D) AS {name}" for name in signals)
        ).first()
        centered_df = labeled_df.selectExpr(
            *PAIR_KEYS,
            "liked AS label",
            *(f"{name} - {means[name]!r}D AS {name}" for name in signals),
        )
        totals = {
            key: centered_df.groupBy(key).agg(
                count("*").alias(f"{key}_count"),
                *(F.sum(name).alias(f"{key}_{name}") for name in names),
            )
            for key, names in _SIGNALS.items()
        }
        if matrix.summary.rating_count == 0:
            return cls(totals, 0.0, [0.0] * len(_FEATURES))
        train_df = materialize(
            _add_features(centered_df, totals, leave_out=True).select(
                "label", *_FEATURES
            )
        )
        assembled_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(train_df)
        lr_model = LogisticRegression(regParam=regularization, tol=1e-4).fit(
            assembled_df
        )
        return cls(totals, lr_model.intercept, lr_model.coefficients.toArray().tolist())

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a like_probability column. Unseen users and items fall back to the global averages."""
        terms = (col(name) * weight for name, weight in zip(_FEATURES, self.weights))
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        features_df = _add_features(pairs, self.totals, leave_out=False)
        return features_df.select(*pairs.columns, probability.alias("like_probability"))


def _add_features(
    df: DataFrame, totals: dict[str, DataFrame], leave_out: bool
) -> DataFrame:
    features = {}
    for key, names in _SIGNALS.items():
        df = lookup(df, totals[key], key)
        for name in names:
            excluded_value, damping = (
                (name, _DAMPING - 1) if leave_out else (0, _DAMPING)
            )
            mean_sql = f"({key}_{name} - {excluded_value}) / ({key}_count + {damping})"
            features[f"{key}_{name}"] = expr(f"ifnull({mean_sql}, 0D)")
    return df.withColumns(features)
