"""Mean-based predictors: global mean, user mean, item mean, and the baseline."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr

from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.operators.matrix import RatingMatrix
from starcast.operators.normalize import compute_entity_means, normalize
from starcast.operators.ratings import create_single_pair
from starcast.plans.joins import lookup
from starcast.storage.models import load_model, save_model

# Output column of each predictor in `BaselineModel.predict_all`.
PREDICTION_COLUMNS = {
    "global": "global_prediction",
    "user": "user_prediction",
    "item": "item_prediction",
    "baseline": "baseline_prediction",
}


@dataclass(frozen=True)
class BaselineModel:
    """Predicts the user's mean rating, adjusted by the item's average deviation from its raters' means.

    `overall` has global_avg; `users` has user_avg; `items` has item_avg and item_dev; the last two also
    have rating_count. With `by`, the tables hold one independent model per group, which allows
    all cross-validation folds to be fitted in one pass.
    """

    overall: DataFrame
    users: DataFrame
    items: DataFrame
    scale: RatingScale = WHOLE_STAR_SCALE
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        scale: RatingScale = WHOLE_STAR_SCALE,
        by: Sequence[str] = (),
    ) -> "BaselineModel":
        """Fit the model lazily. Duplicate user-item pairs are all counted."""
        users = compute_entity_means("user", ratings, by)
        items = _compute_item_means(normalize(ratings, scale, by), by)
        return cls(
            _combine_partial_means(users, "user_avg", by), users, items, scale, by
        )

    @classmethod
    def of_matrix(cls, matrix: RatingMatrix) -> "BaselineModel":
        """Build the model from a rating matrix, reusing its means and deviations."""
        users = matrix.users.selectExpr(
            "user_id", "user_avg", "item_count AS rating_count"
        )
        return cls(
            _combine_partial_means(users, "user_avg"),
            users,
            _compute_item_means(matrix.cells),
            matrix.scale,
        )

    def predict_all(self, pairs: DataFrame) -> DataFrame:
        """Add all `PREDICTION_COLUMNS`, item_dev, and `basis`, which names the estimate the baseline used.

        The baseline falls back to the global mean for unknown users, and to the user's mean for unknown items.
        """
        enriched = lookup(pairs, self.users.drop("rating_count"), [*self.by, "user_id"])
        enriched = lookup(
            enriched, self.items.drop("rating_count"), [*self.by, "item_id"]
        )
        if self.by:
            enriched = lookup(enriched, self.overall, self.by)
        else:
            enriched = enriched.withColumn("global_avg", self.overall.scalar())
        baseline = coalesce(self.scale.prediction(), "user_avg", "global_avg")
        return enriched.withColumn("baseline_prediction", baseline).selectExpr(
            *pairs.columns,
            "global_avg AS global_prediction",
            "ifnull(user_avg, global_avg) AS user_prediction",
            "ifnull(item_avg, global_avg) AS item_prediction",
            "baseline_prediction",
            "ifnull(item_dev, 0D) AS item_dev",
            """CASE WHEN user_avg IS NULL THEN 'global_avg'
                    WHEN item_dev IS NULL THEN 'user_avg' ELSE 'baseline' END AS basis""",
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the baseline's prediction and basis columns to rows with a user_id and an item_id."""
        return self.predict_all(pairs).selectExpr(
            *pairs.columns, "baseline_prediction AS prediction", "basis"
        )

    def predict_one(self, user_id: int | None, item_id: int | None) -> float | None:
        """Predict the rating for a single pair, reading only the rows for that user and item."""
        model = BaselineModel(
            self.overall,
            self.users.filter(col("user_id") == user_id),
            self.items.filter(col("item_id") == item_id),
            self.scale,
        )
        return (
            model.predict(create_single_pair(self.users.sparkSession, user_id, item_id))
            .first()
            .prediction
        )

    def save(self, path: str) -> "BaselineModel":
        """Save the model as the current version at `path`, and return the reloaded model."""
        settings = {"scale": asdict(self.scale), "by": list(self.by)}
        save_model(
            path,
            "baseline",
            settings,
            overall=self.overall,
            users=self.users,
            items=self.items,
        )
        return self.load(self.users.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaselineModel":
        """Load the latest model saved at `path`."""
        settings, tables = load_model(spark, path, "baseline")
        return cls(**tables, scale=RatingScale(**settings["scale"]), by=settings["by"])


def predict_mean(
    ratings: DataFrame, pairs: DataFrame, level: str, output_col: str = "prediction"
) -> DataFrame:
    """Add the 'global', 'user' or 'item' mean rating, falling back to the global mean for unknown ids."""
    if level == "global":
        return pairs.withColumn(output_col, ratings.agg(avg("rating")).scalar())
    if level not in ("user", "item"):
        raise ValueError(f"unknown mean {level!r}")
    means = compute_entity_means(level, ratings).withColumnRenamed(
        f"{level}_avg", output_col
    )
    enriched = lookup(pairs, means.drop("rating_count"), f"{level}_id")
    return enriched.withColumn(
        output_col,
        coalesce(output_col, _combine_partial_means(means, output_col).scalar()),
    )


def _combine_partial_means(
    means: DataFrame, mean_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the global mean as a weighted average of partial means, avoiding another scan of the ratings."""
    return means.groupBy(*by).agg(
        expr(f"sum({mean_col} * rating_count) / sum(rating_count) AS global_avg")
    )


def _compute_item_means(normalized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return normalized.groupBy(*by, "item_id").agg(
        count("*").alias("rating_count"),
        avg("rating").alias("item_avg"),
        avg("deviation").alias("item_dev"),
    )
