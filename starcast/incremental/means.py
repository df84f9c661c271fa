"""Persisted rating averages and baseline model, updated incrementally as ratings change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.incremental.ratings import RatingStore
from starcast.operators.normalize import normalize
from starcast.storage.scratch import materialize
from starcast.storage.tables import BatchTable

# Totals are stored as decimals so that retracting a value leaves no floating-point error.
_TOTALS_SCHEMA = (
    "entity string, entity_id bigint, rating_count bigint, total decimal(38, 15)"
)


class IncrementalAverages:
    """Global, per-user and per-item mean ratings, updated from each batch's deltas."""

    def __init__(
        self, spark: SparkSession, path: str, scale: RatingScale = WHOLE_STAR_SCALE
    ):
        self.ratings = RatingStore(spark, path, scale)
        self.totals = BatchTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, ["entity", "entity_id"]
        )

    def start_with(self, ratings: DataFrame) -> None:
        """Initialize the ratings and their means from a snapshot with one rating per user-item pair."""
        self.ratings.start_with(ratings)
        self._adjust(0)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch of events. Reapplying an interrupted batch completes the remaining work."""
        self.ratings.apply(events, batch_id)
        self._adjust(batch_id)

    def means(self) -> DataFrame:
        """Return the current means as entity ('global', 'user' or 'item'), entity_id, rating_count and mean."""
        return self.totals.read().selectExpr(
            "* EXCEPT (total)", "double(total) / rating_count AS mean"
        )

    def _contributions(self, batch_id: int) -> DataFrame:
        """Return the batch's signed ratings, with each one's contribution to its item's total as item_value."""
        return self.ratings.changed_ratings(batch_id).selectExpr(
            "*", "rating AS item_value"
        )

    def _adjust(self, batch_id: int) -> None:
        if self.totals.has(batch_id):
            return
        contributions = self._contributions(batch_id).selectExpr(
            "sign",
            "stack(3, 0, 0L, rating, 1, user_id, rating, 2, item_id, item_value) AS (entity, entity_id, value)",
        )
        deltas = compute_exact_totals(contributions, "entity", "entity_id")
        deltas = deltas.withColumn(
            "entity", expr("array('global', 'user', 'item')[entity]")
        )
        self.totals.add(batch_id, deltas, deleted="rating_count = 0")


def compute_exact_totals(contributions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sum(sign) as rating_count and sum(sign * value) as total per key, to 15 decimal places.

    Each value is split into two integers for summing, since casting every row to decimal is many times slower.
    """
    high_digits = "floor(value * 1e7)"
    low_digits = f"floor((value * 1e7 - {high_digits}) * 1e8 + 0.5D)"
    total_sql = " + ".join(
        f"CAST(sum(sign * {digits}) AS decimal(19, 0)) * 1e-{scale}BD"
        for digits, scale in [(high_digits, 7), (low_digits, 15)]
    )
    return contributions.groupBy(*keys).agg(
        expr("sum(sign) AS rating_count"), expr(f"{total_sql} AS total")
    )


class IncrementalBaseline(IncrementalAverages):
    """Incremental baseline model. Like `IncrementalAverages`, but item means are computed over deviations.

    A new rating changes its user's mean and therefore all of that user's deviations. For each affected
    user, the old deviations are retracted from the item totals and the new ones are added.
    """

    def _contributions(self, batch_id: int) -> DataFrame:
        signed_ratings = materialize(self.ratings.ratings_of_changed_users(batch_id))
        normalized = normalize(signed_ratings, self.ratings.scale, by=["sign"])
        return normalized.withColumnRenamed("deviation", "item_value")
