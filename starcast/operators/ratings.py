"""Validation, deduplication and merging of raw ratings for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.sources.lines import InvalidInputError

PAIR_KEYS = ["user_id", "item_id"]


def filter_valid_ratings(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Return the rows whose rating is on the scale, without deduplicating."""
    return ratings.filter(scale.contains())


def filter_invalid_ratings(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Return the rows rejected by `filter_valid_ratings`, with a reason column."""
    reason_sql = (
        "if(rating IS NULL, 'rating is missing', 'rating is out of range') AS reason"
    )
    return ratings.filter(~scale.contains()).selectExpr("*", reason_sql)


def get_latest_per_pair(ratings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest rating for each user-item pair by `order_cols`, including those columns.

    Nulls sort first and ties go to the highest rating. This uses an aggregate rather than a window,
    so heavily duplicated pairs are partially aggregated before the shuffle.
    """
    latest = expr(f"max(struct({', '.join([*order_cols, 'rating'])})) AS last")
    return ratings.groupBy(*PAIR_KEYS).agg(latest).select(*PAIR_KEYS, "last.*")


def current_ratings(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Return the latest valid rating for each user-item pair.

    Invalid rows are filtered out first, so they never supersede a valid one. Recency is determined
    by rated_at or, for ratings read from text files, by line_id.
    """
    order_cols = [name for name in ("rated_at", "line_id") if name in ratings.columns]
    return get_latest_per_pair(filter_valid_ratings(ratings, scale), order_cols)


def current_ratings_with_duplicate_counts(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Like `current_ratings`, but also count each pair's valid rows and distinct ratings."""
    return (
        filter_valid_ratings(ratings, scale)
        .groupBy(*PAIR_KEYS, "rating")
        .agg(F.max("rated_at").alias("rated_at"), count("*").alias("row_count"))
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("max(struct(rated_at, rating)) AS last"),
            F.sum("row_count").alias("row_count"),
            count("*").alias("distinct_ratings"),
        )
        .select(
            *PAIR_KEYS, "last.rating", "last.rated_at", "row_count", "distinct_ratings"
        )
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs in `df`."""
    return df.select(*PAIR_KEYS).distinct()


def create_single_pair(
    spark: SparkSession, user_id: int | None, item_id: int | None
) -> DataFrame:
    """Create a DataFrame with a single user-item pair, for use as predictor input."""
    params = {"user": user_id, "item": item_id}
    return spark.sql(
        "SELECT * FROM VALUES (bigint(:user), bigint(:item)) AS pair(user_id, item_id)",
        params,
    )


def union_with_origin(train: DataFrame, personal: DataFrame) -> DataFrame:
    """Union both inputs without deduplicating, tagging each row with its `origin`."""
    return train.selectExpr(*PAIR_KEYS, "rating", "'train' AS origin").union(
        personal.selectExpr(*PAIR_KEYS, "rating", "'personal' AS origin")
    )


def upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `ratings` by user-item pair. Each input must have at most one row per pair."""
    unchanged = ratings.join(updates, PAIR_KEYS, "left_anti")
    return unchanged.select(*PAIR_KEYS, "rating").union(
        updates.select(*PAIR_KEYS, "rating")
    )


def validate_rating_count(ratings: DataFrame, expected: int) -> None:
    """Raise InvalidInputError unless there are exactly `expected` ratings."""
    if (actual := ratings.count()) != expected:
        raise InvalidInputError(f"expected {expected} ratings, found {actual}")
