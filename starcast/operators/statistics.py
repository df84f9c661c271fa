"""Descriptive statistics for rating datasets: counts, averages, train/test overlap and growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stddev_pop,
    when,
)

from starcast.functions.numeric import round_stable
from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.operators.ratings import PAIR_KEYS
from starcast.plans.joins import lookup


def profile_ratings(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Return one row with the row count and the counts, id ranges, mean and standard deviation of valid ratings.

    Distinct counts run as separate subqueries. In a single aggregation, Spark would keep all the other
    aggregates for each distinct value.
    """
    is_valid = scale.contains()
    masked = ratings.select(
        *(when(is_valid, col(name)).alias(name) for name in [*PAIR_KEYS, "rating"])
    )
    distinct_counts = (
        masked.select(*keys)
        .dropna()
        .distinct()
        .groupBy()
        .count()
        .scalar()
        .alias(f"{name}_count")
        for name, keys in {
            "user": ["user_id"],
            "item": ["item_id"],
            "pair": PAIR_KEYS,
        }.items()
    )
    totals = masked.selectExpr(
        "count(*) AS row_count",
        "count(rating) AS rating_count",
        "min(user_id) AS min_user_id",
        "max(user_id) AS max_user_id",
        "min(item_id) AS min_item_id",
        "max(item_id) AS max_item_id",
        "avg(rating) AS global_avg",
        "ifnull(stddev_pop(rating), 0D) AS rating_std",
    )
    return totals.select(*totals.columns[:2], *distinct_counts, *totals.columns[2:])


def user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute rating_count, item_count, user_avg and rating_std for each user."""
    return _compute_entity_statistics(ratings, "user", "item")


def item_statistics(ratings: DataFrame) -> DataFrame:
    """Compute rating_count, user_count, item_avg and rating_std for each item."""
    return _compute_entity_statistics(ratings, "item", "user")


def _compute_entity_statistics(
    ratings: DataFrame, entity: str, other_entity: str
) -> DataFrame:
    return ratings.groupBy(f"{entity}_id").agg(
        count("*").alias("rating_count"),
        countDistinct(f"{other_entity}_id").alias(f"{other_entity}_count"),
        avg("rating").alias(f"{entity}_avg"),
        round_stable(stddev_pop("rating")).alias("rating_std"),
    )


def audit_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize test ratings by their overlap with the training set: the exact pair, both ids, one id or neither."""
    flagged = test
    for flag, keys in {
        "has_pair": PAIR_KEYS,
        "has_user": ["user_id"],
        "has_item": ["item_id"],
    }.items():
        flagged = lookup(
            flagged, train.select(*keys).distinct().withColumn(flag, lit(True)), keys
        )
    overlap_category = expr("""CASE WHEN has_pair THEN 'pair_in_train'
                WHEN has_user AND has_item THEN 'both_known'
                WHEN has_user THEN 'new_item'
                WHEN has_item THEN 'new_user'
                ELSE 'both_new' END AS situation""")
    category_stats = flagged.groupBy(overlap_category).agg(
        count("*").alias("test_rows"),
        countDistinct("user_id").alias("user_count"),
        countDistinct("item_id").alias("item_count"),
        avg("rating").alias("avg_rating"),
    )
    return category_stats.withColumn(
        "row_share", col("test_rows") / test.groupBy().count().scalar()
    )


def monthly_profile(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Count ratings per month, with approximate monthly and cumulative distinct counts of users and items.

    A single pass builds two HyperLogLog sketches per month, each with 2**precision registers (a standard
    error of 0.8% by default). Cumulative counts merge the sketches in a window ordered by month.
    """
    monthly_sketches = (
        ratings.filter("rated_at IS NOT NULL")
        .groupBy(expr("trunc(date(rated_at), 'month') AS month_start"))
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg("item_id", precision).alias("items"),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "rating_count",
        hll_sketch_estimate("users").alias("user_count"),
        hll_sketch_estimate("items").alias("item_count"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "users_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("items").over(cumulative_window)).alias(
            "items_so_far"
        ),
    )
