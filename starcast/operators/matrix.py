"""The user-item rating matrix shared by the similarity-based methods."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    sort_array,
    struct,
    when,
)

from starcast.functions.numeric import ratio, round_stable
from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.operators.ratings import current_ratings
from starcast.plans.joins import lookup, skew_join
from starcast.plans.parallel import run_concurrently
from starcast.plans.tiles import TileLimits
from starcast.session import SMALL_TASK_SETTINGS, apply_defaults
from starcast.storage.scratch import materialize

CELLS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, user_avg double, item_count bigint, user_norm double,"
    " deviation double, weight double, is_first boolean"
)


@dataclass(frozen=True)
class MatrixSummary:
    """Summary statistics used to size query plans. Matrix rows are users and columns are items."""

    rating_count: int
    user_count: int
    longest_row: int
    global_avg: float | None
    longest_column: int


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix with one cell per rated user-item pair, precomputed for user similarity.

    `cells` has user_id, item_id, rating, deviation and weight (deviation divided by user_norm, so
    each user's weight vector has unit length). The user's item_count, user_avg and user_norm are
    denormalized into every cell, and is_first flags one cell per user. `users` holds those three
    statistics with one row per user_id.
    """

    cells: DataFrame
    users: DataFrame
    summary: MatrixSummary
    scale: RatingScale = WHOLE_STAR_SCALE
    limits: TileLimits = TileLimits()

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        scale: RatingScale = WHOLE_STAR_SCALE,
        limits: TileLimits = TileLimits(),
    ) -> "RatingMatrix":
        """Build a matrix from ratings that are already deduplicated by user and item."""
        return cls.of_cells(build_matrix_cells(ratings, scale), scale, limits)

    @classmethod
    def of_cells(
        cls,
        cells: DataFrame,
        scale: RatingScale = WHOLE_STAR_SCALE,
        limits: TileLimits = TileLimits(),
    ) -> "RatingMatrix":
        """Build a matrix from cells that are already normalized."""
        apply_defaults(cells.sparkSession, SMALL_TASK_SETTINGS)
        cells = materialize(cells)
        totals = cells.selectExpr(
            "count(*)",
            "count_if(is_first)",
            "ifnull(max(item_count), 0)",
            "avg(rating)",
        )
        max_rater_count = (
            cells.groupBy("item_id").count().selectExpr("ifnull(max(count), 0)")
        )
        user_stats, item_stats = run_concurrently(
            cells.sparkSession, totals.first, max_rater_count.first
        )
        users = cells.filter("is_first").select(
            "user_id", "item_count", "user_avg", "user_norm"
        )
        return cls(cells, users, MatrixSummary(*user_stats, *item_stats), scale, limits)

    @classmethod
    def of_history(
        cls, history: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
    ) -> "RatingMatrix":
        """Build a matrix from the latest valid rating for each user-item pair."""
        return cls.of(current_ratings(history, scale), scale)

    @property
    def items(self) -> DataFrame:
        """One row per item_id, with its rater_count."""
        return self.cells.groupBy("item_id").agg(count("*").alias("rater_count"))

    def cells_of(self, users: DataFrame | None) -> DataFrame:
        """Return the cells whose user_id appears in `users`, or all cells if `users` is None."""
        if users is None:
            return self.cells
        return skew_join(
            self.cells, users.select("user_id").distinct(), "user_id", "left_semi"
        )

    def with_user_avg(self, df: DataFrame) -> DataFrame:
        """Add the user_avg of each row's user_id; null for unknown users."""
        return lookup(df, self.users.select("user_id", "user_avg"), "user_id")

    def to_predictions(self, df: DataFrame) -> DataFrame:
        """Compute a prediction from each row's user_avg and item_dev, treating a null item_dev as 0.

        Unknown users fall back to the global mean.
        """
        df = df.withColumn(
            "item_dev", expr("if(user_avg IS NULL, 0D, ifnull(item_dev, 0D))")
        )
        fallback = lit(self.summary.global_avg).cast("double")
        return df.withColumn(
            "prediction", coalesce(self.scale.prediction(), fallback)
        ).drop("user_avg")


def build_matrix_cells(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE
) -> DataFrame:
    """Build the cells of a `RatingMatrix` without materializing them.

    The mean and norm are both derived from a per-user histogram with one row per rating value, so
    the ratings are aggregated once and joined once.
    """
    histogram = ratings.groupBy("user_id", "rating").agg(
        expr("count(*) AS times"), expr("min(item_id) AS first_item")
    )
    user_window = Window.partitionBy("user_id")
    mean = expr("sum(rating * times)").over(user_window) / F.sum("times").over(
        user_window
    )
    user_stats = (
        histogram.withColumn(
            "user_avg",
            when(count("*").over(user_window) > 1, mean).otherwise(col("rating")),
        )
        .withColumn("deviation", scale.deviation())
        .groupBy("user_id", "user_avg")
        .agg(
            expr("sum(times) AS item_count"),
            expr("sqrt(sum(times * deviation * deviation)) AS user_norm"),
            expr("min(first_item) AS first_item"),
        )
    )
    return (
        lookup(ratings.select("user_id", "item_id", "rating"), user_stats, "user_id")
        .withColumn("deviation", scale.deviation())
        .withColumn("weight", ratio("deviation", "user_norm"))
        .selectExpr("* EXCEPT (first_item)", "item_id = first_item AS is_first")
    )


def collect_ratings_by_user(cells: DataFrame) -> DataFrame:
    """Collect each user's ratings and deviations into one row, sorted by item_id.

    Row size grows with the user's rating count; see `collect_paged_ratings` for rows of bounded size.
    """
    return cells.groupBy("user_id").agg(
        count("*").alias("item_count"),
        first("user_avg").alias("user_avg"),
        _collect_sorted_ratings("item_id").alias("ratings"),
    )


def collect_ratings_by_item(cells: DataFrame) -> DataFrame:
    """Collect each item's ratings and deviations into one row, sorted by user_id.

    Row size grows with the item's rater count, and Spark limits rows to 2 GB (about 50 million
    raters); see `collect_paged_ratings` for rows of bounded size.
    """
    return cells.groupBy("item_id").agg(
        count("*").alias("user_count"),
        _collect_sorted_ratings("user_id").alias("raters"),
    )


def collect_paged_ratings(
    cells: DataFrame, group_col: str, page_size: int = 250
) -> DataFrame:
    """Collect ratings per 'user_id' or 'item_id', hashed into page_count pages of about `page_size`.

    Each rating appears on exactly one page, and no single task or row has to hold an entire long list.
    """
    id_col = {"user_id": "item_id", "item_id": "user_id"}[group_col]
    page_counts = cells.groupBy(group_col).agg(
        expr(f"ceil(count(*) / {page_size}) AS page_count")
    )
    page = expr(f"1 + pmod(xxhash64({id_col}), page_count) AS page")
    return (
        lookup(cells, page_counts, group_col)
        .groupBy(group_col, page, "page_count")
        .agg(_collect_sorted_ratings(id_col).alias("ratings"))
    )


def _collect_sorted_ratings(id_col: str) -> Column:
    return sort_array(
        collect_list(
            struct(id_col, "rating", round_stable("deviation").alias("deviation"))
        )
    )
