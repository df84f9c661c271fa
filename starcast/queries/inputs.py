"""Loaders for the input datasets shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import (
    PAIR_KEYS,
    current_ratings,
    distinct_pairs,
    get_latest_per_pair,
    upsert_ratings,
    filter_valid_ratings,
)
from starcast.sources.lines import accepted_lines
from starcast.sources.sheets import parse_sheet_lines, sheet_titles
from starcast.sources.tables import load_table


def load_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating history."""
    return load_table(spark, data_dir, "train_ratings")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training ratings, including duplicates."""
    return filter_valid_ratings(load_rating_history(spark, data_dir))


def matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the rating matrix from the latest valid rating per user-item pair."""
    return RatingMatrix.of_history(load_rating_history(spark, data_dir))


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test ratings, including duplicates."""
    return filter_valid_ratings(load_table(spark, data_dir, "test_ratings")).select(
        *PAIR_KEYS, "rating"
    )


def load_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-item pairs in the test set, including those with invalid ratings."""
    return distinct_pairs(load_table(spark, data_dir, "test_ratings"))


def personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings from the personal sheet."""
    return accepted_lines(
        parse_sheet_lines(load_table(spark, data_dir, "personal_lines"))
    )


def load_current_with_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current ratings and upsert the latest personal sheet rating for each item."""
    latest_personal = get_latest_per_pair(personal(spark, data_dir), ["line_id"])
    return upsert_ratings(
        current_ratings(load_rating_history(spark, data_dir)), latest_personal
    )


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie titles from the personal sheet."""
    return sheet_titles(load_table(spark, data_dir, "personal_lines"))
