"""Queries for averages, deviations and summary statistics at the user, item and dataset level."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.numeric import round_stable
from starcast.functions.scale import HALF_STAR_SCALE, WHOLE_STAR_SCALE, RatingScale
from starcast.operators import matrix, statistics
from starcast.operators.baseline import BaselineModel
from starcast.operators.normalize import normalize, save_normalized
from starcast.operators.ratings import PAIR_KEYS, current_ratings
from starcast.queries import inputs
from starcast.sources.lines import validate_lines
from starcast.sources.rating_files import COMMA, parse_rating_lines
from starcast.sources.sheets import attach_titles
from starcast.sources.tables import load_table
from starcast.storage.scratch import new_output_path


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training and test sets: counts, ID ranges, mean rating and standard deviation."""
    train_profile, test_profile = (
        statistics.profile_ratings(
            load_table(spark, data_dir, f"{name}_ratings")
        ).selectExpr(f"'{name}' AS dataset", "*")
        for name in ("train", "test")
    )
    return train_profile.union(test_profile)


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of active users and rated movies."""
    return statistics.monthly_profile(inputs.train(spark, data_dir))


def user_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean and standard deviation."""
    return statistics.user_statistics(inputs.train(spark, data_dir))


def item_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, mean and standard deviation, and join its title."""
    item_stats = statistics.item_statistics(inputs.train(spark, data_dir))
    return attach_titles(item_stats, inputs.titles(spark, data_dir)).select(
        "item_id", "title", *item_stats.columns[1:]
    )


def item_average_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's average normalized deviation from its raters' mean ratings."""
    item_stats = BaselineModel.fit(inputs.train(spark, data_dir)).items
    return item_stats.select(
        "item_id", "rating_count", round_stable("item_dev").alias("item_dev")
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user mean and normalized deviation to each rating, and save the result for lookups by user or item."""
    normalized = normalize(inputs.train(spark, data_dir).select(*PAIR_KEYS, "rating"))
    normalized = normalized.withColumn("deviation", round_stable("deviation"))
    return save_normalized(normalized, new_output_path(spark, "normalized-ratings"))


def normalize_half_star_ratings(
    spark: SparkSession,
    data_dir: str,
    scale: RatingScale = HALF_STAR_SCALE,
    fixed_scale: RatingScale = WHOLE_STAR_SCALE,
) -> DataFrame:
    """Normalize half-star ratings on both their native scale and a fixed scale that starts at 1 by default."""
    lines = (
        load_table(spark, data_dir, "csv_rating_lines")
        .filter("dataset = 'train'")
        .drop("dataset")
    )
    return normalize(
        validate_lines(parse_rating_lines(lines, COMMA)), scale
    ).withColumns(
        {
            "deviation": round_stable("deviation"),
            "fixed_scale_deviation": round_stable(fixed_scale.deviation()),
        }
    )


def unit_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize each user's deviation vector for use in cosine similarity."""
    cells = matrix.build_matrix_cells(
        current_ratings(inputs.load_rating_history(spark, data_dir))
    )
    return cells.select(
        *PAIR_KEYS,
        *(round_stable(name).alias(name) for name in ("user_norm", "weight")),
    )


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect current ratings and deviations into one row per user."""
    return matrix.collect_ratings_by_user(
        normalize(current_ratings(inputs.load_rating_history(spark, data_dir)))
    )


def ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect raters with their current ratings and deviations into one row per movie."""
    return matrix.collect_ratings_by_item(
        normalize(current_ratings(inputs.load_rating_history(spark, data_dir)))
    )


def rating_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each user's ratings and deviations, for users with too many ratings to fit in one row."""
    return matrix.collect_paged_ratings(inputs.matrix(spark, data_dir).cells, "user_id")


def rating_pages_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each movie's raters, ratings and deviations, for movies with too many ratings to fit in one row."""
    return matrix.collect_paged_ratings(inputs.matrix(spark, data_dir).cells, "item_id")
