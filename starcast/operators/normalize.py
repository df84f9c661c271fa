"""Normalization of ratings as deviations from each user's mean."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from starcast.functions.scale import WHOLE_STAR_SCALE, RatingScale
from starcast.plans.joins import lookup
from starcast.plans.parallel import run_concurrently
from starcast.storage.scratch import materialize
from starcast.storage.tables import current_version, new_version


def compute_entity_means(
    entity: str, ratings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute user_avg or item_avg and rating_count per 'user' or 'item', within each `by` group.

    The mean is clamped to the min and max rating, so it is exact for identical ratings despite
    floating-point error. It is expressed as sum / count so that plans using only the mean or only
    the count can share a shuffle.
    """
    mean_sql = f"least(greatest(sum(rating) / count(*), min(rating)), max(rating)) AS {entity}_avg"
    return ratings.groupBy(*by, f"{entity}_id").agg(
        expr(mean_sql), expr("count(*) AS rating_count")
    )


def normalize(
    ratings: DataFrame, scale: RatingScale = WHOLE_STAR_SCALE, by: Sequence[str] = ()
) -> DataFrame:
    """Add user_avg and deviation to every rating.

    Means are aggregated and joined back, since a window would sort all of a user's rows in one task.
    """
    means = compute_entity_means("user", ratings, by).drop("rating_count")
    return lookup(ratings, means, [*by, "user_id"]).withColumn(
        "deviation", scale.deviation()
    )


def save_normalized(normalized: DataFrame, path: str) -> DataFrame:
    """Write two copies of the rows, sorted by user and by item, and return the stored by-user copy.

    Sorting lets lookups skip unrelated row groups using Parquet statistics. A unique row id breaks
    sort ties, which spreads a very active user or a very popular item over many files.
    """
    spark = normalized.sparkSession
    df = materialize(normalized)

    def write_sorted(version_dir: str, entity: str) -> None:
        sorted_df = df.withColumn("_row", monotonically_increasing_id()).orderBy(
            f"{entity}_id", "_row"
        )
        sorted_df.drop("_row").write.parquet(f"{version_dir}/by_{entity}")

    with new_version(spark, path) as version_dir:
        run_concurrently(
            spark,
            partial(write_sorted, version_dir, "user"),
            partial(write_sorted, version_dir, "item"),
        )
    return spark.read.schema(normalized.schema).parquet(f"{version_dir}/by_user")


def read_normalized_by_user(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Read one user's rows from a table written by `save_normalized`."""
    df = spark.read.parquet(f"{current_version(spark, path)}/by_user")
    return df.filter(col("user_id") == user_id)


def read_normalized_by_item(spark: SparkSession, path: str, item_id: int) -> DataFrame:
    """Read one item's rows from a table written by `save_normalized`."""
    df = spark.read.parquet(f"{current_version(spark, path)}/by_item")
    return df.filter(col("item_id") == item_id)
