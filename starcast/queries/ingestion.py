"""Queries that load, validate and clean ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.batch import store_current_ratings
from starcast.operators.ratings import union_with_origin
from starcast.operators.statistics import audit_split
from starcast.queries import inputs
from starcast.sources.lines import validate_lines
from starcast.sources.rating_files import (
    SEPARATORS,
    check_rating_lines,
    parse_rating_lines,
)
from starcast.sources.sheets import parse_sheet_lines
from starcast.sources.tables import load_table
from starcast.storage.scratch import new_output_path
from starcast.storage.tables import publish


def load_ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load TSV and CSV rating lines into one typed table, quarantining malformed lines."""
    output_dir = new_output_path(spark, "loaded-ratings")
    ratings = validate_lines(
        _parse_rating_tables(spark, data_dir), f"{output_dir}/quarantine", strict
    )
    return publish(ratings, f"{output_dir}/ratings")


def check_rating_files(
    spark: SparkSession,
    data_dir: str,
    expected_count: int = 100_000,
    strict: bool = False,
) -> DataFrame:
    """Count the accepted, skipped, malformed, out-of-range and duplicate lines in each rating file."""
    return check_rating_lines(
        _parse_rating_tables(spark, data_dir), expected_count, strict
    )


def load_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings from the personal sheet, quarantining those that fail to parse."""
    parsed_lines = parse_sheet_lines(load_table(spark, data_dir, "personal_lines"))
    return validate_lines(parsed_lines, new_output_path(spark, "sheet-quarantine"))


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the movie titles table."""
    return publish(inputs.titles(spark, data_dir), new_output_path(spark, "titles"))


def augment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training ratings with the personal sheet ratings."""
    return union_with_origin(
        inputs.train(spark, data_dir), inputs.personal(spark, data_dir)
    )


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest rating per user-item pair, with counts of source rows and distinct ratings."""
    output_dir = new_output_path(spark, "current-ratings")
    return store_current_ratings(
        inputs.load_rating_history(spark, data_dir),
        f"{output_dir}/ratings",
        f"{output_dir}/quarantine",
    )


def audit_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the train/test split for data leakage and cold-start users or items."""
    return audit_split(inputs.train(spark, data_dir), inputs.held_out(spark, data_dir))


def _parse_rating_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    def parse_table(file_format: str) -> DataFrame:
        lines = load_table(spark, data_dir, f"{file_format}_rating_lines")
        return parse_rating_lines(
            lines.selectExpr(f"'{file_format}' AS file_format", "*"),
            SEPARATORS[file_format],
        )

    return parse_table("tsv").union(parse_table("csv"))
