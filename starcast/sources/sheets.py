"""Parsers for personal rating sheets, which have one `id,title,rating` line per movie and are mostly unrated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from starcast.functions.text import (
    parse_integer,
    parse_number,
    parse_text,
    split_fields,
)
from starcast.plans.joins import lookup
from starcast.sources.lines import (
    ACCEPTED,
    MALFORMED,
    SKIPPED,
    read_lines,
    validate_lines,
)

# Default user ID assigned to a sheet's ratings.
SHEET_USER_ID = 944


def parse_sheet_lines(lines: DataFrame, user_id: int = SHEET_USER_ID) -> DataFrame:
    """Parse each `line` of a sheet, adding user_id, item_id, rating, status and reason columns.

    Headers and movies with an empty or 0 rating are marked as skipped. A non-numeric rating,
    usually caused by a comma in the title, is marked as malformed.
    """
    item_id, _, rating = split_fields("line", ",", 3)
    parsed_df = lines.withColumns(
        {
            "user_id": lit(user_id).cast("bigint"),
            "item_id": parse_integer(item_id),
            "rating": parse_number(rating),
            "filled": parse_text(rating).isNotNull(),
        }
    )
    return parsed_df.selectExpr(
        "* EXCEPT (filled)",
        f"""CASE WHEN item_id IS NULL OR NOT filled OR rating = 0 THEN '{SKIPPED}'
                 WHEN rating IS NULL THEN '{MALFORMED}'
                 ELSE '{ACCEPTED}' END AS status""",
        f"if(status = '{MALFORMED}', 'rating is not a finite number', null) AS reason",
    )


def sheet_titles(lines: DataFrame) -> DataFrame:
    """Return the title from each item_id's last line, truncated at the first comma, or null if empty."""
    item_id, title = split_fields("line", ",", 2)
    return (
        lines.withColumns(
            {"item_id": parse_integer(item_id), "title": parse_text(title)}
        )
        .filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(max_by("title", "line_id").alias("title"))
    )


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join titles on item_id, keeping rows that have no title."""
    return lookup(df, titles, "item_id")


def read_sheet_ratings(
    spark: SparkSession,
    path: str,
    user_id: int = SHEET_USER_ID,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the line_id, user_id, item_id and rating of every rated line in the sheet at `path`."""
    return validate_lines(
        parse_sheet_lines(read_lines(spark, path), user_id), quarantine, strict
    )


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read the item_id and title of every movie in the sheet at `path`."""
    return sheet_titles(read_lines(spark, path))
