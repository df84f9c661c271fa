"""Schemas and readers for the Parquet tables in a ratings data directory."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"
RATING_LINES_SCHEMA = "line_id bigint, dataset string, line string"
RATING_EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, kind string, rating double,"
    " rated_at timestamp_ntz"
)
PREDICTION_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
)

SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "tsv_rating_lines": RATING_LINES_SCHEMA,
    "csv_rating_lines": RATING_LINES_SCHEMA,
    "personal_lines": "line_id bigint, line string",
    "rating_events": RATING_EVENTS_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "recommendation_requests": (
        "request_id bigint, user_id bigint, top_n int, requested_at timestamp_ntz"
    ),
    "similarity_requests": "request_id bigint, user_id bigint, other_user_id bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
