"""Line-oriented text readers, with validation and quarantine for malformed lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starcast.session import SMALL_TASK_SETTINGS, apply_defaults
from starcast.storage.scratch import materialize
from starcast.storage.tables import publish

ACCEPTED = "accepted"
SKIPPED = "skipped"
MALFORMED = "malformed"


class InvalidInputError(ValueError):
    """Raised when input fails validation in strict mode."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as `line` rows, with a `line_id` that sorts by file name and line order.

    Exact line numbers would require a second pass over the files. The ID is instead a struct of
    the file path, the byte offset of the input split, and the row number within the task.
    """
    return spark.read.text(path, lineSep="\n").selectExpr(
        """struct(_metadata.file_path AS file, _metadata.file_block_start AS split,
                  monotonically_increasing_id() % shiftleft(1L, 33) + 1 AS row) AS line_id""",
        "value AS line",
    )


def read_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each path with `read_lines`, add its name as the `dataset` column, and union the results."""
    dfs = (
        read_lines(spark, path).withColumn("dataset", lit(name))
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, dfs)


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream `dataset` and `line` rows from text files arriving in `<input_dir>/dataset=<name>/`."""
    reader = spark.readStream.schema("value string, dataset string")
    lines = reader.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir, lineSep="\n"
    )
    return lines.selectExpr("ifnull(dataset, '') AS dataset", "value AS line")


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed values of the accepted lines."""
    return parsed_df.filter(f"status = '{ACCEPTED}'").drop("line", "status", "reason")


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each malformed line."""
    value_columns = ("user_id", "item_id", "title", "rating")
    return parsed_df.filter(f"status = '{MALFORMED}'").drop("status", *value_columns)


def validate_lines(
    parsed_df: DataFrame, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the accepted lines and write malformed ones to the `quarantine` path, if given.

    The input is materialized so that it is parsed only once. In strict mode, a malformed line raises InvalidInputError.
    """
    apply_defaults(parsed_df.sparkSession, SMALL_TASK_SETTINGS)
    parsed_df = materialize(
        parsed_df.withColumn("line", expr(f"if(status = '{MALFORMED}', line, null)"))
    )
    malformed_df = malformed_lines(parsed_df)
    if quarantine:
        malformed_df = publish(malformed_df, quarantine)
    if strict and (first_error := malformed_df.orderBy("line_id").first()):
        raise InvalidInputError(
            f"{first_error.reason} in {first_error.line!r} at {first_error.line_id}"
        )
    return accepted_lines(parsed_df)
