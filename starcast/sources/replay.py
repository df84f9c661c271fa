"""Backfill helpers that replay a stored table as incremental batches or a stream."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from starcast.sources.lines import stream_lines


def split_into_batches(
    df: DataFrame, column: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split the rows into consecutive ranges of an integer column that increases in arrival order."""
    low, high = df.selectExpr(
        f"ifnull(min({column}), 0)", f"ifnull(max({column}), 0)"
    ).first()
    bounds = [low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)]
    return [
        df.filter(col(column).between(start, end - 1))
        for start, end in pairwise(bounds)
        if start < end
    ]


def replay(df: DataFrame, staging_dir: str, num_batches: int = 3) -> DataFrame:
    """Write the rows as Parquet to a new directory and stream them in about `num_batches` micro-batches."""
    spark = df.sparkSession
    _batched_writer(df, num_batches).parquet(staging_dir)
    file_count = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", _files_per_batch(file_count, num_batches)
    ).parquet(staging_dir)


def replay_lines(lines: DataFrame, staging_dir: str, num_batches: int = 3) -> DataFrame:
    """Write the lines as text files partitioned by dataset and stream them in about `num_batches` micro-batches."""
    spark = lines.sparkSession
    _batched_writer(lines.select("line", "dataset"), num_batches).partitionBy(
        "dataset"
    ).text(staging_dir)
    file_count = len(spark.read.text(staging_dir).inputFiles())
    return stream_lines(spark, staging_dir, _files_per_batch(file_count, num_batches))


def _batched_writer(df: DataFrame, num_batches: int) -> DataFrameWriter:
    return df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches))


def _files_per_batch(file_count: int, num_batches: int) -> int:
    return max(1, round(file_count / num_batches))
