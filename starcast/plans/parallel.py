"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Above this row count a single job saturates the cores, so concurrent jobs only increase disk usage.
SIDE_BY_SIDE_ROWS = 1_000_000


def task_slots(spark: SparkSession) -> int:
    """Return the session's target number of concurrent tasks."""
    configured = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def executor_count(spark: SparkSession) -> int:
    """Return the current number of executors. In local mode, the driver counts as the only executor."""
    return max(
        len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run jobs concurrently so that short stages do not leave cores idle, and return all results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
