"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.storage import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_scratch_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (spark.checkpoint.dir), which must be accessible to all executors.

    It may be left unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for output that persists after the application exits."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _scratch_folder(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    with _lock:
        root = checkpoint_root(spark)
        cache_key = (spark.sparkContext.applicationId, root)
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = files.create_temp_folder(spark, root)
        return _scratch_folders[cache_key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the enclosing scratch scope or the application exits."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running jobs do not accumulate scratch files."""
    with files.temporary_folder(spark, _scratch_folder(spark)) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context, unless the session already configures it.

    Otherwise shuffle files remain until garbage collection, and a job needs disk space for all its steps
    at once. The setting is unset after the writes because a DataFrame executed twice reuses its shuffle files.
    """
    with _lock:
        manages_conf = (
            spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_conf:
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using the `spark` session if given.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    spark = spark or frame.sparkSession
    path = scratch_path(spark)
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate data it materialized."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        frame = compute()
        with releasing_shuffles(frame.sparkSession):
            frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def few_rows(frame: DataFrame) -> DataFrame:
    """Collect a small, bounded result to the driver and return it as an in-memory DataFrame."""
    with releasing_shuffles(frame.sparkSession):
        # The setting only applies to DataFrames created inside this context, hence the select.
        arrow_table = frame.select("*").toArrow()
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema)
