"""SparkSession setup for the CLI and default Spark settings for jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# By default Spark puts a few megabytes of ratings in a single task, regardless of the cost per row.
# These settings only lower the minimum partition size, so large datasets are unaffected.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterations and batches run the same plans repeatedly, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort and aggregation allocates a full memory page (up to 64 MB by default), even for a few rows.
    "spark.buffer.pageSize": "4m",
    # Each application has one session, so a per-session class loader only slows down plan compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streaming state grows with the number of events, so store it in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "starcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession on `master`, defaulting to the master passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SMALL_TASK_SETTINGS | _shuffle_partition_settings(spark))
    return spark


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for streaming queries, which the session's own config may override."""
    return _STATE_STORE_SETTINGS | _shuffle_partition_settings(spark)


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Set each config that is not already set. Values are never unset, so jobs in other threads can rely on them."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _shuffle_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode. On a cluster, the operator sets the count."""
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )
