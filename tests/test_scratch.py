"""Tests that shuffle files are cleaned up after a DataFrame is materialized."""

import time
from pathlib import Path

from pyspark import SparkFiles

from starcast.storage.scratch import materialize


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    initial_files = list_shuffle_files()
    materialize(spark.range(1_000).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files

    unmaterialized_df = spark.range(1_000).repartition(3)
    assert len(unmaterialized_df.collect()) == 1_000
    assert list_shuffle_files() - initial_files
