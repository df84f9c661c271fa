"""Tests that reads of a multi-batch table scale by adding partitions rather than enlarging them."""

from starcast.storage import files, tables
from tests.support import assert_rows


def test_deduplication_partition_count_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    table = tables.BatchTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.write(0, spark.range(2_000).selectExpr("id", "id AS value"))
    table.write(1, spark.range(10).selectExpr("id", "-id AS value"))
    monkeypatch.setattr(tables, "_MERGE_BYTES", files.size(spark, str(tmp_path)) // 30)
    latest_df = table.read()
    assert latest_df.rdd.getNumPartitions() >= 20
    assert_rows(latest_df, [(key, -key if key < 10 else key) for key in range(2_000)])
