"""Tests that the query plan helpers return correct results and mitigate data skew."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from starcast.operators.normalize import normalize
from starcast.plans.joins import binary_search_array
from starcast.plans.ranking import (
    explode_range,
    add_global_row_number,
    add_running_aggregate,
    top_n_per_group,
)
from tests.support import assert_rows, create_df


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcast joins and partition coalescing disabled, and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


def test_normalize_uses_skew_join_for_hot_user(cluster, plan_of):
    ratings_df = cluster.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id % 1000) AS user_id",
        "xxhash64(id) AS item_id",
        "1D + id % 5 AS rating",
    )
    totals_df = (
        normalize(ratings_df)
        .groupBy("user_id")
        .agg(F.sum("deviation"), F.max("item_id"))
    )
    assert len(totals_df.collect()) == 500
    assert "skew=true" in plan_of(totals_df)


def test_top_n_applies_partial_limit_before_shuffle(cluster, plan_of):
    df = cluster.range(3_000).selectExpr("id % 2 AS key", "id", "1 + id % 2 AS wanted")
    assert "Partial" in plan_of(top_n_per_group(df, ["key"], ["id"], 2))
    assert_rows(
        top_n_per_group(df, ["key"], ["id"], col("wanted")).select("id", "place"),
        [(0, 1), (1, 1), (3, 2)],
    )
    assert (
        top_n_per_group(df, ["key"], ["id"], 1_200)
        .filter("place = 1 + id div 2")
        .count()
        == 2_400
    )


def test_rows_are_numbered_across_partitions(cluster):
    numbered_df, row_count = add_global_row_number(
        cluster.range(0, 5_000, 1, 7), desc("id")
    )
    assert row_count == numbered_df.filter("position = 5000 - id").count() == 5_000
    assert len(numbered_df.inputFiles()) > 1


def test_explode_range_handles_empty_and_multi_page_ranges(spark):
    ranges_df = create_df(
        spark, [(1, 0), (5, 5), (-3, 25_000)], "low bigint, high bigint"
    )
    totals_df = (
        explode_range(ranges_df, "low", "high")
        .groupBy("low")
        .agg(count("*"), F.sum("position"))
    )
    assert_rows(totals_df, [(5, 1, 5), (-3, 25_004, sum(range(-3, 25_001)))])


@pytest.mark.parametrize(("aggregate", "nothing"), [("sum", 0), ("min", None)])
def test_bucketed_running_aggregate_matches_window_function(spark, aggregate, nothing):
    df = spark.range(300).selectExpr(
        "id % 3 AS key", "id", "if(id % 7 = 0, null, hash(id) % 50) AS value"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "so_far", coalesce(expr(f"{aggregate}(value)").over(window), lit(nothing))
    )
    assert_rows(
        add_running_aggregate(
            df, ["key"], "id div 20", ["id"], aggregate, so_far="value"
        ),
        expected_df,
    )


@pytest.mark.parametrize("max_length", [1, 2, 8, 9])
def test_binary_search_returns_indexes_of_present_values_only(spark, max_length):
    cases = [
        (list(range(0, 2 * length, 2)), value)
        for length in range(max_length + 1)
        for value in range(-1, 20)
    ]
    matches_df = binary_search_array(
        create_df(spark, cases, "ids array<bigint>, id bigint"), "ids", "id", max_length
    )
    expected = [
        (len(ids), value, ids.index(value)) for ids, value in cases if value in ids
    ]
    assert_rows(matches_df.selectExpr("size(ids)", "id", "found_at"), expected)
