"""Test that users who rate the same movies are co-located in a block, so posting lists are rarely replicated."""

from starcast.plans.tiles import TileLimits, multiply, pack


def test_posting_list_replication_is_low_for_clustered_users(spark):
    entries_df = spark.range(8_000).selectExpr(
        "id div 10 AS id", "xxhash64(id div 10 % 40, id % 10) AS key", "1D AS value"
    )
    tile_sizes_df, num_slices = multiply(
        pack(entries_df, ["id"], ["key", "value"]),
        entries_df,
        lambda tile: [([len(tile.column)], [tile.work.sum()])],
        "postings bigint, products bigint",
        entry_count=8_000,
        posting_count=8_000,
        limits=TileLimits(block_entries=20_000, postings=2_000),
    )
    total_postings, total_products = (
        tile_sizes_df.groupBy().sum("postings", "products").first()
    )
    assert total_products == 20 * 8_000
    assert num_slices == 1 and total_postings <= 2 * 8_000
