"""Sparse matrix multiplication, partitioned into tiles of bounded size.

Computing user similarities, or aggregating neighbors' ratings by item, multiplies two sparse
matrices. A join would shuffle one row per product, which is quadratic in each item's rater count.
This module shuffles the input matrices instead. Rows of the left matrix are partitioned into blocks
and columns of the right matrix into slices. A tile pairs one block with the part of one slice that
shares a key with it. Each task multiplies its tile and reduces the result locally, for example to
the top cells per row, so the products are never materialized as Spark rows.

A posting list is sent only to the blocks that look it up, so sparse data costs no more than the join
would. Rows that look up the same lists are co-located in a block, which keeps replication low. The
number of slices grows until every tile fits, so a hot key cannot overload a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, greatest, lit, struct
from pyspark.sql.types import StructType

from starcast.plans import tile_math
from starcast.plans.circles import (
    find_locality_clusters,
    compute_cluster_ranges,
    assign_balanced_partitions,
)
from starcast.plans.joins import broadcast_if_small, skew_join
from starcast.plans.parallel import task_slots
from starcast.storage.scratch import materialize

# Serialize the module with each task, so executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(tile_math)

_MIN_BLOCK_ENTRIES = 5_000
_MAX_PARTITIONS = 200_000
# Up to this many blocks, a right matrix that fits in one tile is cheaper to replicate than to route by key.
_MIN_ROUTED_BLOCKS = 16
# It is also replicated if that adds little to the row shuffle. Rows then stream in blocks this many times larger.
_MAX_BLOCK_SIZE_FACTOR = 4
# Cost of replicating a row entry, relative to replicating a posting.
_ROW_COPY_COST = 10
# Expected ratio of the largest block's load to the average.
_HEADROOM_FACTOR = 1.25
# Maximum number of times the minimum block count may be doubled.
_MAX_BLOCK_DOUBLINGS = 9
# Fraction of a full block that a worker loads at a time. Posting lists also target it if the extra cost is small.
_SMALL_TILE_FRACTION = 0.4
_COST_TOLERANCE_FACTOR = 1.15
_ENTRY_BYTES = 16
_PAGE_POSTINGS = 1_000
# Cap the number of waves, because each wave of blocks rereads all materialized posting lists.
_MAX_WAVES = 8


@dataclass(frozen=True)
class TileLimits:
    """Per-task memory and compute limits. They never affect results.

    A row has at most `row_entries` entries, a block about `block_entries` entries, and a tile about
    `postings` postings; the defaults keep a Python worker within about 1 GB. When every product must
    be computed, a tile has about `products` products. Lists of up to `long_list` postings are always scanned.
    """

    row_entries: int = 200_000
    block_entries: int = 4_000_000
    postings: int = 4_000_000
    products: float = 2e9
    long_list: int = 1_000

    def shortlisted(self) -> "TileLimits":
        """Return these limits without the product cap, for reducers that skip dominant lists."""
        return replace(self, products=math.inf)


@dataclass(frozen=True)
class Tiling:
    """Row blocks whose posting lists are split into the same number of slices. Both sides have a `block` column."""

    left: list[DataFrame]
    lists: DataFrame
    blocks: int
    slices: int
    limits: TileLimits


def pack(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Collect each group into one row with an aligned array per field. Callers must bound the group size."""
    grouped_df = df.groupBy(*keys).agg(
        expr(f"collect_list(struct({', '.join(fields)})) AS _list")
    )
    return grouped_df.selectExpr(
        *keys, *(f"_list.{field} AS {field}" for field in fields)
    )


def multiply(
    rows: DataFrame,
    postings: DataFrame,
    reducer: tile_math.Reducer,
    schema: str,
    *,
    entry_count: int,
    posting_count: int,
    limits: TileLimits,
    details: DataFrame | None = None,
    if_asked: str | None = None,
) -> tuple[DataFrame, int]:
    """Reduce every tile from `plan_tilings`; return the results and the maximum number of slices per row."""
    tilings = plan_tilings(
        rows, postings, entry_count, posting_count, limits, details, if_asked
    )
    results = (reduced(tiling, reducer, schema) for tiling in tilings)
    return reduce(DataFrame.union, results), max(tiling.slices for tiling in tilings)


def plan_tilings(
    rows: DataFrame,
    postings: DataFrame,
    entry_count: int,
    posting_count: int,
    limits: TileLimits,
    details: DataFrame | None = None,
    if_asked: str | None = None,
    in_waves: bool = False,
) -> list[Tiling]:
    """Partition a matrix product into a few tilings with disjoint rows.

    rows: the left matrix, as `id` with non-empty aligned arrays `key` and `value`.
    postings: the right matrix, as one `key`, `id`, `value` per entry.
    Extra columns on either side are passed through to the reducer. The counts are upper bounds on
    each side's entries. A row's cells are spread across all slices, identified by the `slice` column.

    Results hold their row's block in `circle`. Input rows that already have this column are
    co-located by it, which avoids recomputing locality clusters. Such rows may have `details`: extra
    columns keyed by `id` and `circle`, which are inner-joined within the tile so that wide rows are
    shuffled only once. If both also have a `page`, an id may have several rows, spread across all blocks.

    `if_asked` names a numeric posting column that is read only for entries flagged in the rows' aligned
    `asked` array. A block with no flagged entry for a list may receive zeros instead, which compress away.

    `in_waves` is for callers that process tilings sequentially and whose rows are expensive to replicate
    across slices. A large number of blocks is then split into several tilings, so that only some of the
    replicated posting lists are on disk at a time.
    """
    slots = task_slots(rows.sparkSession)
    num_blocks = _block_count(entry_count, limits.block_entries, slots)
    left_dfs = [rows] if details is None else [rows, details]

    num_large_blocks = _block_count(
        entry_count, _MAX_BLOCK_SIZE_FACTOR * limits.block_entries, slots
    )
    if posting_count <= limits.postings and (
        num_blocks <= _MIN_ROUTED_BLOCKS
        or num_large_blocks * posting_count <= 2 * entry_count
    ):
        num_blocks, num_slices = num_large_blocks, 1
        left_dfs = [
            df.drop("circle").selectExpr(
                "*", f"{_hash_bucket_expr(df, num_blocks)} AS block"
            )
            for df in left_dfs
        ]
        lists_df = _slice_posting_lists(postings, num_slices).selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        return [Tiling(left_dfs, lists_df, num_blocks, num_slices, limits)]
    return _plan_routed_tilings(
        left_dfs,
        postings,
        num_blocks,
        limits,
        0 if details is None else entry_count,
        if_asked,
        in_waves,
    )


def plan_dense_tiling(
    rows: DataFrame,
    postings: DataFrame,
    entry_count: int,
    posting_count: int,
    limits: TileLimits,
) -> Tiling:
    """Plan a tiling that pairs every row with all postings, which need no `key`. The smaller side is replicated more."""
    max_block_entries = _MAX_BLOCK_SIZE_FACTOR * limits.block_entries
    num_tasks = _block_count(
        entry_count + posting_count, max_block_entries, task_slots(rows.sparkSession)
    )
    balanced_slices = math.isqrt(num_tasks * posting_count // max(entry_count, 1))
    num_slices = max(
        math.ceil(posting_count / limits.postings), min(balanced_slices, num_tasks), 1
    )
    num_blocks = max(
        math.ceil(entry_count / max_block_entries), num_tasks // num_slices, 1
    )
    paged_df = postings.withColumn(
        "key", expr(f"pmod(xxhash64(id), {1 + posting_count // _PAGE_POSTINGS})")
    )
    lists_df = _slice_posting_lists(paged_df, num_slices).selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    return Tiling(
        [rows.selectExpr("*", f"{_hash_bucket_expr(rows, num_blocks)} AS block")],
        lists_df,
        num_blocks,
        num_slices,
        limits,
    )


def reduced(tiling: Tiling, reducer: tile_math.Reducer, schema: str) -> DataFrame:
    """Apply the reducer to every tile and return its output with the tile's `slice` and `circle`."""
    left_dfs = tiling.left
    num_blocks = tiling.blocks
    num_slices = tiling.slices
    limits = tiling.limits
    lists_df = tiling.lists.selectExpr(
        f"bigint(block) * {num_slices} + slice AS tile", "* EXCEPT (block, slice)"
    )
    tile_expr = f"explode(sequence(block * {num_slices}, (block + 1) * {num_slices} - 1)) AS tile"
    replicated_dfs = [df.selectExpr(tile_expr, "* EXCEPT (block)") for df in left_dfs]
    column_names = StructType.fromDDL(schema).names
    long_list = limits.long_list
    chunk_bytes = int(_SMALL_TILE_FRACTION * limits.block_entries * _ENTRY_BYTES)

    def split_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                batch["tile"].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tables = tile_math.chunk_tile_batches(batches, chunk_bytes)
        if (table := next(tables, None)) is not None:
            tile = tile_math.Tile(table, long_list, tables)
            del table
            pa.default_memory_pool().release_unused()
            for _ in tile.portions():
                yield from reducer(tile)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_id, tile_batches in groupby(
            split_by_tile(batches), lambda batch: batch["tile"][0].as_py()
        ):
            for result in tile_math.to_record_batches(
                reduce_tile(tile_batches), column_names
            ):
                result = result.append_column(
                    "slice", pa.repeat(tile_id % num_slices, result.num_rows)
                )
                yield result.append_column(
                    "circle", pa.repeat(tile_id // num_slices, result.num_rows)
                )
            pa.default_memory_pool().release_unused()

    tiles_df = _union_by_tile(
        replicated_dfs, lists_df, min(num_blocks * num_slices, _MAX_PARTITIONS)
    )
    return tiles_df.mapInArrow(
        reduce_partition, f"{schema}, slice bigint, circle bigint"
    )


def _block_count(entry_count: int, block_entries: int, slots: int) -> int:
    """Return a block count that fits all entries and fills every task slot, unless blocks would be too small."""
    num_waves = math.ceil(entry_count / block_entries / slots)
    return max(
        1,
        min(
            num_waves * slots,
            math.ceil(entry_count / min(_MIN_BLOCK_ENTRIES, block_entries)),
        ),
    )


def _union_by_tile(
    left_dfs: list[DataFrame], lists_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Union rows and posting lists, partitioned by tile with lists first and columns prefixed by row_ and list_.

    Missing array columns are padded with empty arrays, because Arrow's writer takes quadratic time on
    consecutive null arrays. Any real value exceeds the padding, so a row's parts are merged with max().
    """
    inputs = [*(("row", df) for df in left_dfs), ("list", lists_df)]
    dtypes = {
        (side, name): dtype for side, df in inputs for name, dtype in df.dtypes[1:]
    }

    def align_schema(df_side: str, df: DataFrame) -> DataFrame:
        columns = [
            f"int(tile % {num_partitions}) AS task",
            "tile",
            f"{df_side == 'row'} AS is_row",
        ]
        for (side, name), dtype in dtypes.items():
            padding = (
                f"CAST({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype})"
            )
            columns.append(
                f"{name if side == df_side and name in df.columns else padding} AS {side}_{name}"
            )
        return df.selectExpr(*columns)

    tiles_df = reduce(DataFrame.union, starmap(align_schema, inputs)).repartitionById(
        num_partitions, "task"
    )
    keys = [
        name
        for name in ("task", "tile", "is_row", "row_id", "row_page", "list_key")
        if name in tiles_df.columns
    ]
    if len(left_dfs) > 1:
        aggs = [
            expr(f"max({name}) AS {name}")
            for name in tiles_df.columns
            if name not in keys
        ]
        tiles_df = tiles_df.groupBy(*keys).agg(*aggs, expr("count(*) AS parts"))
        tiles_df = tiles_df.filter(f"NOT is_row OR parts = {len(left_dfs)}").drop(
            "parts"
        )
    return tiles_df.sortWithinPartitions(*keys[:4])


def _slice_posting_lists(postings: DataFrame, num_slices: int) -> DataFrame:
    sliced_df = postings.selectExpr(
        "*", f"pmod(xxhash64(id, 'slice'), {num_slices}) AS slice"
    )
    keys = ["key", "slice"]
    return pack(
        sliced_df, keys, [name for name in postings.columns if name not in keys]
    )


def _hash_bucket_expr(df: DataFrame, num_buckets: int) -> str:
    page_arg = ", page" if "page" in df.columns else ""
    return f"pmod(xxhash64(id{page_arg}, 'block'), {num_buckets})"


def _plan_routed_tilings(
    left_dfs: list[DataFrame],
    postings: DataFrame,
    min_blocks: int,
    limits: TileLimits,
    detail_count: int,
    if_asked: str | None,
    in_waves: bool,
) -> list[Tiling]:
    """Plan tilings that replicate each posting list once per block that looks it up.

    Rows are assigned to buckets (`seat`) by locality cluster, and a block is a contiguous range of
    buckets. If only a few blocks exceed the tile limits, such as one containing a shared account, only
    those are sliced, and the other rows are not replicated.
    """
    num_buckets = min_blocks << _MAX_BLOCK_DOUBLINGS
    left_dfs = _assign_buckets(
        [materialize(left_dfs[0]), *left_dfs[1:]], num_buckets, limits
    )
    if in_waves:
        left_dfs = [materialize(df) for df in left_dfs]
    entry_exprs = (
        ["inline(arrays_zip(key, asked))"]
        if if_asked
        else ["explode(key) AS key", "true AS asked"]
    )
    lookups_df = left_dfs[0].selectExpr("seat", *entry_exprs).groupBy("key", "seat")
    lookups_df = lookups_df.agg(expr("count(*) AS count"), expr("any(asked) AS asked"))
    lengths_df = materialize(
        postings.groupBy("key").agg(expr("double(count(*)) AS length"))
    )
    previous_bucket_expr = "lag(seat) OVER (PARTITION BY key ORDER BY seat) AS previous"
    lookups_df = materialize(
        lookups_df.join(lengths_df, "key").selectExpr("*", previous_bucket_expr)
    )
    num_blocks = _choose_block_count(lookups_df, num_buckets, limits, detail_count)
    oversized = _find_oversized_blocks(lookups_df, num_buckets // num_blocks, limits)
    while in_waves and oversized and num_blocks < num_buckets:
        oversized_after_split = _find_oversized_blocks(
            lookups_df, num_buckets // num_blocks // 2, limits
        )
        if len(oversized_after_split) >= len(oversized):
            break
        num_blocks, oversized = 2 * num_blocks, oversized_after_split
    wave_size = (
        _blocks_per_wave(num_blocks, task_slots(postings.sparkSession))
        if in_waves
        else num_blocks
    )

    block_col = expr(f"seat div {num_buckets // num_blocks} AS block")
    lookups_df = lookups_df.select(
        "*",
        block_col,
        expr(f"{_first_lookup_in_block_expr(num_buckets // num_blocks)} AS is_first"),
    )
    skewed_keys_df = lengths_df.filter(
        f"length * {num_blocks} > {limits.postings}"
    ).select("key")
    if if_asked:
        routes_df = materialize(
            lookups_df.groupBy("key", "block").agg(expr("any(asked) AS asked"))
        )
    else:
        routes_df = lookups_df.filter("is_first").select("key", "block")
    left_dfs = [df.select("*", block_col).drop("seat") for df in left_dfs]

    def replicate_lists(
        block_filter: Column, block_count: int, num_slices: int, store: bool = False
    ) -> DataFrame:
        lists_df = _replicate_posting_lists(
            postings,
            routes_df.filter(block_filter),
            skewed_keys_df,
            block_count,
            num_slices,
            store,
        )
        if not if_asked:
            return lists_df
        masked_values = expr(
            f"if(asked, {if_asked}, array_repeat(0D, size({if_asked})))"
        )
        return lists_df.withColumn(if_asked, masked_values).drop("asked")

    def plan_sliced(block_filter: Column, block_count: int) -> Tiling:
        num_slices = math.ceil(max(oversized.values()))
        return Tiling(
            [df.filter(block_filter) for df in left_dfs],
            replicate_lists(block_filter, block_count, num_slices),
            block_count,
            num_slices,
            limits,
        )

    def plan_unsliced(block_filter: Column) -> list[Tiling]:
        lists_df = replicate_lists(
            block_filter, num_blocks, 1, store=wave_size < num_blocks
        )
        row_dfs = [df.filter(block_filter) for df in left_dfs]
        if wave_size == num_blocks:
            return [Tiling(row_dfs, lists_df, num_blocks, 1, limits)]
        wave_filters = (
            expr(f"block div {wave_size} = {wave}")
            for wave in range(math.ceil(num_blocks / wave_size))
        )
        return [
            Tiling(
                [df.filter(in_wave) for df in row_dfs],
                lists_df.filter(in_wave),
                wave_size,
                1,
                limits,
            )
            for in_wave in wave_filters
        ]

    if not oversized:
        return plan_unsliced(lit(True))
    if 2 * len(oversized) > num_blocks:
        return [plan_sliced(lit(True), num_blocks)]
    is_oversized = col("block").isin(*oversized)
    return [*plan_unsliced(~is_oversized), plan_sliced(is_oversized, len(oversized))]


def _find_oversized_blocks(
    lookups_df: DataFrame, buckets_per_block: int, limits: TileLimits
) -> dict[int, float]:
    """Map each block that exceeds the tile limits to the number of tiles it would fill."""
    posting_count = expr(
        f"sum(if({_first_lookup_in_block_expr(buckets_per_block)}, length, 0))"
    )
    load = greatest(
        posting_count / limits.postings, expr("sum(length * count)") / limits.products
    )
    loads_df = lookups_df.groupBy(expr(f"seat div {buckets_per_block}")).agg(
        load.alias("load")
    )
    return dict(loads_df.filter("load > 1").collect())


def _blocks_per_wave(num_blocks: int, slots: int) -> int:
    """Return the wave size: two or more blocks per task slot, to limit time spent waiting on stragglers."""
    return min(num_blocks, slots * max(2, math.ceil(num_blocks / slots / _MAX_WAVES)))


def _replicate_posting_lists(
    postings: DataFrame,
    routes_df: DataFrame,
    skewed_keys_df: DataFrame,
    num_blocks: int,
    num_slices: int,
    store: bool,
) -> DataFrame:
    """Replicate the sliced posting lists to each `block` that their `key` is routed to.

    The task that packs a list also replicates it, so its postings are shuffled only once. With `store`,
    the list and its routes are materialized instead, and each downstream plan creates the replicas it needs.
    Lists of skewed keys are replicated in two stages via salting, so no single task writes all their replicas.
    """

    def replicate_unsalted(postings: DataFrame) -> DataFrame:
        routed_df = postings.join(routes_df, "key", "left_semi").repartition("key")
        lists_df = _slice_posting_lists(routed_df, num_slices).hint("merge")
        if not store:
            return lists_df.join(routes_df, "key")
        targets = collect_list(struct(*routes_df.drop("key").columns)).alias("targets")
        stored_df = materialize(
            lists_df.join(
                routes_df.repartition("key").groupBy("key").agg(targets), "key"
            )
        )
        return stored_df.selectExpr("* EXCEPT (targets)", "inline(targets)")

    if not (skewed_key_count := skewed_keys_df.count()):
        return replicate_unsalted(postings)
    skewed_keys_df = broadcast_if_small(skewed_keys_df, skewed_key_count)
    num_salts = math.ceil(math.sqrt(num_blocks))
    lists_df = _slice_posting_lists(
        skew_join(postings, skewed_keys_df, "key", "left_semi"), num_slices
    )
    salted_lists_df = lists_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS salt"
    ).hint("merge")
    salted_routes_df = skew_join(
        routes_df, skewed_keys_df, "key", "left_semi"
    ).selectExpr("*", f"block % {num_salts} AS salt")
    replicated_df = skew_join(salted_lists_df, salted_routes_df, ["key", "salt"]).drop(
        "salt"
    )
    return replicate_unsalted(
        skew_join(postings, skewed_keys_df, "key", "left_anti")
    ).unionByName(replicated_df)


def _assign_buckets(
    left_dfs: list[DataFrame], num_buckets: int, limits: TileLimits
) -> list[DataFrame]:
    """Assign rows to buckets by locality cluster. Unclustered inputs much smaller than a block are hash-bucketed."""
    rows = left_dfs[0]
    if "circle" in rows.columns:
        cluster_ranges = compute_cluster_ranges(rows.selectExpr("circle", "1 AS size"))
        bucket = expr(
            f"if(page > 0, {_hash_bucket_expr(rows, num_buckets)}, seat)"
            if "page" in rows.columns
            else "seat"
        )
        return [
            assign_balanced_partitions(df, cluster_ranges, num_buckets).withColumn(
                "seat", bucket
            )
            for df in left_dfs
        ]
    edges_df = rows.selectExpr("id", "explode(key) AS key")
    if edges_df.count() * _MIN_ROUTED_BLOCKS <= limits.block_entries:
        return [rows.selectExpr("*", f"{_hash_bucket_expr(rows, num_buckets)} AS seat")]
    clusters_df = find_locality_clusters(edges_df)
    return [
        assign_balanced_partitions(
            rows.hint("merge").join(clusters_df.drop("size"), "id"),
            compute_cluster_ranges(clusters_df),
            num_buckets,
        )
    ]


def _first_lookup_in_block_expr(buckets_per_block: int) -> str:
    return f"(previous IS NULL OR previous div {buckets_per_block} < seat div {buckets_per_block})"


def _choose_block_count(
    lookups_df: DataFrame, num_buckets: int, limits: TileLimits, detail_count: int
) -> int:
    """Choose the block count that minimizes shuffle volume, accepting slightly more if it yields small tiles.

    Dense data favors few blocks, whose rows share posting lists. Sparse data favors many blocks, whose
    lists fit in a single slice, so that rows need not be replicated.
    """
    candidates = [num_buckets >> shift for shift in range(_MAX_BLOCK_DOUBLINGS, -1, -1)]
    volume_exprs = (
        f"ifnull(sum(if({_first_lookup_in_block_expr(num_buckets // n)}, length, 0)), 0)"
        for n in candidates
    )
    entry_count, *volumes = lookups_df.selectExpr(
        "ifnull(sum(count), 0)", *volume_exprs
    ).first()
    load_factors = {
        n: _HEADROOM_FACTOR * volume / n / limits.postings
        for n, volume in zip(candidates, volumes)
    }
    row_cost = _ROW_COPY_COST * max(entry_count, detail_count)
    costs = {
        n: volume + row_cost * math.ceil(load_factors[n])
        for n, volume in zip(candidates, volumes)
    }
    cheapest = min(candidates, key=costs.get)
    within_tolerance = (
        n for n in candidates if costs[n] <= _COST_TOLERANCE_FACTOR * costs[cheapest]
    )
    return next(
        (n for n in within_tolerance if load_factors[n] <= _SMALL_TILE_FRACTION),
        cheapest,
    )
