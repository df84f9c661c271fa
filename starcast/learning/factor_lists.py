"""Exact top-N recommendations from a factor model, without scoring the whole catalog.

An item's contribution to a score is at most its bias plus the product of the item and user factor norms.
The catalog is partitioned into a grid of regions by bias and norm. A first pass searches the outer regions
(high bias and norm) and resolves every user whose top N all exceed the inner regions' upper bound. Only the
remaining users are scored against the full catalog. Norm-based pruning follows Teflioudi et al., "LEMP: Fast
Retrieval of Large Entries in a Matrix Product".
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starcast.functions.numeric import ROUNDING_STEP
from starcast.learning.factors import FactorModel
from starcast.operators.ratings import PAIR_KEYS
from starcast.operators.recommend import best_scored
from starcast.operators.reducers import highest_scores
from starcast.plans.joins import broadcast_if_small
from starcast.plans.tiles import TileLimits, plan_dense_tiling, pack, reduced
from starcast.storage.scratch import materialize

# Number of regions along each grid axis.
_GRID_SIZE = 16
# Fraction of the catalog searched in the first pass, capped at what fits in one tile.
_OUTER_FRACTION = 1 / 6


def recommend_by_factors(
    model: FactorModel,
    rated: DataFrame,
    top_n: int = 10,
    limits: TileLimits = TileLimits(),
) -> DataFrame:
    """Return each user's `top_n` highest-scoring items, excluding the `rated` pairs the model was trained on."""
    factor_indices = range(1, model.settings.rank + 1)
    factor_exprs = [f"terms[{j}] AS factor_{j}" for j in factor_indices]
    norm_sql = f"sqrt({' + '.join(['0D', *(f'terms[{j}] * terms[{j}]' for j in factor_indices)])}) AS length"
    items, regions = _partition_into_regions(
        model.items.selectExpr(
            "item_id AS id", "terms[0] AS value", norm_sql, *factor_exprs
        )
    )
    base_sql = f"{model.global_avg or 0.0!r}D + terms[0] AS base"
    users, rated = model.users.selectExpr(
        "user_id", "rating_count", base_sql, norm_sql, *factor_exprs
    ), rated.select(*PAIR_KEYS)
    search = partial(
        _top_unrated_items, rank=model.settings.rank, top_n=top_n, limits=limits
    )

    cumulative_sizes = [0, *accumulate(region.size for region in regions)]
    outer_count = sum(
        size <= min(_OUTER_FRACTION * cumulative_sizes[-1], limits.postings)
        for size in cumulative_sizes[1:]
    )
    no_cutoff = lit(float("-inf"))
    if not outer_count:
        return search(
            users.withColumn("cutoff", no_cutoff), rated, items, cumulative_sizes[-1]
        )

    outer_items = items.filter(
        col("key").isin([region.key for region in regions[:outer_count]])
    )
    outer_rated = rated.join(
        broadcast_if_small(
            outer_items.selectExpr("id AS item_id"), cumulative_sizes[outer_count]
        ),
        "item_id",
        "left_semi",
    )
    upper_bounds_sql = ", ".join(
        f"{region.bias!r}D + length * {region.length!r}D"
        for region in regions[outer_count:]
    )
    cutoff = expr(f"base + array_max(array({upper_bounds_sql}))") + 2 * ROUNDING_STEP
    first_pass_df = materialize(
        search(
            users.withColumn("cutoff", cutoff),
            outer_rated,
            outer_items,
            cumulative_sizes[outer_count],
        )
    )

    unresolved_users = materialize(
        users.select("user_id").join(
            first_pass_df.filter(f"place = {top_n}"), "user_id", "left_anti"
        )
    )
    if not (unresolved_count := unresolved_users.count()):
        return first_pass_df
    unresolved_users = broadcast_if_small(unresolved_users, unresolved_count)
    users, rated = (
        df.join(unresolved_users, "user_id", "left_semi") for df in (users, rated)
    )
    second_pass_df = search(
        users.withColumn("cutoff", no_cutoff), rated, items, cumulative_sizes[-1]
    )
    return first_pass_df.join(unresolved_users, "user_id", "left_anti").unionByName(
        second_pass_df
    )


def _top_unrated_items(
    users: DataFrame,
    rated: DataFrame,
    items: DataFrame,
    item_count: int,
    rank: int,
    top_n: int,
    limits: TileLimits,
) -> DataFrame:
    """Return each user's `top_n` unrated items that score at least the user's `cutoff`.

    Rated item ids are packed into the user's row, so each tile can exclude them and return at most `top_n`
    items. For heavy users whose ratings do not fit in a row, tiles return `rating_count` extra items and
    an anti join removes the rated ones.
    """
    fits_in_row_sql = f"rating_count <= {limits.row_entries}"
    entry_count_sql = (
        f"ifnull(sum(if({fits_in_row_sql}, rating_count, 0) + {top_n}), 0)"
    )
    entry_count, heavy_count = users.selectExpr(
        entry_count_sql, f"count_if(NOT {fits_in_row_sql})"
    ).first()
    heavy_users = broadcast_if_small(
        users.filter(f"NOT {fits_in_row_sql}").select("user_id"), heavy_count
    )
    exclusions = (
        rated.join(heavy_users, "user_id", "left_anti") if heavy_count else rated
    )
    exclusions = pack(
        exclusions.dropna().repartition("user_id"), ["user_id"], ["item_id"]
    ).hint("merge")
    user_rows = users.join(exclusions, "user_id", "left").selectExpr(
        "user_id AS id",
        f"{top_n} + if({fits_in_row_sql}, 0, rating_count) AS wanted",
        "ifnull(item_id, array(0L)) AS key",
        "array_repeat(item_id IS NOT NULL, array_size(key)) AS value",
        "* EXCEPT (user_id, item_id, rating_count, length)",
    )
    tiling = plan_dense_tiling(
        user_rows, items.drop("length"), entry_count, item_count, limits
    )
    scored = reduced(
        tiling,
        partial(highest_scores, rank=rank),
        "user_id bigint, item_id bigint, score double",
    )
    if heavy_count:
        scored = scored.join(
            rated.join(heavy_users, "user_id", "left_semi"), PAIR_KEYS, "left_anti"
        )
    return best_scored(scored, top_n)


def _partition_into_regions(items: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return the items with their region as `key`, and up to _GRID_SIZE**2 regions, outermost first.

    Each region has a key, size, maximum bias and maximum norm (`length`). Regions are sorted by the
    number of items in regions at least as high on both grid axes.
    """
    maxima = items.selectExpr(
        "ifnull(max(abs(value)), 0) AS bias", "ifnull(max(length), 0) AS length"
    ).first()
    bias_bucket = f"floor({_GRID_SIZE // 2} * value / {maxima.bias + ROUNDING_STEP!r}D)"
    norm_bucket = f"floor({_GRID_SIZE} * length / {maxima.length + ROUNDING_STEP!r}D)"
    items = items.withColumn(
        "key", expr(f"{bias_bucket} * {_GRID_SIZE} + {norm_bucket}")
    )
    aggregates = (
        F.max("value").alias("bias"),
        F.max("length").alias("length"),
        count("*").alias("size"),
    )
    regions = items.groupBy("key").agg(*aggregates).collect()

    def count_dominating_items(region: Row) -> int:
        return sum(
            other.size
            for other in regions
            if other.key >= region.key
            and other.key % _GRID_SIZE >= region.key % _GRID_SIZE
        )

    return items, sorted(sorted(regions), key=count_dominating_items)
