"""K-nearest-neighbor search over users.

For each user, all other users are ranked by descending similarity and then by id. Users with no items
in common have similarity 0 and so rank ahead of those with negative similarity. Neighbor lists store only
nonzero neighbors, but track the number of zero-similarity users to rank negative neighbors correctly.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from starcast.operators import reducers
from starcast.operators.hits import select_hot_items, split_off_hot_items
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import (
    COSINE,
    JACCARD,
    USER_PAIR_KEYS,
    to_entries,
    to_postings,
    compare_by_join,
    compute_overlaps,
    build_search_tiles,
    split_heavy_users,
)
from starcast.plans.joins import lookup, skew_join
from starcast.plans.parallel import run_concurrently
from starcast.plans.ranking import explode_range, add_global_row_number, top_n_per_group
from starcast.plans.tile_math import Reducer
from starcast.plans.tiles import Tiling, reduced
from starcast.storage.scratch import materialize, materialize_result

CONTRIBUTORS_SCHEMA = "user_id bigint, item_id bigint, neighbor_id bigint, place int, similarity double, deviation double, rank bigint"

_DEVIATIONS_SCHEMA = "user_id bigint, item_id bigint, item_devs array<double>"
_PARTIAL_LISTS_SCHEMA = (
    "user_id bigint, neighbor_ids array<bigint>, similarities array<double>,"
    " positive_count bigint, nonzero_count bigint, lowered_count bigint"
)
# Maximum number of partial lists merged per user in one aggregation step.
_MERGE_FAN_IN = 128
# Number of hot item candidates kept beyond k, in case other items lower some of their similarities.
_EXTRA_CANDIDATES = 20


def build_neighbor_lists(
    matrix: RatingMatrix,
    k: int,
    similarity: str = COSINE,
    users: DataFrame | None = None,
    external_matrix: RatingMatrix | None = None,
    offered: DataFrame | None = None,
) -> DataFrame:
    """Return the nonzero neighbors among the k nearest, as one row per user who has any.

    Columns: user_id, the parallel arrays neighbor_ids and similarities (most similar first), and
    zero_count, the number of users with similarity 0, which is exact when fewer than k are positive.
    Users with the same `circle` were searched together; keeping them colocated reduces later shuffles.

    `users` restricts the search to those query users. If `external_matrix` is given, the query users
    come from it instead; they are not part of `matrix` and are never each other's neighbors. `offered`
    restricts the candidate side to a subset of the matrix's cells and treats the rest as unrated.
    """
    validate_search_params(k, similarity)
    query_matrix = external_matrix or matrix
    filter_sql = _contributing_filter_sql(similarity)
    candidates = (matrix.cells if offered is None else offered).filter(filter_sql)
    light_cells, heavy_cells = split_heavy_users(
        query_matrix, query_matrix.cells_of(users).filter(filter_sql)
    )
    entries, postings = to_entries(light_cells, similarity), to_postings(
        candidates, similarity
    )

    def search(
        entries: DataFrame,
        entry_count: int,
        postings: DataFrame,
        hot_items: Sequence[int] = (),
    ) -> DataFrame:
        reducer = partial(
            reducers.nearest_users, jaccard=similarity == JACCARD, k=k, hits=hot_items
        )
        tilings = build_search_tiles(matrix, entries, postings, entry_count)
        return reduce(
            DataFrame.unionByName,
            (_build_lists_from_tiles(tiling, reducer, k) for tiling in tilings),
        )

    if hot_items := select_hot_items(matrix):
        # Every pruned rater has k + _EXTRA_CANDIDATES candidates ranked ahead of them, so a list is exact unless it
        # is short or all the extra candidates were demoted. Only those users are retried with the full postings.
        pruned_postings = split_off_hot_items(
            postings, hot_items, k + _EXTRA_CANDIDATES
        )
        lists = materialize(
            search(
                entries, query_matrix.summary.rating_count, pruned_postings, hot_items
            )
        )
        exact_users = lists.filter(
            f"positive_count >= {k} AND lowered_count < {_EXTRA_CANDIDATES}"
        ).select("user_id")
        retry_users = materialize(
            entries.filter(col("key").isin(hot_items))
            .select("id")
            .subtract(exact_users)
        )
        entries = skew_join(entries, retry_users, "id", "left_semi")
        if entry_count := entries.count():
            lists = lists.join(retry_users.toDF("user_id"), "user_id", "left_anti")
            lists = lists.unionByName(search(entries, entry_count, postings))
    else:
        lists = search(entries, query_matrix.summary.rating_count, postings)
    if heavy_cells is not None:
        lists = lists.unionByName(
            _build_lists_by_join(matrix, heavy_cells, candidates, similarity, k)
        )
    return _truncate_to_top_k(
        lists, k, matrix.summary.user_count - (external_matrix is None)
    )


def search_for_pairs(
    matrix: RatingMatrix,
    pairs: DataFrame,
    k: int,
    similarity: str,
    ks: Sequence[int] = (),
) -> tuple[DataFrame | None, DataFrame | None]:
    """Search distinct pairs, returning the contributors found in-tile and the remaining users' neighbor lists.

    Contributors follow `CONTRIBUTORS_SCHEMA`. A queried item's ratings are sent to the tile that searches
    for the user's neighbors, so the list is consumed in place and never stored or shuffled. Only users
    whose search does not fit in one tile need a neighbor list.

    If `ks` is given, the tile also aggregates each pair's contributors into item_devs: the weighted deviation
    for each neighborhood size, or null. These rows are small, so they are materialized one wave of tiles at a time.
    """
    pairs = materialize(
        skew_join(pairs, matrix.users.select("user_id", "item_count"), "user_id")
    )
    query_users = materialize(
        pairs.groupBy("user_id").agg(expr("count(*) + max(item_count) AS entries"))
    )
    is_light = col("entries") <= matrix.limits.row_entries
    entry_count, heavy_count = query_users.agg(
        F.sum("entries"), count_if(~is_light)
    ).first()
    contributing_cells = matrix.cells.filter(_contributing_filter_sql(similarity))
    result_dfs = []
    list_dfs = []

    def filter_by_query_users(df: DataFrame, condition: Column) -> DataFrame:
        return skew_join(
            df, query_users.filter(condition).select("user_id"), "user_id", "left_semi"
        )

    query_cells = pairs.selectExpr(
        "user_id", "item_id", "item_count", "0D AS weight", "true AS asked"
    )
    cells = (
        contributing_cells.withColumn("asked", lit(False))
        .select(*query_cells.columns)
        .union(query_cells)
    )
    entries = to_entries(filter_by_query_users(cells, is_light), similarity, "asked")
    postings = to_postings(matrix.cells, similarity, "deviation")
    options = {"jaccard": similarity == JACCARD, "k": k}
    other_user_count = matrix.summary.user_count - 1
    tilings = build_search_tiles(
        matrix, entries, postings, entry_count or 0, in_waves=bool(ks)
    )
    for tiling in tilings:
        if tiling.slices > 1:
            list_dfs.append(
                _build_lists_from_tiles(
                    tiling, partial(reducers.nearest_to_askers, **options), k
                )
            )
        elif ks:
            deviations = reduced(
                tiling,
                partial(
                    reducers.nearest_deviations,
                    others=other_user_count,
                    ks=ks,
                    **options,
                ),
                _DEVIATIONS_SCHEMA,
            )
            deviations = deviations.selectExpr(
                "user_id",
                "item_id",
                "transform(item_devs, dev -> nanvl(dev, null)) AS item_devs",
            )
            result_dfs.append(
                materialize(deviations) if len(tilings) > 1 else deviations
            )
        else:
            reducer = partial(
                reducers.nearest_raters, others=other_user_count, **options
            )
            result_dfs.append(
                reduced(tiling, reducer, CONTRIBUTORS_SCHEMA).drop("slice", "circle")
            )
    if heavy_count:
        list_dfs.append(
            _build_lists_by_join(
                matrix,
                filter_by_query_users(contributing_cells, ~is_light),
                contributing_cells,
                similarity,
                k,
            )
        )
    return (
        reduce(DataFrame.union, result_dfs) if result_dfs else None,
        (
            _truncate_to_top_k(
                reduce(DataFrame.unionByName, list_dfs), k, other_user_count
            )
            if list_dfs
            else None
        ),
    )


def validate_search_params(k: int, similarity: str) -> None:
    """Raise ValueError if `k` is less than 1 or the similarity metric is unsupported."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if similarity not in (COSINE, JACCARD):
        raise ValueError(
            f"similarity must be {COSINE!r} or {JACCARD!r}, not {similarity!r}"
        )


def _contributing_filter_sql(similarity: str) -> str:
    return "weight != 0" if similarity == COSINE else "true"


def _build_lists_by_join(
    matrix: RatingMatrix,
    heavy_cells: DataFrame,
    candidates: DataFrame,
    similarity: str,
    k: int,
) -> DataFrame:
    num_slices = max(matrix.summary.user_count, 2)
    singleton_lists = compare_by_join(heavy_cells, candidates, similarity).selectExpr(
        "user_id",
        "array(other_user_id) AS neighbor_ids",
        "array(similarity) AS similarities",
        "if(similarity > 0, 1L, 0L) AS positive_count",
        "1L AS nonzero_count",
        "0L AS lowered_count",
        f"pmod(xxhash64(other_user_id), {num_slices}) AS slice",
        "0L AS circle",
    )
    return _merge_partial_lists(singleton_lists, num_slices, k)


def _truncate_to_top_k(lists: DataFrame, k: int, others: int) -> DataFrame:
    """Truncate merged lists to the top k ranks, counting zero-similarity users among the `others` candidates."""
    length_sql = f"int(least({k}, greatest(positive_count, {k} - zero_count)))"
    return lists.filter("nonzero_count > 0").selectExpr(
        "user_id",
        f"{others} - nonzero_count AS zero_count",
        f"slice(neighbor_ids, 1, {length_sql}) AS neighbor_ids",
        f"slice(similarities, 1, {length_sql}) AS similarities",
        "circle",
    )


def _build_lists_from_tiles(tiling: Tiling, reducer: Reducer, k: int) -> DataFrame:
    return _merge_partial_lists(
        reduced(tiling, reducer, _PARTIAL_LISTS_SCHEMA), tiling.slices, k
    )


def _merge_partial_lists(lists: DataFrame, num_slices: int, k: int) -> DataFrame:
    """Merge each user's partial lists by tree aggregation, so no group exceeds _MERGE_FAN_IN lists."""
    entries_sql = "arrays_zip(transform(similarities, s -> -s), neighbor_ids)"
    top_k_sql = f"slice(sort_array(flatten(collect_list({entries_sql}))), 1, {k})"
    while num_slices > 1:
        num_slices = math.ceil(num_slices / _MERGE_FAN_IN)
        lists = (
            lists.groupBy("user_id", expr(f"slice div {_MERGE_FAN_IN} AS slice"))
            .agg(
                expr(f"{top_k_sql} AS best"),
                expr("sum(positive_count) AS positive_count"),
                expr("sum(nonzero_count) AS nonzero_count"),
                expr("sum(lowered_count) AS lowered_count"),
                expr("min(circle) AS circle"),
            )
            .selectExpr(
                "* EXCEPT (best)",
                "best.neighbor_ids AS neighbor_ids",
                "transform(best, entry -> -entry.`0`) AS similarities",
            )
        )
    return lists


def explode_neighbor_lists(lists: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode neighbor lists into rows of user_id, neighbor_id, place, similarity and any `extra_exprs`."""
    return lists.selectExpr(
        "*", "posexplode(neighbor_ids) AS (index, neighbor_id)"
    ).selectExpr("user_id", "neighbor_id", *neighbor_fields_sql("index"), *extra_exprs)


def neighbor_fields_sql(index: str) -> tuple[str, str]:
    """Return SQL expressions for the place and similarity of the neighbor at a zero-based list index."""
    return (
        f"int({index} + 1 + if(similarities[{index}] < 0, zero_count, 0)) AS place",
        f"similarities[{index}] AS similarity",
    )


def find_positive_neighbors(matrix: RatingMatrix, k: int) -> DataFrame:
    """Return up to k nearest neighbors per user with positive cosine similarity, one row each.

    The search's intermediate tables are dropped.
    """
    lists = materialize_result(
        matrix.cells.sparkSession, lambda: build_neighbor_lists(matrix, k)
    )
    return explode_neighbor_lists(lists).filter("similarity > 0")


def build_full_neighborhoods(
    matrix: RatingMatrix, k: int, similarity: str = COSINE
) -> DataFrame:
    """Return rows like `explode_neighbor_lists`, padded with zero-similarity users to fill every rank.

    Padding uses the smallest ids other than the user's own and those with nonzero similarity, so
    only a bounded prefix of the sorted user list needs to be checked.
    """
    lists, (indexed_users, user_count) = run_concurrently(
        matrix.cells.sparkSession,
        lambda: materialize(build_neighbor_lists(matrix, k, similarity)),
        lambda: add_global_row_number(
            matrix.users.selectExpr("user_id AS other_user_id"), "other_user_id"
        ),
    )
    users_to_pad = (
        matrix.users.join(lists, "user_id", "left")
        .selectExpr(
            "user_id",
            "ifnull(array_size(filter(similarities, s -> s > 0)), 0) AS positives",
            f"ifnull({user_count} - 1 - zero_count, 0) AS partners",
        )
        .filter(f"positives < {k}")
    )
    positions = explode_range(
        users_to_pad, "1", f"least({k} + 1 + partners, {user_count})"
    )
    candidates = materialize(
        skew_join(positions, indexed_users, "position").filter(
            "user_id != other_user_id"
        )
    )
    nonzero_pairs = compute_overlaps(matrix, candidates.filter("partners > 0")).filter(
        f"{similarity} != 0"
    )
    zero_pairs = candidates.join(nonzero_pairs, USER_PAIR_KEYS, "left_anti")
    padding = top_n_per_group(zero_pairs, ["user_id"], ["other_user_id"], k).selectExpr(
        "user_id",
        "other_user_id AS neighbor_id",
        "place + positives AS place",
        "0D AS similarity",
    )
    return explode_neighbor_lists(lists).unionByName(padding.filter(f"place <= {k}"))


def add_common_items(matrix: RatingMatrix, jaccard_neighbors: DataFrame) -> DataFrame:
    """Add common_items, the intersection size derived from the Jaccard similarity and the two set sizes."""
    sizes = matrix.users.selectExpr("user_id", "item_count AS size")
    with_sizes = lookup(jaccard_neighbors, sizes, "user_id")
    with_sizes = lookup(
        with_sizes, sizes.toDF("neighbor_id", "other_size"), "neighbor_id"
    )
    common_items_sql = "bigint(rint((size + other_size) * similarity / (1 + similarity))) AS common_items"
    return with_sizes.selectExpr(*jaccard_neighbors.columns, common_items_sql)


def add_neighborhood_weights(neighbors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add forward_sim and backward_sim: the weight of each user of a pair in the other's neighborhood.

    A user who is not among the other's neighbors has weight 0, so the two values can differ.
    """
    weights = neighbors.select("user_id", "neighbor_id", "similarity")
    with_weights = lookup(
        pairs, weights.toDF(*USER_PAIR_KEYS, "forward_sim"), USER_PAIR_KEYS
    )
    with_weights = lookup(
        with_weights,
        weights.toDF(*reversed(USER_PAIR_KEYS), "backward_sim"),
        USER_PAIR_KEYS,
    )
    return with_weights.fillna(0.0, ["forward_sim", "backward_sim"])
