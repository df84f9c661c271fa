"""Iterative algorithms on the neighbor graph and the bipartite user-item graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from starcast.functions.scale import LIKE_THRESHOLD
from starcast.operators.ratings import PAIR_KEYS, distinct_pairs, create_single_pair
from starcast.plans.components import reduce_to_stars
from starcast.plans.iteration import iterate
from starcast.plans.joins import lookup, skew_join
from starcast.plans.ranking import top_n_per_group
from starcast.storage.scratch import materialize, materialize_result

DAMPING = 0.85


def find_mutual_components(users: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return each user's component_id (smallest member id) and component_size in the mutual k-NN graph."""
    mutual_edges = (
        neighbors.selectExpr(
            "greatest(user_id, neighbor_id) AS high",
            "least(user_id, neighbor_id) AS low",
        )
        .groupBy("high", "low")
        .count()
        .filter("count = 2")
    )
    star_edges = reduce_to_stars(mutual_edges.drop("count")).toDF(
        "user_id", "component_id"
    )
    sizes = star_edges.groupBy("component_id").agg(
        expr("count(*) + 1 AS component_size")
    )
    members = users.join(star_edges, "user_id", "left").selectExpr(
        "user_id", "ifnull(component_id, user_id) AS component_id"
    )
    return lookup(members, sizes, "component_id").fillna(1, "component_size")


def influence(
    users: DataFrame, neighbors: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute similarity-weighted PageRank over positive neighbors, scaled to a mean of 1.

    Users without neighbors (dangling nodes) distribute their rank uniformly. Similarity is symmetric,
    so they have no incoming edges either and all share one rank, computed on the driver.
    """
    return materialize_result(
        users.sparkSession, lambda: _page_rank(users, neighbors, iterations)
    )


def _page_rank(users: DataFrame, neighbors: DataFrame, iterations: int) -> DataFrame:
    weight_expr = "similarity / sum(similarity) OVER (PARTITION BY user_id) AS share"
    weighted_edges = materialize(
        neighbors.selectExpr(
            "user_id", "neighbor_id", weight_expr, "place = 1 AS is_first"
        )
    )
    connected_users = weighted_edges.filter("is_first").select("user_id")
    # Zero-weight self-loops keep users without incoming edges in the iteration state.
    edges = weighted_edges.drop("is_first").union(
        connected_users.selectExpr("user_id", "user_id", "0D")
    )

    isolated_fraction = 1 - connected_users.count() / max(users.count(), 1)
    base_ranks = [1.0]
    for _ in range(iterations):
        base_ranks.append(1 - DAMPING + DAMPING * isolated_fraction * base_ranks[-1])

    def update_ranks(ranks: DataFrame, iteration: int) -> DataFrame:
        new_rank = expr(
            f"{base_ranks[iteration + 1]}D + {DAMPING}D * sum(influence * share)"
        )
        return (
            edges.join(ranks, "user_id")
            .groupBy("neighbor_id")
            .agg(new_rank)
            .toDF(*ranks.columns)
        )

    result = iterate(
        connected_users.selectExpr("user_id", "1D AS influence"),
        update_ranks,
        iterations,
    )
    return (
        users.select("user_id")
        .join(result, "user_id", "left")
        .fillna(base_ranks[-1], "influence")
    )


def find_k_core(
    ratings: DataFrame, min_per_user: int = 20, min_per_item: int = 5
) -> DataFrame:
    """Return the users and items that remain after iteratively pruning those with too few ratings.

    Columns: entity, entity_id, pair_count (degree before pruning) and core_count (after). The pairs are
    materialized once; each iteration rewrites only the degrees, subtracting edges to newly pruned nodes.
    """
    node_keys = ["is_user", "entity_id"]
    edges = materialize(distinct_pairs(ratings)).selectExpr(
        "stack(2, true, user_id, item_id, false, item_id, user_id) AS (is_user, entity_id, other_id)"
    )
    degrees = edges.groupBy(*node_keys).agg(count("*").alias("pair_count"))
    degrees = materialize(degrees.withColumn("core_count", col("pair_count")))
    below_min_degree = expr(f"core_count < if(is_user, {min_per_user}, {min_per_item})")
    while not (pruned := degrees.filter(below_min_degree)).isEmpty():
        decrements = (
            skew_join(edges, pruned, node_keys, "left_semi")
            .groupBy(expr("NOT is_user AS is_user"), expr("other_id AS entity_id"))
            .agg(count("*").alias("lost"))
        )
        remaining = degrees.filter(~below_min_degree).join(
            decrements, node_keys, "left"
        )
        degrees = materialize(
            remaining.selectExpr(
                *node_keys, "pair_count", "core_count - ifnull(lost, 0) AS core_count"
            )
        )
    return degrees.selectExpr(
        "if(is_user, 'user', 'item') AS entity", "* EXCEPT (is_user)"
    )


def random_walk_recommendations(
    ratings: DataFrame, user_id: int, top_n: int = 10, steps: int = 20
) -> DataFrame:
    """Return a user's top unrated items, scored by a random walk with restart on the graph of likes.

    `ratings` must have one rating per user-item pair. Probability mass alternates between users and
    items, so the final item scores depend on only one side per step, and only that side is computed.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    is_seed_user = col("user_id") == user_id
    is_liked = col("rating") >= LIKE_THRESHOLD
    ratings = materialize(
        ratings.filter(is_liked | is_seed_user).select(*PAIR_KEYS, "rating")
    )
    edges = likes = ratings.filter(is_liked).select(*PAIR_KEYS)
    for key in PAIR_KEYS:
        transition_weights = likes.groupBy(key).agg(
            expr(f"{DAMPING}D / count(*) AS {key}_share")
        )
        edges = lookup(edges, transition_weights, key)
    edges = materialize(edges)

    def create_restart_vector(mass: float) -> DataFrame:
        return create_single_pair(ratings.sparkSession, user_id, None).select(
            "user_id", lit(mass).alias("mass")
        )

    def propagate(mass_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
        contributions = skew_join(edges, mass_df, source_col).selectExpr(
            target_col, f"mass * {source_col}_share AS mass"
        )
        if target_col == "user_id":
            contributions = contributions.union(create_restart_vector(1 - DAMPING))
        return contributions.groupBy(target_col).agg(F.sum("mass").alias("mass"))

    def propagate_two_hops(user_mass: DataFrame, _: int) -> DataFrame:
        return propagate(
            propagate(user_mass, "user_id", "item_id"), "item_id", "user_id"
        )

    user_mass = iterate(
        create_restart_vector(1.0 if steps % 2 else 1 - DAMPING),
        propagate_two_hops,
        (steps - 1) // 2,
        3,
    )
    item_mass = propagate(user_mass, "user_id", "item_id").join(
        ratings.filter(is_seed_user), "item_id", "left_anti"
    )
    scored = item_mass.select("item_id", F.round("mass", 12).alias("score")).filter(
        "score > 0"
    )
    return top_n_per_group(scored, [], [desc("score"), "item_id"], top_n).select(
        "place", "item_id", "score"
    )
