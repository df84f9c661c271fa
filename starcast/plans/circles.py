"""Locality clustering of ids that share keys, such as users who watch the same movies.

Partition assignment never changes a result, but it determines how often a movie's data is replicated:
to every task if users are partitioned randomly, to only a few if clusters are co-located. Ratings without
such structure form one large cluster, which is partitioned randomly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starcast.plans.joins import skew_join
from starcast.storage.scratch import materialize

_NUM_CLUSTERS = 2**16
_NUM_ANCHORS = 16
_VOTING_ROUNDS = 2


def find_locality_clusters(edges: DataFrame) -> DataFrame:
    """Cluster (`id`, `key`) edges, returning each `id` with its edge count in `size` and its cluster in `circle`.

    A MinHash sketch summarizes each id's keys. An id starts in the cluster of the most frequent key in
    its sketch. Label propagation then alternates between keys and ids, each adopting the most common
    cluster among its neighbors.
    """
    min_hash_exprs = ", ".join(
        f"min(if(key & {_NUM_ANCHORS - 1} = {bucket}, key, null))"
        for bucket in range(_NUM_ANCHORS)
    )
    hashes_by_id = edges.selectExpr("id", "hash(key) AS key").groupBy("id")
    sketches = materialize(
        hashes_by_id.agg(
            expr("count(*) AS size"), expr(f"array({min_hash_exprs}) AS anchors")
        )
    )
    anchors = sketches.selectExpr("id", "explode(anchors) AS key").dropna(subset="key")

    def select_top_cluster(vote_counts: DataFrame, group_col: str) -> DataFrame:
        return vote_counts.groupBy(group_col).agg(
            expr(f"max(count * {_NUM_CLUSTERS} + circle) % {_NUM_CLUSTERS} AS circle")
        )

    seeds = (
        anchors.groupBy("key")
        .count()
        .selectExpr("*", f"pmod(xxhash64(key), {_NUM_CLUSTERS}) AS circle")
    )
    clusters = select_top_cluster(skew_join(anchors, seeds, "key"), "id")
    for join_key, group_col in [("id", "key"), ("key", "id")] * _VOTING_ROUNDS:
        clusters = select_top_cluster(
            skew_join(anchors, clusters, join_key).groupBy(group_col, "circle").count(),
            group_col,
        )
    return materialize(skew_join(sketches.drop("anchors"), clusters, "id"))


def compute_cluster_ranges(members: DataFrame) -> DataFrame:
    """Assign each cluster a subrange of [0, 1] proportional to the total `size` of its members."""
    cluster_sizes = members.groupBy("circle").agg(expr("sum(size) AS size"))
    start_expr = (
        "(sum(size) OVER (ORDER BY circle) - size) / sum(size) OVER () AS _start"
    )
    return materialize(
        cluster_sizes.selectExpr(
            "circle", start_expr, "size / sum(size) OVER () AS _share"
        )
    )


def assign_balanced_partitions(
    members: DataFrame, cluster_ranges: DataFrame, num_partitions: int
) -> DataFrame:
    """Replace each id's cluster with an evenly loaded partition in `seat`. A cluster's partitions are contiguous."""
    position_expr = f"_start + _share * pmod(xxhash64(id, 'seat'), {2**30}) / {2**30}"
    partition_id = expr(
        f"int(least(floor(({position_expr}) * {num_partitions}), {num_partitions - 1}))"
    )
    return (
        members.join(broadcast(cluster_ranges), "circle")
        .withColumn("seat", partition_id)
        .drop(*cluster_ranges.columns)
    )
