"""Cluster users into segments with similar preferences."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx

from starcast.operators.matrix import RatingMatrix
from starcast.plans.iteration import iterate
from starcast.plans.joins import skew_join
from starcast.storage.scratch import materialize

# Tiny per-user offset that breaks ties, so a median split can separate users with identical embeddings.
_JITTER_SQL = "xxhash64(user_id, cluster_id) / pow(2, 83)"


def segment_users(
    matrix: RatingMatrix, depth: int = 3, dimensions: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each user a cluster_id from 2**depth segments of nearly equal size.

    Users are embedded in a low-dimensional space, and each segment is recursively bisected at the
    median of its first principal component. Unlike k-means, this avoids empty or oversized clusters,
    which matters when segments are used to narrow a search.
    """
    embedding_cols = [f"axis_{index}" for index in range(dimensions)]
    users = materialize(
        _embed_users(matrix, embedding_cols, seed).withColumn("cluster_id", lit(0))
    )
    for _ in range(depth if matrix.summary.user_count else 0):
        users = _bisect_clusters(users, embedding_cols)
    return users.select("user_id", "cluster_id")


def _embed_users(
    matrix: RatingMatrix, embedding_cols: list[str], seed: int
) -> DataFrame:
    """Embed users by multiplying random vectors twice by the cosine similarity matrix, then L2-normalizing.

    The similarity matrix is the weight matrix times its transpose, so it is applied as a user-to-item
    and an item-to-user product and never materialized.
    """
    weights = matrix.cells.select("user_id", "item_id", "weight")

    def propagate(embeddings: DataFrame, join_key: str, group_key: str) -> DataFrame:
        weighted_sums = (
            expr(f"sum(weight * {col}) AS {col}") for col in embedding_cols
        )
        return (
            skew_join(weights, embeddings, join_key)
            .groupBy(group_key)
            .agg(*weighted_sums)
        )

    def multiply_by_similarity(users: DataFrame, _: int) -> DataFrame:
        return propagate(propagate(users, "user_id", "item_id"), "item_id", "user_id")

    random_init_exprs = (
        f"xxhash64(user_id, {seed}, '{col}') / pow(2, 63) AS {col}"
        for col in embedding_cols
    )
    users = iterate(
        matrix.users.selectExpr("user_id", *random_init_exprs),
        multiply_by_similarity,
        2,
    )
    norm_sql = f"sqrt({' + '.join(f'{col} * {col}' for col in embedding_cols)})"
    return users.selectExpr(
        "user_id",
        *(
            f"ifnull(try_divide({col}, {norm_sql}), 0D) AS {col}"
            for col in embedding_cols
        ),
    )


def _bisect_clusters(users: DataFrame, embedding_cols: list[str]) -> DataFrame:
    lower_triangle = np.tril_indices(len(embedding_cols))
    moments = [f"sum({col})" for col in embedding_cols] + [
        f"sum({embedding_cols[i]} * {embedding_cols[j]})"
        for i, j in zip(*lower_triangle)
    ]
    cluster_stats = users.groupBy("cluster_id").agg(
        count("*"), expr(f"array({', '.join(moments)})")
    )
    projections = {}
    for cluster_id, size, sums in cluster_stats.collect():
        centroid, second_moments = np.split(
            np.array(sums) / size, [len(embedding_cols)]
        )
        covariance = -np.outer(centroid, centroid)
        covariance[lower_triangle] += second_moments
        principal_axis = np.linalg.eigh(covariance)[1][:, -1]
        principal_axis *= np.sign(principal_axis[np.abs(principal_axis).argmax()])
        projections[cluster_id] = " + ".join(
            f"{coef!r}D * {col}"
            for coef, col in zip(principal_axis.tolist(), embedding_cols)
        )

    users = users.withColumn(
        "height", expr(f"{_case_by_cluster_sql(projections)} + {_JITTER_SQL}")
    )
    medians = (
        users.groupBy("cluster_id").agg(percentile_approx("height", 0.5)).collect()
    )
    median_sql = _case_by_cluster_sql(
        {cluster_id: f"{value!r}D" for cluster_id, value in medians}
    )
    return users.withColumn(
        "cluster_id", expr(f"2 * cluster_id + int(height > {median_sql})")
    )


def _case_by_cluster_sql(sql_by_cluster: dict[int, str]) -> str:
    return f"CASE cluster_id {' '.join(f'WHEN {cluster_id} THEN {sql}' for cluster_id, sql in sql_by_cluster.items())} END"
