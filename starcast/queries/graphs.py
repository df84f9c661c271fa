"""Graph analytics queries on the user neighbor graph and the user-item rating graph."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import graph
from starcast.operators.neighbors import find_positive_neighbors
from starcast.queries import inputs
from starcast.sources.sheets import SHEET_USER_ID


def neighbor_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the connected components of the mutual k-nearest-neighbor graph of users."""
    matrix = inputs.matrix(spark, data_dir)
    return graph.find_mutual_components(
        matrix.users, find_positive_neighbors(matrix, k)
    )


def neighbor_influence(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Score each user's direct and indirect influence on predictions with PageRank on the neighbor graph."""
    matrix = inputs.matrix(spark, data_dir)
    return graph.influence(matrix.users, find_positive_neighbors(matrix, k))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's k-core: users and movies connected densely enough for reliable similarities."""
    return graph.find_k_core(inputs.train(spark, data_dir))


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies to the personal sheet's user using a random walk with restart over liked movies."""
    return graph.random_walk_recommendations(
        inputs.load_current_with_personal(spark, data_dir), SHEET_USER_ID
    )
