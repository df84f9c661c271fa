"""Distributed connected components, for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starcast.plans.joins import lookup
from starcast.storage.scratch import materialize


def reduce_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite (high, low) edges until each node points directly to the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", so a long chain takes a logarithmic number of passes.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
        edges = lookup(edges, parents, "low").selectExpr(
            "high", "ifnull(parent, low) AS low"
        )
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        edges = lookup(edges, parents, "high").selectExpr(
            "if(low = parent, high, low) AS high", "parent AS low"
        )
        edges = materialize(edges.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
