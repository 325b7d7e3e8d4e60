"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flagfall.operators.joins import join_summary
from flagfall.sources.workspace import IterationCheckpointer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another node with the minimum node id of its ``component``.

    ``edges_df`` has two columns of node ids. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), are repeated until every component is a
    star. A path of length n converges in about log2(n) iterations, and the edge count never grows.
    """
    directed_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    checkpointer = IterationCheckpointer()
    while True:
        directed_df = checkpointer.store(directed_df.distinct())
        bidirectional_df = directed_df.union(directed_df.select("other", "node"))
        neighbourhoods_df = bidirectional_df.groupBy("node").agg(
            expr("least(node, min(other)) AS lowest"), expr("count(*) AS degree")
        )
        if neighbourhoods_df.filter("lowest < node AND degree > 1").isEmpty():
            return neighbourhoods_df.selectExpr("node", "lowest AS component")
        directed_df = _small_star(_large_star(directed_df, neighbourhoods_df))


def _large_star(edges_df: DataFrame, neighbourhoods_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = neighbourhoods_df.selectExpr("node AS other", "lowest")
    return join_summary(edges_df, min_neighbour_df, ["other"]).selectExpr(
        "node", "lowest AS other"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("lowest"))
    joined_df = join_summary(edges_df, min_neighbour_df, ["node"])
    return joined_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
