"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.joins import join_lookup
from civicpanel.sources.tables import materialise


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps alternate until every component
    is a star, which takes a logarithmic number of iterations in practice and never increases the edge
    count. Each iteration is materialised, and no node's adjacency list is collected in a single task.
    """
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges_df = edges_df.filter(F.col("node") != F.col("root"))
    while True:
        edges_df = materialise(edges_df.distinct())
        if _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _min_neighbours(df: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour and ``degree`` of every node that has a smaller neighbour."""
    endpoints_df = df.select("node", "root").unionByName(
        df.select(F.col("root").alias("node")), allowMissingColumns=True
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes_df.filter(F.col("lowest").isNotNull())


def _has_converged(edges_df: DataFrame) -> bool:
    return _min_neighbours(edges_df).filter(F.col("degree") > 1).count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_lookup(
        edges_df, min_neighbours_df, ["root"], frequency="degree", how="left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df), ["node"], frequency="degree"
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("root"))
