"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tabletree.operators.joins import lookup_join
from tabletree.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in `edges` (`node`, `peer`) with its `component`: the smallest reachable node.

    The number of iterations is logarithmic in the longest path. No task holds a node's full adjacency list:
    neighbours are aggregated to their minimum, which is joined back with a broadcast or salted join.
    """
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    roots = edges.select(col("peer").alias("node"), "peer").distinct()
    return edges.union(roots).withColumnRenamed("peer", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and duplicates, and materialize."""
    oriented_edges = edges.select(
        greatest("node", "peer").alias("node"), least("node", "peer").alias("peer")
    )
    return materialize(oriented_edges.filter("node != peer").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(least(F.min("peer"), "node").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = _find_min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "peer"
    )
    return lookup_join(edges, min_neighbours, ["peer"]).select(
        "node", col("least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _find_min_neighbours(edges)
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select("peer", "least")
        .union(min_neighbours)
        .toDF("node", "peer")
    )
