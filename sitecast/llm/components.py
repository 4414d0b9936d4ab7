"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count,
and each needs only a node's smallest neighbour, so a high-degree node's edges are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from sitecast.operators.joins import lookup_join
from sitecast.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as ``node`` and ``root``.

    Edges are undirected. Roots, and nodes connected only to themselves or to null, have no row in the result.
    """
    valid_edges = edges.filter(col("node") != col("root"))
    oriented_edges = valid_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges


def assign_component_roots(
    df: DataFrame, components: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the root of ``node_column``, or to the node itself if it is not in ``components``."""
    roots = components.select(
        col("node").alias(node_column), col("root").alias("_root")
    )
    return (
        df.join(roots, node_column, "left")
        .withColumn(output_column, coalesce("_root", node_column))
        .drop("_root")
    )


def _find_smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges,
        _find_smallest_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that neighbour."""
    joined = lookup_join(edges, _find_smallest_neighbours(edges), ["node"])
    larger_endpoint = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(larger_endpoint.alias("node"), col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", lit(True).alias("is_upper")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("is_upper").alias("is_upper")
    )
    return degrees.filter(col("is_upper") & (col("links") > 1)).count() == 0
