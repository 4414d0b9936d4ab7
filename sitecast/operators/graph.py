"""Breadth-first search over an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitecast.session import checkpoint


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return all nodes reachable from ``start_nodes``, with the shortest path length as ``depth``.

    ``edges`` has the columns ``node`` and ``next_node``. ``start_nodes`` has ``node``; its other columns identify
    independent searches and are preserved. Each search visits a node only once, so it terminates on cyclic
    graphs without a depth limit.
    """
    search_keys = [column for column in start_nodes.columns if column != "node"]
    visit_keys = [*search_keys, "node"]
    visited = frontier = checkpoint(
        start_nodes.select(*visit_keys).distinct().withColumn("depth", lit(0))
    )
    while not frontier.isEmpty():
        successors = frontier.join(edges, "node").select(
            *search_keys,
            col("next_node").alias("node"),
            (col("depth") + 1).alias("depth")
        )
        frontier = checkpoint(
            successors.join(visited, visit_keys, "left_anti").distinct()
        )
        visited = visited.unionByName(frontier)
    return visited
