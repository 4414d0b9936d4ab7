"""Hierarchical radius aggregation for areas dense in both distinct points and distinct centres.

Dense grid cells are recursively subdivided, with a bounding box and subtotals for each child cell. For each centre,
traversal descends only into cells that intersect its search boundary. Cells fully inside contribute their subtotals,
and cells fully outside are pruned. Individual points are compared only in leaf cells on the boundary, so the cost per
centre scales with the square root of the number of points in range.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, struct

from sitecast.functions.geo import RADIUS_SAFETY_FACTOR, Grid, Point

ROWS_PER_LEAF = 64
"""Up to this row count, comparing a cell's points directly is cheaper than subdividing it."""

_SPLITS_PER_SIDE = 4


def partial_sums_within_radius(
    points: DataFrame,
    point: Point,
    centre_cells: DataFrame,
    centre: Point,
    grid: Grid,
    sum_cols: Sequence[str],
    by: Sequence[str],
    fullest_cell: int,
) -> DataFrame:
    """Return partial sums per ``centre`` and ``by`` that add up to the totals over all points in range.

    Args:
        points: Materialised points with the ``_cell``, ``by`` and ``sum_cols`` columns.
        point: Coordinate columns of ``points``.
        centre_cells: One row per centre and ``_cell`` within its search radius.
        centre: Coordinate columns of ``centre_cells``.
        grid: The grid that defines the cells.
        sum_cols: Columns to sum.
        by: Additional grouping columns.
        fullest_cell: Maximum row count of ``points`` in any cell. Affects the tree depth but not the result.
    """
    depth = math.ceil(
        math.log(max(fullest_cell / ROWS_PER_LEAF, 1), _SPLITS_PER_SIDE**2)
    )
    nodes = [_node(point, grid, level).alias("_node") for level in range(depth + 1)]
    is_inside = (
        col("_distance") + col("_spread")
    ) * RADIUS_SAFETY_FACTOR <= grid.radius
    is_outside = col("_distance") - col("_spread") > grid.radius * RADIUS_SAFETY_FACTOR

    partial_sums = []
    frontier = centre_cells.select(*centre, nodes[0])
    for level in range(1, depth + 1):
        bounding_boxes = _summarise_child_cells(
            points, point, grid, nodes[level - 1], nodes[level].alias("_child")
        )
        candidates = frontier.join(bounding_boxes, "_node").select(
            *centre,
            col("_child").alias("_node"),
            "_spread",
            grid.distance(point, centre).alias("_distance")
        )
        subtotals = points.groupBy(nodes[level], *by).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        partial_sums.append(candidates.filter(is_inside).join(subtotals, "_node"))
        frontier = candidates.filter(~is_inside & ~is_outside).select(*centre, "_node")
    boundary_points = frontier.join(points.select("*", nodes[depth]), "_node")
    partial_sums.append(
        boundary_points.filter(grid.distance(point, centre) <= grid.radius)
    )
    return reduce(
        DataFrame.unionByName,
        (df.select(*centre, *by, *sum_cols) for df in partial_sums),
    )


def _node(point: Point, grid: Grid, level: int) -> Column:
    """Return the key of the subcell that contains ``point`` at the given subdivision level."""
    cell_degrees = grid.degrees / _SPLITS_PER_SIDE**level
    row, column = (
        floor(col(name) / cell_degrees) if level else lit(0).cast("long")
        for name in point
    )
    return struct("_cell", row.alias("row"), column.alias("column"))


def _summarise_child_cells(
    points: DataFrame, point: Point, grid: Grid, parent: Column, child: Column
) -> DataFrame:
    """Return each non-empty child cell's bounding box midpoint as ``point`` and bounding radius as ``_spread``."""
    south_west = Point("_south", "_west")
    north_east = Point("_north", "_east")
    axes = list(zip(point, south_west, north_east, strict=True))
    bounds = points.groupBy(parent, child).agg(
        *(F.min(name).alias(low) for name, low, _ in axes),
        *(F.max(name).alias(high) for name, _, high in axes)
    )
    midpoints = bounds.withColumns(
        {name: (col(low) + col(high)) / 2 for name, low, high in axes}
    )
    return midpoints.withColumn(
        "_spread",
        greatest(grid.distance(point, south_west), grid.distance(point, north_east)),
    )
