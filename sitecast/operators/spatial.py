"""Grid-indexed radius joins and aggregations that compare only points in neighbouring cells."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from sitecast.functions.geo import Grid, Point, is_valid_location
from sitecast.operators.cell_sums import ROWS_PER_LEAF, partial_sums_within_radius
from sitecast.operators.joins import broadcast_if_small, lookup_join, can_broadcast
from sitecast.session import checkpoint

# Above this many centres in range of a cell, a point's distance checks cost more than shuffling it.
_DENSE_CELL_THRESHOLD = 200


def radius_join(
    points: DataFrame,
    point: Point,
    centres: DataFrame,
    centre: Point,
    grid: Grid,
    distance_col: str,
    on: Sequence[str] = (),
    *,
    few_centres: bool = False,
) -> DataFrame:
    """Return each point-centre pair at most ``grid.radius`` apart exactly once, with its distance in ``distance_col``.

    Each point is assigned to one cell and each centre is replicated to all cells in range, so pass the larger
    table as ``points``. The two sides must share no column names except the extra equi-join keys in ``on``.
    Both join inputs come directly from a shuffle, which lets adaptive query execution split skewed cells.
    With ``few_centres``, the replicated centres are broadcast if small enough, which avoids shuffling the points.
    """
    point_cells = _assign_cells(points, point, grid)
    centre_cells = _explode_neighbor_cells(centres, centre, grid)
    return _join_within_radius(
        point_cells,
        point,
        broadcast_if_small(centre_cells) if few_centres else centre_cells,
        centre,
        grid,
        distance_col,
        on,
    )


def sum_within_radius(
    points: DataFrame,
    point: Point,
    centres: DataFrame,
    centre: Point,
    grid: Grid,
    sum_exprs: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add the totals of ``sum_exprs`` over all points in range to each centre, with one row per ``by`` group.

    Centres are deduplicated by location for the search. If they are few and sparse, they are broadcast to avoid
    shuffling the points. Otherwise the points are pre-aggregated by location, so co-located points are compared
    only once. Cells that are dense on both sides are also aggregated hierarchically by subcell.
    ``how="left"`` keeps centres with no points in range.
    """
    location = Point("_lat", "_lon")
    agg_exprs = [F.sum(name).alias(name) for name in sum_exprs]
    values = points.select(*point, *by, *sum_exprs.values()).toDF(
        *location, *by, *sum_exprs
    )
    centre_cells = _explode_neighbor_cells(
        centres.select(*centre).distinct(), centre, grid
    )
    row_count, max_cell_centres = (
        centre_cells.groupBy("_cell")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_cell_centres <= _DENSE_CELL_THRESHOLD and can_broadcast(
        centre_cells, row_count
    ):
        point_cells = _assign_cells(values, location, grid)
        centre_cells = broadcast(centre_cells)
    else:
        point_cells = _assign_cells(
            values.groupBy(*location, *by).agg(*agg_exprs), location, grid
        )
    if max_cell_centres <= _DENSE_CELL_THRESHOLD:
        partial_sums = _join_within_radius(
            point_cells, location, centre_cells, centre, grid, "_distance", ()
        )
    else:
        partial_sums = _skew_aware_partial_sums(
            checkpoint(point_cells),
            location,
            centre_cells,
            centre,
            grid,
            list(sum_exprs),
            by,
        )
    if by and how == "inner":
        # Grouping yields many rows per centre, so broadcast the centres to avoid shuffling and sorting those again.
        centres = broadcast_if_small(centres)
    return lookup_join(
        centres, partial_sums.groupBy(*centre, *by).agg(*agg_exprs), centre, how
    )


def _assign_cells(points: DataFrame, point: Point, grid: Grid) -> DataFrame:
    return points.filter(is_valid_location(point)).withColumn("_cell", grid.cell(point))


def _explode_neighbor_cells(centres: DataFrame, centre: Point, grid: Grid) -> DataFrame:
    if not isinstance(grid.radius, Column) and grid.radius <= 0:
        raise ValueError(f"The radius must be positive, not {grid.radius}")
    return centres.filter(is_valid_location(centre)).withColumn(
        "_cell", explode(grid.cells_in_reach(centre))
    )


def _join_within_radius(
    point_cells: DataFrame,
    point: Point,
    centre_cells: DataFrame,
    centre: Point,
    grid: Grid,
    distance_col: str,
    on: Sequence[str],
) -> DataFrame:
    candidates = point_cells.join(centre_cells, ["_cell", *on]).drop("_cell")
    return candidates.withColumn(distance_col, grid.distance(point, centre)).filter(
        col(distance_col) <= grid.radius
    )


def _skew_aware_partial_sums(
    point_cells: DataFrame,
    point: Point,
    centre_cells: DataFrame,
    centre: Point,
    grid: Grid,
    sum_cols: list[str],
    by: Sequence[str],
) -> DataFrame:
    """Aggregate hierarchically in cells with many points and many centres in range; use a plain radius join elsewhere."""
    centre_heavy_cells = (
        centre_cells.groupBy("_cell")
        .count()
        .filter(col("count") > _DENSE_CELL_THRESHOLD)
        .select("_cell")
    )
    dense_cells = checkpoint(
        point_cells.groupBy("_cell")
        .count()
        .filter(col("count") > ROWS_PER_LEAF)
        .join(centre_heavy_cells, "_cell")
    )
    max_cell_points = dense_cells.agg(F.max("count")).first()[0] or 0
    dense_points, sparse_points = (
        point_cells.join(dense_cells, "_cell", how)
        for how in ("left_semi", "left_anti")
    )
    dense_sums = partial_sums_within_radius(
        dense_points, point, centre_cells, centre, grid, sum_cols, by, max_cell_points
    )
    return dense_sums.unionByName(
        _join_within_radius(
            sparse_points, point, centre_cells, centre, grid, "_distance", ()
        ).select(dense_sums.columns)
    )
