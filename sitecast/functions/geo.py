"""Distance functions and spatial grids that turn a radius search into an equi-join on cell ID."""

import math
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
    xxhash64,
)

EARTH_RADIUS_METRES = 6_371_000.0

# Kilometres per degree in the planar approximation that dispatch uses to redirect parcels.
KM_PER_DEGREE_LATITUDE = 111.0
KM_PER_DEGREE_LONGITUDE = 64.0

# Pad the search radius so that rounding errors cannot drop a pair exactly on the boundary.
RADIUS_SAFETY_FACTOR = 1 + 1e-6

_RADII_PER_COARSE_CELL = 4


class Point(NamedTuple):
    """Names of the latitude and longitude columns, whose values are in degrees."""

    lat: str
    lon: str


def is_valid_location(point: Point) -> Column:
    """Check that coordinates are in range. Sentinel values such as 999 must never match."""
    return col(point.lat).between(-90, 90) & col(point.lon).between(-180, 180)


class Grid(Protocol):
    """A distance metric and a spatial grid with cells sized for a given search radius."""

    radius: float

    @property
    def degrees(self) -> float:
        """Cell height in degrees of latitude."""

    def distance(self, a: Point, b: Point) -> Column:
        """Return the distance between two points, in the same unit as the radius."""

    def cell(self, point: Point) -> Column:
        """Return the ID of the cell containing the point."""

    def cells_in_reach(self, point: Point) -> Column:
        """Return the distinct IDs of all cells that may contain a location within the radius of the point."""


@dataclass(frozen=True)
class SphereGrid:
    """Spatial grid using great-circle distance in metres.

    The globe is divided into latitude bands one search radius high. Each band is split into as many cells as
    fit around it, so a search covers about nine cells at any latitude and wraps around the antimeridian.
    """

    radius: float

    def distance(self, a: Point, b: Point) -> Column:
        sin_lat = sin(radians(col(b.lat) - col(a.lat)) / 2)
        sin_lon = sin(radians(col(b.lon) - col(a.lon)) / 2)
        haversine = sin_lat**2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin_lon**2
        return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))

    def cell(self, point: Point) -> Column:
        band = self._band(col(point.lat))
        num_cells = self._cells_around(band)
        return xxhash64(
            band, pmod(self._position(col(point.lon), num_cells), num_cells)
        )

    def cells_in_reach(self, point: Point) -> Column:
        lat, lon = col(point.lat), col(point.lon)
        lon_delta_rad = asin(
            least(math.sin(math.radians(self.degrees)) / cos(radians(lat)), lit(1.0))
        )
        covers_pole = F.abs(lat) + self.degrees >= 90
        lon_delta = when(covers_pole, 180.0).otherwise(F.degrees(lon_delta_rad))

        def get_band_cells(band: Column) -> Column:
            num_cells = self._cells_around(band)
            west = self._position(lon - lon_delta, num_cells)
            east = least(
                self._position(lon + lon_delta, num_cells), west + num_cells - 1
            )
            return transform(
                sequence(west, east),
                lambda index: xxhash64(band, pmod(index, num_cells)),
            )

        point_band = self._band(lat)
        return flatten(
            transform(sequence(point_band - 1, point_band + 1), get_band_cells)
        )

    @property
    def degrees(self) -> float:
        return math.degrees(self.radius * RADIUS_SAFETY_FACTOR / EARTH_RADIUS_METRES)

    def _band(self, lat: Column) -> Column:
        return floor(lat / self.degrees)

    def _cells_around(self, band: Column) -> Column:
        mid_lat_rad = radians((band + 0.5) * self.degrees)
        return greatest(floor(cos(mid_lat_rad) * (360 / self.degrees)), lit(1))

    @staticmethod
    def _position(lon: Column, num_cells: Column) -> Column:
        return floor((lon + 180) / 360 * num_cells)


@dataclass(frozen=True)
class FlatGrid:
    """Spatial grid using planar distance in kilometres, from coordinate differences with no wraparound.

    The radius may be a column, in which case cell IDs are only comparable between rows with the same radius.
    """

    radius: float | Column

    @property
    def degrees(self) -> float:
        return self.radius * RADIUS_SAFETY_FACTOR / KM_PER_DEGREE_LATITUDE

    def distance(self, a: Point, b: Point) -> Column:
        north_km = KM_PER_DEGREE_LATITUDE * (col(a.lat) - col(b.lat))
        east_km = KM_PER_DEGREE_LONGITUDE * (col(a.lon) - col(b.lon))
        return sqrt(north_km * north_km + east_km * east_km)

    def cell(self, point: Point) -> Column:
        return xxhash64(*self.row_and_column(point))

    def cells_in_reach(self, point: Point) -> Column:
        row, column = self.row_and_column(point)
        return array(
            *(xxhash64(row + dy, column + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
        )

    def row_and_column(self, point: Point) -> tuple[Column, Column]:
        cell_size = self.radius * RADIUS_SAFETY_FACTOR
        return (
            floor(col(point.lat) * (KM_PER_DEGREE_LATITUDE / cell_size)),
            floor(col(point.lon) * (KM_PER_DEGREE_LONGITUDE / cell_size)),
        )


@dataclass(frozen=True)
class CoarseFlatGrid(FlatGrid):
    """Planar grid with cells four radii wide: more candidate pairs, but a fan-out of about two cells instead of nine."""

    def cells_in_reach(self, point: Point) -> Column:
        corners = (self._shifted(point, dy, dx) for dy in (-1, 1) for dx in (-1, 1))
        return array_distinct(array(*(xxhash64(*corner) for corner in corners)))

    def row_and_column(self, point: Point) -> tuple[Column, Column]:
        return self._shifted(point, 0, 0)

    def _shifted(
        self, point: Point, dy_radii: int, dx_radii: int
    ) -> tuple[Column, Column]:
        padded_radius = self.radius * RADIUS_SAFETY_FACTOR
        return (
            floor(
                (col(point.lat) * (KM_PER_DEGREE_LATITUDE / padded_radius) + dy_radii)
                / _RADII_PER_COARSE_CELL
            ),
            floor(
                (col(point.lon) * (KM_PER_DEGREE_LONGITUDE / padded_radius) + dx_radii)
                / _RADII_PER_COARSE_CELL
            ),
        )
