"""City grid geometry for ride events, as column expressions.

The grid covers longitude -74.05 to -73.7 and latitude 40.5 to 41.0 with
cells of 0.0014 degrees of longitude by 0.00125 degrees of latitude, 250
cells per row. Coordinates are 32-bit floats; comparisons widen them to
double, so the float nearest -74.05 (slightly below it) lies outside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A rectangular bounding box cut into equal cells, numbered row by row from the north-west."""

    lon_west: float = -74.05
    lon_east: float = -73.7
    lat_south: float = 40.5
    lat_north: float = 41.0
    cell_lon: float = 0.0014
    cell_lat: float = 0.00125
    cells_per_row: int = 250


NYC = Grid()


def in_box(lon: Column, lat: Column, grid: Grid = NYC) -> Column:
    """True when both values lie in the box (bounds included); false for NaN, NULL for NULL input.

    Used as a filter, NULL drops the row like false. The comparisons are on the
    values widened to double; Catalyst rewrites them into equivalent float
    comparisons, which reach the Parquet scan as pushed filters. NaN compares
    greater than every number in Spark, so it fails the upper bounds.
    """
    lo, la = lon.cast("double"), lat.cast("double")
    return ((lo >= F.lit(grid.lon_west)) & (lo <= F.lit(grid.lon_east)) &
            (la >= F.lit(grid.lat_south)) & (la <= F.lit(grid.lat_north)))


def cell_x(lon: Column, grid: Grid = NYC) -> Column:
    return F.floor((F.lit(-grid.lon_west) - F.abs(lon.cast("double"))) / F.lit(grid.cell_lon))


def cell_y(lat: Column, grid: Grid = NYC) -> Column:
    return F.floor((F.lit(grid.lat_north) - lat.cast("double")) / F.lit(grid.cell_lat))


def cell_id(lon: Column, lat: Column, grid: Grid = NYC) -> Column:
    """Grid cell number ``x + cells_per_row * y`` of a point, as INT."""
    return (cell_x(lon, grid) + F.lit(grid.cells_per_row) * cell_y(lat, grid)).cast("int")


def cell_center_lon(cell: Column, grid: Grid = NYC) -> Column:
    x = F.pmod(cell, F.lit(grid.cells_per_row)).cast("double")
    return (-(F.lit(-grid.lon_west) - F.lit(grid.cell_lon) * x - F.lit(grid.cell_lon / 2))).cast("float")


def cell_center_lat(cell: Column, grid: Grid = NYC) -> Column:
    y = F.floor(cell / F.lit(grid.cells_per_row)).cast("double")
    return (F.lit(grid.lat_north) - F.lit(grid.cell_lat) * y - F.lit(grid.cell_lat / 2)).cast("float")


def _lat_cos(lat: Column, true_cosine: bool) -> Column:
    x = lat.cast("double")
    return F.cos(F.radians(x)) if true_cosine else F.cos(x)


def trip_distance(start_lon: Column, start_lat: Column, end_lon: Column, end_lat: Column,
                  true_cosine: bool = False) -> Column:
    """Planar distance in km: ``110.25 * sqrt(dlat^2 + (dlon * cos(end_lat))^2)``.

    Differences are taken in float and, by default, the cosine is applied to
    the latitude number itself (as radians), which is what the travel-time
    model is defined on; ``true_cosine`` converts degrees to radians first.
    """
    dlat = (start_lat - end_lat).cast("double")
    dlon = (start_lon - end_lon).cast("double")
    c = _lat_cos(end_lat, true_cosine)
    return F.lit(110.25) * F.sqrt(dlat * dlat + (dlon * c) * (dlon * c))


def trip_direction(start_lon: Column, start_lat: Column, end_lon: Column, end_lat: Column,
                   true_cosine: bool = False) -> Column:
    """Heading from the end point back to the start: ``trunc(degrees(atan2(...))) + 179``, -1..359."""
    dlat = (start_lat - end_lat).cast("double")
    dlon = (start_lon - end_lon).cast("double")
    c = _lat_cos(end_lat, true_cosine)
    return (F.degrees(F.atan2(dlat, dlon * c)).cast("int") + F.lit(179)).cast("int")


def direction_bucket(direction: Column) -> Column:
    """45-degree bucket, truncated toward zero (0..7)."""
    return (direction / F.lit(45)).cast("int")
