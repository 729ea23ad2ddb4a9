"""Points, grid cells and Web Mercator tiles from coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, concat, floor, lit, radians, struct, tan, when

_MAX_MERCATOR_LATITUDE = 85


def make_point(x: Column, y: Column) -> Column:
    """Build a struct of ``x`` and ``y``, or return null if either is null."""
    return when(x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y")))


def to_wkt(point: Column) -> Column:
    """Format a point as WKT ``POINT (x y)``, with enough precision to round-trip exactly."""
    x = point["x"].cast("string")
    y = point["y"].cast("string")
    return concat(lit("POINT ("), x, lit(" "), y, lit(")"))


def grid_cell(coordinate: Column, cell_size: float) -> Column:
    """Return the grid cell index along one axis, rounding toward negative infinity."""
    return floor(coordinate / cell_size)


def in_web_mercator_bounds(longitude: Column, latitude: Column) -> Column:
    """Check whether the coordinates are within the Web Mercator bounds."""
    return (F.abs(longitude) < 180) & (F.abs(latitude) <= _MAX_MERCATOR_LATITUDE)


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the tile's column index, increasing from west to east."""
    return floor((longitude + 180) / 360 * 2**zoom).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the tile's row index, increasing from north to south."""
    return floor((1 - asinh(tan(radians(latitude))) / math.pi) / 2 * 2**zoom).cast(
        "int"
    )
