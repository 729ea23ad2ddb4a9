"""Spatial class counts per grid cell and map tile. Rows missing either coordinate are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from wellcast.functions import geo
from wellcast.functions.classes import class_column_name
from wellcast.functions.values import as_number, named

_CELL_DEGREES = 0.25


def grid_density(
    df: DataFrame, x: str, y: str, label: str, cell_size: float = _CELL_DEGREES
) -> DataFrame:
    """Return ``n_rows`` per square grid cell and class, with the cell total ``cell_rows`` and the class's ``share``."""
    return _aggregate_grid_cells(
        _assign_grid_cells(df, x, y, label, cell_size, lit(1)), label
    )


def update_grid_density(
    density: DataFrame,
    changes: DataFrame,
    x: str,
    y: str,
    label: str,
    cell_size: float = _CELL_DEGREES,
) -> DataFrame:
    """Apply ``changes`` to a :func:`grid_density` result, where ``sign`` is 1 for inserts and -1 for deletes."""
    deltas = _assign_grid_cells(changes, x, y, label, cell_size, col("sign"))
    return _aggregate_grid_cells(
        density.select(*map(named, deltas.columns)).union(deltas), label
    )


def _assign_grid_cells(
    df: DataFrame, x: str, y: str, label: str, cell_size: float, weight: Column
) -> DataFrame:
    return df.select(
        geo.grid_cell(as_number(x), cell_size).alias("cell_x"),
        geo.grid_cell(as_number(y), cell_size).alias("cell_y"),
        named(label),
        weight.alias("n_rows"),
    ).dropna(subset=["cell_x", "cell_y"])


def _aggregate_grid_cells(cells: DataFrame, label: str) -> DataFrame:
    counts = (
        cells.groupBy("cell_x", "cell_y", named(label))
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )
    totals = counts.withColumn(
        "cell_rows", F.sum("n_rows").over(Window.partitionBy("cell_x", "cell_y"))
    )
    return totals.withColumn("share", col("n_rows") / col("cell_rows"))


def tile_density(
    df: DataFrame,
    longitude: str,
    latitude: str,
    label: str,
    classes: Sequence[str],
    max_zoom: int = 12,
) -> DataFrame:
    """Return class counts and mean coordinates per Web Mercator tile, at every zoom level up to ``max_zoom``.

    Rows are aggregated once at ``max_zoom`` and then rolled up to lower zoom levels, since
    right-shifting a tile's coordinates by one bit gives its parent tile.
    """
    x, y = as_number(longitude), as_number(latitude)
    count_exprs = {
        class_column_name("n", name): count_if(named(label) == name) for name in classes
    }
    max_zoom_tiles = (
        df.filter(geo.in_web_mercator_bounds(x, y))
        .groupBy(geo.tile_x(x, max_zoom).alias("x"), geo.tile_y(y, max_zoom).alias("y"))
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            count("*").alias("rows"),
            F.sum(x).alias("sum_x"),
            F.sum(y).alias("sum_y"),
        )
    )
    exploded_df = max_zoom_tiles.withColumn(
        "zoom", explode(sequence(lit(0), lit(max_zoom)))
    )
    tile_coords = [
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    ]
    return exploded_df.groupBy("zoom", *tile_coords).agg(
        *[F.sum(name).alias(name) for name in count_exprs],
        (F.sum("sum_x") / F.sum("rows")).alias("mean_longitude"),
        (F.sum("sum_y") / F.sum("rows")).alias("mean_latitude"),
    )
