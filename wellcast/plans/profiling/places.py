"""Jobs that summarise the locations of labelled pumps for scatter plots and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from wellcast.operators import geo, numeric
from wellcast.operators.frames import cached, materialise_summary
from wellcast.plans.cleaning.rules import clean_coordinates
from wellcast.schema import CLASSES, COORDINATES, LABEL
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max valid longitude and latitude, the bounding box for maps and probability grids."""
    return numeric.column_bounds(
        clean_coordinates(PumpTables(spark, data_dir).features), COORDINATES
    )


def geo_class_density(
    spark: SparkSession, data_dir: str, cell_size: float = 0.25
) -> DataFrame:
    """Compute pump counts and class shares per grid cell, to avoid overplotting on large datasets.

    Cells are ``cell_size`` degrees square. Pumps with a missing or placeholder coordinate are excluded.
    """
    pumps = clean_coordinates(PumpTables(spark, data_dir).labelled(COORDINATES))
    density = geo.grid_density(pumps, *COORDINATES, LABEL, cell_size)
    return density.withColumnsRenamed({"n_rows": "n_pumps", "cell_rows": "cell_pumps"})


def map_tile_density(
    spark: SparkSession, data_dir: str, max_zoom: int = 12
) -> DataFrame:
    """Compute class counts and a marker position per map tile, at every zoom level of a status map.

    Tiles use standard web map numbering, and each marker is placed at the centroid of the tile's pumps.
    """
    pumps = clean_coordinates(PumpTables(spark, data_dir).labelled(COORDINATES))
    return geo.tile_density(pumps, *COORDINATES, LABEL, CLASSES, max_zoom)


def location_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise coordinates per class before and after cleaning, and write pumps with a location to ``points``."""
    with cached(PumpTables(spark, data_dir).labelled(COORDINATES)) as raw:
        cleaned = clean_coordinates(raw)
        Outputs(spark, output_dir).table("points").replace(
            cleaned.dropna(subset=COORDINATES)
        )

        stages = raw.withColumn("stage", lit("raw")).unionByName(
            cleaned.withColumn("stage", lit("clean"))
        )
        with_total = stages.withColumn(LABEL, explode(array(LABEL, lit("all"))))
        summary = numeric.describe(with_total, COORDINATES, by=["stage", LABEL])
        return materialise_summary(
            summary.select(
                "stage",
                "column_name",
                LABEL,
                "n_values",
                "n_missing",
                *numeric.SUMMARY_STATS,
            )
        )
