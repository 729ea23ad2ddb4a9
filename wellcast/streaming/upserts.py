"""Streaming jobs that upsert the latest record for each pump into a table.

The target table holds the state. Each micro-batch is deduplicated to one row per pump and merged
using the same rule, so duplicates, out-of-order rows and replayed batches do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wellcast.operators.frames import cached
from wellcast.operators.geo import grid_density, update_grid_density
from wellcast.operators.latest import latest_column_groups_per_key, latest_per_key
from wellcast.plans.cleaning.rules import clean_coordinates
from wellcast.plans.ingest.delivery import LAYOUTS
from wellcast.schema import (
    ATTRIBUTES,
    COORDINATES,
    KEY,
    LABEL,
    PUMP_COLUMNS,
    REPORT_ORDER,
)
from wellcast.sources.csv_lines import validate_lines, select_rejected_lines
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.streaming.sinks import DEFAULT_TRIGGER, Pace, apply_batches

# Maps each file kind to the lineage column that stores a pump's source line ID.
_LINE_ID_COLUMNS = {"features": "feature_line_id", "labels": "label_line_id"}


def stream_geo_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the ``status_map`` density grid, counting each pump once by its latest known location and status."""
    outputs = Outputs(spark, output_dir)
    reports_df = clean_coordinates(
        PumpTables(spark, data_dir).report_stream(pace.files_per_batch)
    )
    observations_df = reports_df.select(
        KEY, *REPORT_ORDER, *COORDINATES, LABEL
    ).dropna()
    return apply_batches(
        observations_df, outputs, outputs.table("status_map"), pace, _update_map
    )


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert incoming feature and label CSV lines into ``pumps`` and return the pumps that have both.

    Partial records are retained indefinitely until the matching line arrives. Malformed lines go to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    lines_df = PumpTables(spark, data_dir).csv_line_stream(pace.files_per_batch)
    validated_df = validate_lines(
        lines_df, {file_kind: LAYOUTS[file_kind] for file_kind in _LINE_ID_COLUMNS}
    )
    pumps_df = apply_batches(
        validated_df, outputs, outputs.keyed_table("pumps", KEY), pace, _merge_lines
    )
    return pumps_df.dropna(subset=list(_LINE_ID_COLUMNS.values())).select(
        *PUMP_COLUMNS, LABEL, *_LINE_ID_COLUMNS.values()
    )


def _update_map(sightings: DataFrame, outputs: Outputs) -> None:
    """Upsert into ``places`` and update the grid, recording the last applied write to avoid double counting."""
    places_table = outputs.keyed_table("places", KEY)
    status_map_table = outputs.table("status_map")
    places_table.merge(sightings, lambda rows: latest_per_key(rows, KEY, REPORT_ORDER))
    if latest_version := status_map_table.versions.latest():
        previous_df = status_map_table.read().withColumnRenamed("n_pumps", "n_rows")
        density_df = update_grid_density(
            previous_df,
            places_table.changes_since(latest_version.note["places_write"]),
            *COORDINATES,
            LABEL,
        )
    else:
        density_df = grid_density(places_table.read(), *COORDINATES, LABEL)
    cells_df = density_df.withColumnRenamed("n_rows", "n_pumps").drop("cell_rows")
    status_map_table.replace(cells_df, places_write=places_table.last_write())


def _merge_lines(batch: DataFrame, outputs: Outputs) -> None:
    line_id_cols = [
        when(col("file_kind") == file_kind, col("line_id")).alias(name)
        for file_kind, name in _LINE_ID_COLUMNS.items()
    ]
    with cached(batch) as validated_df:
        outputs.keyed_table("quarantine", "line_id").merge(
            select_rejected_lines(validated_df), DataFrame.distinct
        )
        partial_records_df = validated_df.filter(col("reason").isNull()).select(
            *PUMP_COLUMNS, LABEL, *line_id_cols
        )
        outputs.keyed_table("pumps", KEY).merge(
            partial_records_df, _get_latest_features_and_labels
        )


def _get_latest_features_and_labels(rows: DataFrame) -> DataFrame:
    return latest_column_groups_per_key(
        rows,
        KEY,
        [_LINE_ID_COLUMNS["features"], *ATTRIBUTES],
        [_LINE_ID_COLUMNS["labels"], LABEL],
    )
