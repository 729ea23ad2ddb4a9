"""Jobs that clean pump records and derive columns from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellcast.functions import dates, geo
from wellcast.functions.dates import ISO_DATE
from wellcast.operators.cleaning import add_date_parts, add_null_count
from wellcast.operators.columns import drop_columns
from wellcast.operators.keys import require_key
from wellcast.operators.split import SPLIT
from wellcast.plans.cleaning.rules import (
    clean_and_derive,
    clean_coordinates,
    prepare_model_features,
)
from wellcast.plans.datasets import split_pumps, union_test_pumps
from wellcast.schema import COORDINATES, KEY, LABEL, FEATURE_COLUMNS
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables


def wrangle_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out placeholder coordinates in training and test pumps, and drop the column that duplicates ``quantity``.

    Each coordinate is cleaned independently, and no rows are dropped.
    """
    return drop_columns(
        clean_coordinates(PumpTables(spark, data_dir).features_and_test()),
        ["quantity_group"],
    )


def wrangle_full(
    spark: SparkSession, data_dir: str, date_pattern: str = ISO_DATE
) -> DataFrame:
    """Null out all placeholders in the training pumps, and add missing-value flags, date parts and age.

    ``date_recorded`` must be a valid date matching ``date_pattern``; otherwise the date parts and age are null.
    Negative ages, where construction follows the recorded date, are preserved.
    """
    return clean_and_derive(PumpTables(spark, data_dir).features, date_pattern)


def recorded_date_parts(
    spark: SparkSession, data_dir: str, date_pattern: str = ISO_DATE
) -> DataFrame:
    """Parse ``date_recorded`` into a date, year, month and day, flagging missing or invalid values."""
    raw_date = col("date_recorded")
    parsed_df = PumpTables(spark, data_dir).features.withColumn(
        "recorded_on", dates.parse_date(raw_date, date_pattern)
    )
    status_df = parsed_df.select(
        KEY,
        dates.date_parse_status(raw_date, col("recorded_on")).alias("date_state"),
        "recorded_on",
    )
    return add_date_parts(status_df, "recorded_on", "recorded")


def pump_age(
    spark: SparkSession, data_dir: str, date_pattern: str = ISO_DATE
) -> DataFrame:
    """Return each pump's age on its recorded date, with the count of null ages in its source table."""
    tables = PumpTables(spark, data_dir)

    def compute_ages(pumps_df: DataFrame, is_test: bool) -> DataFrame:
        ages_df = clean_and_derive(pumps_df, date_pattern).select(
            lit(is_test).alias("is_test"), KEY, "age"
        )
        return add_null_count(ages_df, "years_missing", "age")

    return compute_ages(tables.features, False).unionByName(
        compute_ages(tables.test, True)
    )


def point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled pump's location as x, y and WKT, all null if either coordinate is missing."""
    pumps_df = clean_coordinates(PumpTables(spark, data_dir).labelled(COORDINATES))
    points_df = pumps_df.withColumn("point", geo.make_point(*map(col, COORDINATES)))
    return points_df.select(
        KEY, LABEL, "point.x", "point.y", geo.to_wkt(col("point")).alias("wkt")
    )


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_pattern: str = ISO_DATE,
) -> DataFrame:
    """Clean train, validation and test pumps identically and write them to ``features``, partitioned by split.

    Fails before writing anything if an input has a missing column or duplicate ids. A rerun overwrites the
    table.
    """
    tables = PumpTables(spark, data_dir)
    require_key(
        {
            "pump_features": tables.features,
            "pump_labels": tables.labels,
            "pump_test": tables.test,
        },
        KEY,
    )
    pumps_df = union_test_pumps(
        split_pumps(tables.labelled(FEATURE_COLUMNS)), tables.test
    )
    features_df = prepare_model_features(
        pumps_df, ["is_test", KEY, SPLIT, LABEL], date_pattern
    )
    return (
        Outputs(spark, output_dir)
        .table("features")
        .replace(features_df, partition_by=[SPLIT])
    )
