"""Jobs that join pumps to labels, audit their keys and create the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wellcast.functions.values import nested_literal
from wellcast.operators.frames import collect_bounded, get_table_shapes
from wellcast.operators.joins import natural_join
from wellcast.operators.keys import audit_keys
from wellcast.operators.split import (
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    validation_row_count,
)
from wellcast.plans.datasets import split_pumps
from wellcast.schema import CLASSES, KEY, LABEL
from wellcast.sources.pump_tables import PumpTables

# Maps each table to the tables expected to contain its ids.
_RELATED_TABLES = {
    "pump_features": ["pump_labels"],
    "pump_labels": ["pump_features"],
    "pump_test": ["pump_template"],
    "pump_template": ["pump_test"],
    "pump_resurveys": ["pump_features", "pump_test"],
}


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training set by joining pumps to labels on their shared columns.

    Unmatched pumps and labels are dropped; :func:`key_audit` counts them.
    """
    tables = PumpTables(spark, data_dir)
    return natural_join(tables.features, tables.labels)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ``id`` for uniqueness within each input and for referential integrity between related inputs."""
    tables = PumpTables(spark, data_dir)
    inputs = {
        "pump_features": tables.features,
        "pump_labels": tables.labels,
        "pump_test": tables.test,
        "pump_template": tables.template,
        "pump_resurveys": tables.reports,
    }
    return audit_keys(inputs, KEY, _RELATED_TABLES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled pump's 80/20 split assignment, with the total and validation row counts of its class.

    The assignment depends only on the seed, ids and labels, so it is deterministic across jobs and runs.
    """
    pumps = PumpTables(spark, data_dir).labelled([])
    class_sizes = dict(
        collect_bounded(pumps.groupBy(LABEL).count(), len(CLASSES), "classes")
    )
    class_rows = nested_literal(class_sizes, "map<string,bigint>")[col(LABEL)]
    count_cols = {
        "class_rows": class_rows,
        "class_validation_rows": validation_row_count(class_rows),
    }
    return split_pumps(pumps).withColumns(count_cols)


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the train, validation and test sets to sanity-check loading and splitting."""
    tables = PumpTables(spark, data_dir)
    labelled = tables.labelled()
    totals = split_pumps(labelled).agg(
        *[count_if(col(SPLIT) == split).alias(split) for split in (TRAIN, VALIDATION)]
    )
    split_counts = totals.unpivot([], [TRAIN, VALIDATION], "dataset", "n_rows")
    return split_counts.withColumn("n_columns", lit(len(labelled.columns))).unionByName(
        get_table_shapes({TEST: tables.test})
    )
