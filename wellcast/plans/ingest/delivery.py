"""Jobs that ingest a delivery of CSV files into typed tables and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from wellcast.operators.frames import create_local_df
from wellcast.operators.latest import latest_per_key
from wellcast.operators.split import SPLIT, TRAIN, VALIDATION
from wellcast.plans.datasets import split_pumps
from wellcast.schema import (
    CLASSES,
    KEY,
    LABEL,
    PUMP_COLUMNS,
    PUMP_SCHEMA,
    STATUS_SCHEMA,
)
from wellcast.sources.csv_files import read_delivery
from wellcast.sources.csv_lines import (
    FileLayout,
    validate_lines,
    infer_line_types,
    select_rejected_lines,
)
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.sources.storage import checkpoint

LAYOUTS = {
    "features": FileLayout(PUMP_SCHEMA, KEY),
    "labels": FileLayout(STATUS_SCHEMA, KEY, {LABEL: CLASSES}),
    "test": FileLayout(PUMP_SCHEMA, KEY),
    "template": FileLayout(STATUS_SCHEMA, KEY),
}
DATASET = "dataset"


def import_csv_files(
    spark: SparkSession, paths: Mapping[str, str], data_dir: str
) -> None:
    """Import CSV files, given as a path or glob per file kind, into a new input directory for the batch jobs.

    Writes the raw lines table, a typed table per file kind deduplicated by id, and the ``quarantine`` table.
    Quoted values may contain line breaks.
    """
    if set(paths) != set(LAYOUTS):
        raise ValueError(f"one path is needed for each of: {', '.join(LAYOUTS)}")
    tables = PumpTables(spark, data_dir)
    column_counts = {kind: len(layout.schema) for kind, layout in LAYOUTS.items()}
    read_delivery(spark, paths, column_counts).write.parquet(
        tables.path("pump_csv_lines")
    )
    records_df = _store_records(tables.csv_lines, LAYOUTS, Outputs(spark, data_dir))
    latest_df = _get_latest_records(records_df)
    for kind in LAYOUTS:
        _select_file_kind(latest_df, kind).write.parquet(tables.path(f"pump_{kind}"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and return it with the supporting counts.

    All values are scanned without sampling, so a single nonconforming value makes its column a string.
    """
    return infer_line_types(PumpTables(spark, data_dir).csv_lines)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write malformed lines and their rejection reasons to ``quarantine``, so that the delivery can be repaired.

    The reason is the first that applies: ``shape`` for broken quoting or a wrong field count, ``type``
    for a type mismatch, ``id`` for a missing key and ``label`` for an unknown class.
    """
    validated_df = validate_lines(PumpTables(spark, data_dir).csv_lines, LAYOUTS)
    return (
        Outputs(spark, output_dir)
        .table("quarantine")
        .replace(select_rejected_lines(validated_df))
    )


def csv_feature_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a delivery's training and test pumps to the typed ``records`` table, one row per accepted line.

    Malformed lines go to ``quarantine``, and a file with an unexpected header fails the job. Duplicate ids
    and placeholders are kept.
    """
    layouts = {kind: LAYOUTS[kind] for kind in ("features", "test")}
    records_df = _store_records(
        PumpTables(spark, data_dir).csv_lines, layouts, Outputs(spark, output_dir)
    )
    return records_df.select("line_id", "file_kind", *PUMP_COLUMNS)


def csv_load_join_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery, join labels, split, write ``datasets`` and return each dataset's row and column counts.

    Malformed lines go to ``quarantine``. Records are deduplicated by id, keeping the last valid line.
    """
    outputs = Outputs(spark, output_dir)
    latest_df = _get_latest_records(
        _store_records(PumpTables(spark, data_dir).csv_lines, LAYOUTS, outputs)
    )
    split_df = _write_datasets_table(latest_df, outputs).filter(
        col(DATASET).isin(TRAIN, VALIDATION)
    )
    dataset_names_df = latest_df.select("file_kind").union(
        split_df.select(explode(array(DATASET, lit("labelled"))))
    )
    row_counts = dict(dataset_names_df.groupBy("file_kind").count().collect())
    rows = [
        (name, row_counts.get(name, 0), len(_get_dataset_columns(name)))
        for name in (*LAYOUTS, TRAIN, VALIDATION, "labelled")
    ]
    return create_local_df(
        spark, rows, f"{DATASET} string, n_rows bigint, n_columns int"
    )


def store_datasets(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Write a delivery's train, validation, test and template datasets, and return them read back from storage.

    They are partitions of one table, so readers never see a mix of datasets from different runs.
    """
    return _write_datasets_table(
        _get_latest_records(_store_records(lines, LAYOUTS, outputs)), outputs
    )


def dataset(datasets_df: DataFrame, name: str) -> DataFrame:
    """Select one dataset from the output of :func:`store_datasets`, with only its own columns."""
    return datasets_df.filter(col(DATASET) == name).select(_get_dataset_columns(name))


def _get_dataset_columns(name: str) -> list[str]:
    return LAYOUTS[name].schema.names if name in LAYOUTS else [*PUMP_COLUMNS, LABEL]


def _write_datasets_table(latest_df: DataFrame, outputs: Outputs) -> DataFrame:
    labelled_df = _select_file_kind(latest_df, "features").join(
        _select_file_kind(latest_df, "labels"), KEY
    )
    datasets_df = split_pumps(labelled_df).withColumnRenamed(SPLIT, DATASET)
    for kind in ("test", "template"):
        datasets_df = datasets_df.unionByName(
            _select_file_kind(latest_df, kind).withColumn(DATASET, lit(kind)),
            allowMissingColumns=True,
        )
    return outputs.table("datasets").replace(datasets_df, partition_by=[DATASET])


def _store_records(
    lines: DataFrame, layouts: Mapping[str, FileLayout], outputs: Outputs
) -> DataFrame:
    """Parse every line once into ``records``, copy the few rejected rows to ``quarantine`` and return the rest."""
    is_accepted = col("reason").isNull()
    validated_df = validate_lines(lines, layouts).withColumns(
        {"accepted": is_accepted, "line_text": when(~is_accepted, col("line_text"))}
    )
    records_df = outputs.table("records").replace(
        validated_df, partition_by=["accepted", "file_kind"]
    )
    outputs.table("quarantine").replace(
        select_rejected_lines(records_df.filter(~col("accepted")))
    )
    return records_df.filter("accepted")


def _get_latest_records(records_df: DataFrame) -> DataFrame:
    """Keep the last line per file kind and id, checkpointed so that deduplication runs once for all kinds."""
    selected_df = records_df.select("file_kind", "line_id", *PUMP_COLUMNS, LABEL)
    return checkpoint(latest_per_key(selected_df, ["file_kind", KEY], ["line_id"]))


def _select_file_kind(latest_df: DataFrame, kind: str) -> DataFrame:
    return latest_df.filter(col("file_kind") == kind).select(_get_dataset_columns(kind))
