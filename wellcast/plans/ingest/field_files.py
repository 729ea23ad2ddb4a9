"""Jobs that ingest raw field-office CSV exports, which contain multiline values and locale-specific date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from wellcast.functions.csv_fields import try_cast_text
from wellcast.operators import cleaning
from wellcast.operators.date_formats import infer_dates
from wellcast.schema import KEY, PLACEHOLDERS, PUMP_COLUMNS, PUMP_SCHEMA
from wellcast.sources.csv_files import cast_columns
from wellcast.sources.csv_records import (
    assemble_records,
    reassemble_lines,
    parse_fields,
)
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")

_RECORD_KEY = ["file_id", "line_no"]


def csv_piece_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files into ``records``, with starting line numbers and column types inferred from all values.

    Records whose field count does not match the pump schema are written to ``quarantine``.
    """
    records = _parse_records(PumpTables(spark, data_dir))
    outputs = Outputs(spark, output_dir)
    outputs.table("quarantine").replace(
        records.filter("NOT accepted").select(*_RECORD_KEY, "line_text")
    )
    return outputs.table("records").replace(
        cast_columns(_select_accepted(records), PUMP_COLUMNS)
    )


def date_format_inference(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Infer each file's visit date format, and derive the date parts and pump age for every record.

    A file's ``date_format`` is the entry in ``formats`` that parses the most records. Dates that do not match it
    fall back to the first matching format. A construction year of 0 is treated as missing; negative ages are kept.
    """
    year_col = "construction_year"
    numeric_cols = [
        try_cast_text(col(name), PUMP_SCHEMA[name].dataType).alias(name)
        for name in (KEY, year_col)
    ]
    return (
        _select_accepted(_parse_records(PumpTables(spark, data_dir)))
        .select(*_RECORD_KEY, *numeric_cols, "date_recorded")
        .transform(infer_dates, "date_recorded", "file_id", formats, "recorded_on")
        .transform(cleaning.add_date_parts, "recorded_on", "recorded")
        .transform(cleaning.placeholders_to_null, {year_col: PLACEHOLDERS[year_col]})
        .transform(cleaning.add_age, "age", year_col, "year_recorded")
        .drop(year_col, "date_recorded")
    )


def _parse_records(tables: PumpTables) -> DataFrame:
    records = parse_fields(
        assemble_records(reassemble_lines(tables.csv_pieces, ["file_id"]), ["file_id"])
    )
    return records.withColumn(
        "accepted", array_size("fields").eqNullSafe(len(PUMP_COLUMNS))
    )


def _select_accepted(records: DataFrame) -> DataFrame:
    field_cols = [
        get("fields", index).alias(name) for index, name in enumerate(PUMP_COLUMNS)
    ]
    return records.filter("accepted").select(*_RECORD_KEY, *field_cols)
