"""Validation, parsing and type inference for CSV files stored as one row per line.

The lines table has ``line_id``, ``file_kind``, ``file_name``, ``line_no`` and ``line_text``. Each
line is validated independently, so uneven file sizes do not cause skew.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from wellcast.functions.csv_fields import field_values, split_fields, try_cast_text
from wellcast.functions.values import apply_once, nested_literal, named
from wellcast.operators.frames import collect_bounded, create_local_df

REJECTED_COLUMNS = [
    "line_id",
    "file_kind",
    "file_name",
    "line_no",
    "reason",
    "line_text",
]
TYPE_COUNTS = ["n_null", "n_values", "n_integer", "n_number", "n_boolean"]
_MAX_HEADERS = 1000


@dataclass(frozen=True)
class FileLayout:
    """The schema, required key column and allowed label values for one file kind."""

    schema: StructType
    key: str
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)


def validate_lines(lines: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Parse data lines of the given file kinds into typed columns and add a rejection ``reason``.

    ``reason`` is null for a valid line, otherwise the first failed check: ``shape``, ``type``,
    ``id`` or ``label``. Columns outside a line's layout are null. A header that does not match
    its layout fails the job, since every line below it would be parsed incorrectly. All file
    kinds are processed in one scan, and streaming DataFrames are supported.
    """
    kind = col("file_kind")
    expected = nested_literal(
        {name: layout.schema.names for name, layout in layouts.items()},
        "map<string,array<string>>",
    )
    header_mismatch = expected[kind].isNotNull() & ~split_fields(
        col("line_text")
    ).eqNullSafe(expected[kind])
    header_error = raise_error(
        concat(lit("unexpected header in "), "file_name", lit(": "), "line_text")
    )
    is_data = (
        when(col("line_no") != 1, col("line_text") != "")
        .when(header_mismatch, header_error)
        .otherwise(False)
    )
    record = apply_once(
        field_values(col("line_text")),
        lambda fields: _build_record_struct(fields, layouts),
    )
    records = expand_struct_once(
        lines.filter(kind.isin(*layouts)).filter(is_data), record
    )

    n_parsed = _count_non_null(map(named, _non_string_columns(layouts.values())))
    null_key_conditions = [
        (kind == name) & named(layout.key).isNull() for name, layout in layouts.items()
    ]
    invalid_label_conditions = [
        (kind == name) & ~named(label).isin(*classes).eqNullSafe(True)
        for name, layout in layouts.items()
        for label, classes in layout.labels.items()
    ]
    reason = (
        when(~col("_n_fields").eqNullSafe(array_size(expected[kind])), "shape")
        .when(n_parsed < col("_n_to_parse"), "type")
        .when(_any_of(null_key_conditions), "id")
        .when(_any_of(invalid_label_conditions), "label")
    )
    return records.withColumn("reason", reason).drop("_n_fields", "_n_to_parse")


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`validate_lines`, with the columns needed to locate and fix them."""
    return validated_df.filter(col("reason").isNotNull()).select(REJECTED_COLUMNS)


def infer_line_types(lines: DataFrame) -> DataFrame:
    """Infer column types per file kind from all lines whose field count matches the header."""
    headers_df = (
        lines.filter(col("line_no") == 1)
        .select("file_kind", split_fields(col("line_text")))
        .distinct()
    )
    header_rows = collect_bounded(headers_df, _MAX_HEADERS, "different headers")
    headers = dict(header_rows)
    if len(headers) < len(header_rows) or None in headers.values():
        raise ValueError("files of one kind must share one readable header")

    field_counts = nested_literal(
        {kind: len(names) for kind, names in headers.items()}, "map<string,int>"
    )
    text = col("line_text")
    fields = struct(field_values(text).alias("_fields"))
    parsed_df = expand_struct_once(
        lines.filter((col("line_no") != 1) & (text != "")), fields
    )
    valid_df = parsed_df.filter(array_size("_fields") == field_counts[col("file_kind")])
    cells = valid_df.select("file_kind", posexplode("_fields").alias("place", "text"))
    type_counts = count_type_matches(cells, ["file_kind", "place"], "text")

    columns_df = create_local_df(
        lines.sparkSession,
        [
            (kind, index, name, index + 1)
            for kind, names in headers.items()
            for index, name in enumerate(names)
        ],
        "file_kind string, place int, column_name string, position int",
    )
    column_stats = columns_df.join(
        broadcast(type_counts), ["file_kind", "place"], "left"
    ).fillna(0, TYPE_COUNTS)
    return column_stats.drop("place").withColumn("inferred_type", narrowest_type())


def count_type_matches(
    cells: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Count the nulls, non-nulls and values castable to each type, per group."""
    value = col(value_column)
    return cells.groupBy(*group_columns).agg(
        count_if(value.isNull()).alias("n_null"),
        count(value).alias("n_values"),
        count(try_cast_text(value, LongType())).alias("n_integer"),
        count(try_cast_text(value, DoubleType())).alias("n_number"),
        count(try_cast_text(value, BooleanType())).alias("n_boolean"),
    )


def narrowest_type() -> Column:
    """Return the narrowest type that fits all values, based on :func:`count_type_matches`, or double if all are null."""
    n_values = col("n_values")
    return (
        when(n_values == 0, "double")
        .when(col("n_integer") == n_values, "bigint")
        .when(col("n_number") == n_values, "double")
        .when(col("n_boolean") == n_values, "boolean")
        .otherwise("string")
    )


def expand_struct_once(df: DataFrame, record: Column) -> DataFrame:
    """Expand a struct into columns through a generator expression, so that each line is parsed only once.

    With a plain column, the optimiser would duplicate the parsing in every pushed-down predicate that references a field.
    """
    return df.select("*", inline(array(record)))


def _build_record_struct(fields: Column, layouts: Mapping[str, FileLayout]) -> Column:
    """Build a struct of a line's field count, its number of values to cast, and the typed columns of all layouts."""
    null_defaults = {
        c.name: lit(None).cast(c.dataType)
        for layout in layouts.values()
        for c in layout.schema
    }
    kinds_by_schema: dict[str, list[str]] = {}
    for kind, layout in layouts.items():
        kinds_by_schema.setdefault(layout.schema.json(), []).append(kind)

    records = []
    for kinds in kinds_by_schema.values():
        layout = layouts[kinds[0]]
        raw_values = {
            name: get(fields, index) for index, name in enumerate(layout.schema.names)
        }
        values = {
            "_n_fields": array_size(fields),
            "_n_to_parse": _count_non_null(
                raw_values[name] for name in _non_string_columns([layout])
            ),
            **null_defaults,
            **{
                column.name: try_cast_text(raw_values[column.name], column.dataType)
                for column in layout.schema
            },
        }
        record = struct(*[value.alias(name) for name, value in values.items()])
        records.append(when(col("file_kind").isin(kinds), record))
    return coalesce(*records)


def _non_string_columns(layouts: Iterable[FileLayout]) -> list[str]:
    """Return the sorted names of all non-string columns in the layouts."""
    return sorted(
        {
            column.name
            for layout in layouts
            for column in layout.schema
            if column.dataType != StringType()
        }
    )


def _count_non_null(values: Iterable[Column]) -> Column:
    return sum((value.isNotNull().cast("int") for value in values), lit(0))


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
