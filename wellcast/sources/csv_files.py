"""Read CSV files from a file system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from wellcast.functions.csv_fields import NULL_TOKENS, split_fields, try_cast_text
from wellcast.functions.values import apply_once, nested_literal, named, null_if_in
from wellcast.operators.cells import unpivot_categorical
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.csv_lines import count_type_matches, narrowest_type
from wellcast.sources.csv_records import assemble_records, parse_fields
from wellcast.sources.storage import checkpoint


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read trusted CSV files with a header, unescaping doubled quotes and converting null tokens to null.

    Without a schema, the narrowest type that fits all values is inferred for each column. With one,
    a mismatched header or value fails the job. ``multi_line`` allows line breaks in quoted
    fields, at the cost of one shuffle. Large files are read in parallel in both modes.
    """
    if multi_line:
        raw_df = _read_multiline_csv(spark, path)
    else:
        raw_df = spark.read.csv(
            path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
        )
    if schema is not None and schema.names != raw_df.columns:
        raise ValueError(f"the header of {path} does not match the schema")
    return cast_columns(raw_df, schema or raw_df.columns, null_tokens)


def cast_columns(
    raw_df: DataFrame,
    columns: StructType | Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Cast string columns to a schema, inferring the narrowest types if only column names are given."""
    schema = (
        columns
        if isinstance(columns, StructType)
        else _infer_schema(raw_df, columns, null_tokens)
    )
    return raw_df.withColumns(
        {
            c.name: apply_once(
                null_if_in(named(c.name), null_tokens), partial(_cast_or_raise, c)
            )
            for c in schema
        }
    )


def read_delivery(
    spark: SparkSession, paths: Mapping[str, str], field_counts: Mapping[str, int]
) -> DataFrame:
    """Like :func:`read_lines`, but merge each multiline record into one row with its first line's ID and number.

    Lines are merged only if the resulting record matches ``field_counts`` for its file kind, so an
    unclosed quote invalidates only its own line and not the following ones.
    """
    lines = read_lines(spark, paths).withColumn(
        "id_shift", col("line_id") - col("line_no")
    )
    text = col("line_text")
    n_fields = nested_literal(dict(field_counts), "map<string,int>")[col("file_kind")]
    is_single_record = ~text.contains("\n") | array_size(split_fields(text)).eqNullSafe(
        n_fields
    )
    parts = posexplode(
        when(is_single_record, array(text)).otherwise(split(text, "\r?\n"))
    ).alias("place", "part")
    line_no = col("line_no") + col("place")
    return (
        assemble_records(lines, ["file_kind", "file_name", "id_shift"])
        .select("*", parts)
        .select(line_no + col("id_shift"), "file_kind", "file_name", line_no, "part")
        .toDF("line_id", "file_kind", "file_name", "line_no", "line_text")
    )


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one row per line from a path or glob for each file kind, preserving trailing carriage returns.

    File name order is treated as delivery order. Large files are read in multiple splits,
    with line numbers offset by the line counts of the preceding splits.
    """
    line_dfs = [
        spark.read.text(path, lineSep="\n").select(
            lit(kind).alias("file_kind"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece"),
            col("value").alias("line_text"),
        )
        for kind, path in paths.items()
    ]
    lines = checkpoint(
        reduce(DataFrame.unionByName, line_dfs).withColumn(
            "place", monotonically_increasing_id()
        )
    )

    split_keys = ["file_kind", "file_name", "piece"]
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("size"), F.min("place").alias("start")
    )
    windows = {
        "id_shift": Window.orderBy(split_keys),
        "no_shift": Window.partitionBy(split_keys[:2]).orderBy("piece"),
    }
    offsets = split_stats.withColumns(
        {
            name: F.sum("size").over(window) - col("size") - col("start") + 1
            for name, window in windows.items()
        }
    )
    return lines.join(broadcast_if_small(checkpoint(offsets), 512), split_keys).select(
        (col("place") + col("id_shift")).alias("line_id"),
        "file_kind",
        "file_name",
        (col("place") + col("no_shift")).cast("int").alias("line_no"),
        "line_text",
    )


def _read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    records = assemble_records(read_lines(spark, {"csv": path}), ["file_name"])
    headers = (
        records.filter("line_no = 1")
        .select(split_fields(col("line_text")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise ValueError(f"the files at {path} must share one readable header")
    ((names,),) = headers
    error_message = format_string(
        "malformed record in %s, line %d", "file_name", "line_no"
    )
    field_count_check = when(array_size("fields") == len(names), True).otherwise(
        raise_error(error_message)
    )
    columns = [get("fields", index).alias(name) for index, name in enumerate(names)]
    return (
        parse_fields(records, null_tokens=[""])
        .filter(field_count_check)
        .select(columns)
    )


def _infer_schema(
    text: DataFrame, columns: Sequence[str], null_tokens: Sequence[str]
) -> StructType:
    cells = unpivot_categorical(text, columns).withColumn(
        "text", null_if_in(col("category"), null_tokens)
    )
    type_counts = count_type_matches(cells, ["column_name"], "text")
    types = dict(type_counts.select("column_name", narrowest_type()).collect())
    return StructType(
        [
            StructField(name, DataType.fromDDL(types.get(name, "double")))
            for name in columns
        ]
    )


def _cast_or_raise(column: StructField, text: Column) -> Column:
    if isinstance(column.dataType, StringType):
        return text
    error_message = concat(
        lit(f"{column.name} is not a {column.dataType.simpleString()}: "), text
    )
    return when(
        text.isNotNull(),
        coalesce(try_cast_text(text, column.dataType), raise_error(error_message)),
    )
