"""Unpivot and aggregate many columns with a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from wellcast.functions.values import (
    as_category,
    as_number,
    nested_literal,
    named,
    quote_identifier,
)
from wellcast.operators.columns import columns_by_type
from wellcast.operators.frames import create_local_df, partition_count

# High-cardinality threshold. Above it, the number of partitions used for counting must scale with the row count.
_MAX_FEW_VALUES = 100_000
_BUCKETS_PER_TASK = 256


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` (a double, null if missing), retaining ``keep``."""
    return _with_column_names(
        df.select(*map(named, keep), _cells(columns, as_number, "value")), columns
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category`` (the value as a string), retaining ``keep``."""
    return _with_column_names(
        df.select(*map(named, keep), _cells(columns, as_category, "category")), columns
    )


def aggregate_by_category(
    df: DataFrame, columns: Sequence[str], *aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``aggs`` per group, ``column_name`` and ``category``, including the null category."""
    long_df = df.select("*", _cells(columns, as_category, "_category"))
    grouped = long_df.groupBy(
        *map(named, by), "_place", col("_category").alias("category")
    )
    return _with_column_names(grouped.agg(count("*").alias("n_rows"), *aggs), columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and distinct value, given as ``value_text`` or ``value_number``.

    Both are null for missing values. Columns are counted separately by type, so integers stay
    distinct even beyond double precision. A large table is scanned several times, first to
    detect high-cardinality columns, so it should be materialised or cached.
    """
    numeric_cols, text_cols = columns_by_type(df, columns)
    integral_cols = [
        name
        for name in numeric_cols
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    fractional_cols = [name for name in numeric_cols if name not in integral_cols]
    n_rows = df.count()
    high_cardinality = (
        _detect_high_cardinality_columns(df, columns)
        if n_rows > _MAX_FEW_VALUES
        else set()
    )

    def count_values(
        names: list[str], to_column: Callable[[str], Column], *value_exprs: str
    ) -> DataFrame:
        count_dfs = []
        if low_card_cols := [name for name in names if name not in high_cardinality]:
            count_dfs.append(
                _with_column_names(
                    df.select(_cells(low_card_cols, to_column, "value"))
                    .groupBy("_place", "value")
                    .count(),
                    low_card_cols,
                )
            )
        if high_card_cols := [name for name in names if name in high_cardinality]:
            long_df = df.select(_cells(high_card_cols, to_column, "value"))
            count_dfs.append(
                _with_column_names(
                    _count_values_partitioned(long_df, n_rows * len(high_card_cols)),
                    high_card_cols,
                )
            )
        return reduce(DataFrame.union, count_dfs).selectExpr(
            "column_name", *value_exprs, "count"
        )

    type_specs = [
        (text_cols, as_category, "value", "double(NULL)"),
        (integral_cols, named, "string(NULL)", "double(value)"),
        (fractional_cols, as_number, "string(NULL)", "value"),
    ]
    counts = reduce(
        DataFrame.union, [count_values(*spec) for spec in type_specs if spec[0]]
    )
    return counts.toDF("column_name", "value_text", "value_number", "n_rows")


def has_value() -> Column:
    """Return a predicate matching the rows of :func:`value_counts` whose value is not missing."""
    return col("value_text").isNotNull() | col("value_number").isNotNull()


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``build_aggs`` results per group and ``column_name``, using a single wide aggregation."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(alias) for alias, expr in build_aggs(name).items()],
        )
        for name in columns
    ]
    keys = [named(name) for name in by]
    return (
        df.groupBy(*keys)
        .agg(array(*column_structs).alias("_columns"))
        .select(*keys, inline("_columns"))
    )


def fill_missing_column_counts(
    column_stats: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from ``column_stats``, filling the ``counts`` columns with 0."""
    names_df = create_local_df(
        column_stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(column_stats), "column_name", "left").fillna(
        0, list(counts)
    )


def _detect_high_cardinality_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the likely high-cardinality columns. This affects only the counting strategy, never the counts.

    Hashing n distinct values into n buckets fills about 63% of them. A 64-bit bitmap per column
    tracks which of the first buckets are occupied.
    """
    bucket_exprs = [
        f"least(pmod(hash({quote_identifier(name)}), {_MAX_FEW_VALUES}), 63)"
        for name in columns
    ]
    bit_counts = df.selectExpr(
        *[f"bit_count(bit_or(shiftleft(1L, {expr})))" for expr in bucket_exprs]
    ).first()
    return {
        name for name, n_occupied in zip(columns, bit_counts) if n_occupied > 0.63 * 64
    }


def _count_values_partitioned(long_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``count`` per ``_place`` and ``value``, bounding the number of values in each partition.

    Spark sizes aggregation partitions by compressed bytes, which can give one task many millions of short values.
    Rows are therefore hashed into buckets and repartitioned based on row count. The few buckets skewed by a
    frequent value skip the repartition and use map-side aggregation, so that value cannot overload a task.
    """
    n_partitions = partition_count(long_df.sparkSession, n_rows)
    bucketed = long_df.withColumn(
        "_bucket",
        pmod(xxhash64("_place", "value"), lit(n_partitions * _BUCKETS_PER_TASK)),
    )
    skewed_buckets = (
        bucketed.groupBy("_bucket")
        .count()
        .filter(col("count") > n_rows / n_partitions / 2)
        .collect()
    )
    is_skewed = col("_bucket").isin([bucket for bucket, _ in skewed_buckets])
    subsets = bucketed.filter(~is_skewed).repartition(
        n_partitions, "_bucket"
    ), bucketed.filter(is_skewed)
    count_dfs = [
        subset.groupBy("_bucket", "_place", "value").count() for subset in subsets
    ]
    return reduce(DataFrame.union, count_dfs).drop("_bucket")


def _cells(
    columns: Sequence[str], to_column: Callable[[str], Column], name: str
) -> Column:
    """Explode ``columns`` into one row per value, tagged with the column index ``_place``.

    Grouping by the index costs half as much as grouping by the column name.
    """
    if not columns:
        raise ValueError("at least one column is needed")
    return posexplode(array(*map(to_column, columns))).alias("_place", name)


def _with_column_names(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_name = nested_literal(list(columns), "array<string>")[col("_place")]
    return long_df.withColumn("_place", column_name).withColumnRenamed(
        "_place", "column_name"
    )
