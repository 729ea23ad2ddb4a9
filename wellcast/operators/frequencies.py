"""Frequency-based column profiling. Most functions take the output of :func:`value_counts` so it can be reused."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructType

from wellcast.functions.values import as_category
from wellcast.operators.cells import unpivot_categorical, has_value
from wellcast.operators.frames import create_local_df
from wellcast.operators.ranking import top_k


def summarise_columns(
    counts: DataFrame, schema: StructType, max_cardinality: int
) -> DataFrame:
    """Return missing, distinct, singleton and zero counts for each column in ``schema``.

    Also flags constant, unique and high-cardinality columns.
    """
    n_rows = col("n_rows")
    column_stats = counts.groupBy("column_name").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(when(~has_value(), n_rows)).alias("n_missing"),
        count_if(has_value()).alias("n_distinct"),
        count_if(has_value() & (n_rows == 1)).alias("n_singletons"),
        F.sum(when(col("value_number") == 0, n_rows)).alias("n_zeros"),
    )
    metadata_df = create_local_df(
        counts.sparkSession,
        [
            (f.name, f.dataType.simpleString(), isinstance(f.dataType, NumericType))
            for f in schema
        ],
        "column_name string, data_type string, is_numeric boolean",
    )
    n_distinct = col("n_distinct")
    summary = metadata_df.join(broadcast(column_stats), "column_name", "left").fillna(0)
    return summary.select(
        "column_name",
        "data_type",
        "n_rows",
        "n_missing",
        try_divide("n_missing", "n_rows").alias("missing_share"),
        "n_distinct",
        "n_singletons",
        when(col("is_numeric"), col("n_zeros")).alias("n_zeros"),
        (n_distinct == 1).alias("is_constant"),
        (n_distinct == n_rows).alias("is_unique"),
        ((col("data_type") == "string") & (n_distinct > max_cardinality)).alias(
            "is_high_cardinality"
        ),
    )


def most_frequent_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent values with their ``rank``. Ties go to the smaller value."""
    order_by = [desc("n_rows"), "value_number", "value_text"]
    return top_k(counts.filter(has_value()), k, order_by, by=["column_name"])


def smallest_and_largest_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each numeric column's ``k`` smallest and largest values, with a ``rank`` within each ``side``."""
    numeric_counts = counts.filter(col("value_number").isNotNull())
    smallest, largest = (
        top_k(
            numeric_counts, k, [sort_order("value_number")], by=["column_name"]
        ).withColumn("side", lit(side))
        for side, sort_order in (("smallest", asc), ("largest", desc))
    )
    return smallest.unionByName(largest)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Return values found in at least ``1 / inverse_support`` of rows, with their counts and the total row count.

    The first pass keeps ``inverse_support`` counters per column to find candidates, with no false negatives.
    The second pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    string_df = df.select(
        *[
            as_category(name).alias(f"text_{index}")
            for index, name in enumerate(columns)
        ]
    )
    frequent_items = string_df.freqItems(
        string_df.columns, 1 / (inverse_support + 1)
    ).first()
    pairs = [
        (name, value)
        for name, values in zip(columns, frequent_items)
        for value in values
        if value is not None
    ]
    candidates = create_local_df(
        df.sparkSession, pairs, "column_name string, category string"
    )
    matches = unpivot_categorical(df, columns).join(
        broadcast(candidates), candidates.columns, "left_semi"
    )
    counts = matches.groupBy("column_name", col("category").alias("value")).agg(
        count("*").alias("n_rows")
    )
    with_total = counts.withColumn("table_rows", lit(df.count()).cast("bigint"))
    return with_total.filter(col("n_rows") * inverse_support >= col("table_rows"))
