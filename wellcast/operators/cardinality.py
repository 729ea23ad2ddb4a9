"""Column cardinality statistics and cardinality-based feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from wellcast.functions.values import as_category, named
from wellcast.operators.cells import (
    aggregate_columns,
    fill_missing_column_counts,
    aggregate_by_category,
)
from wellcast.operators.columns import columns_by_type
from wellcast.operators.frames import create_local_df
from wellcast.operators.ranking import top_k

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that size, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values, ``n_distinct``, per ``column_name``."""
    counts = (
        aggregate_by_category(df, columns)
        .groupBy("column_name")
        .agg(count("category").alias("n_distinct"))
    )
    return fill_missing_column_counts(counts, columns, ["n_distinct"])


def filter_by_cardinality(category_stats: DataFrame, max_cardinality: int) -> DataFrame:
    """Keep the rows for columns with at most ``max_cardinality`` distinct non-null values.

    Expects one row per ``column_name`` and ``category``. Only ``max_cardinality + 2`` rows are needed
    to exclude a column, so a high-cardinality column is never shuffled in full to a single task.
    """
    top_values = top_k(
        category_stats,
        max_cardinality + 2,
        ["category"],
        by=["column_name"],
        name="_place",
    )
    with_cardinality = top_values.withColumn(
        "_values", count("category").over(Window.partitionBy("column_name"))
    )
    return with_cardinality.filter(col("_values") <= max_cardinality).drop(
        "_place", "_values"
    )


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> DataFrame:
    """Return ``n_values``, ``distinct_estimate`` and ``is_low_cardinality`` per column.

    The flag is exact and marks columns with at most ``max_cardinality`` distinct values.
    Runs in a single pass and shuffles only sketches.
    """
    if max_cardinality >= 2**_SKETCH_BITS:
        raise ValueError(f"sketches count exactly only below {2**_SKETCH_BITS} values")

    def build_aggs(name: str) -> dict[str, Column]:
        # Add a prefix because sketches ignore empty strings, which are valid values here.
        sketch = theta_sketch_agg(concat(lit("="), as_category(name)), _SKETCH_BITS)
        return {
            "n_values": count(named(name)),
            "distinct_estimate": theta_sketch_estimate(sketch),
        }

    estimates = aggregate_columns(df, columns, build_aggs)
    return estimates.withColumn(
        "is_low_cardinality", col("distinct_estimate") <= max_cardinality
    )


def low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> list[str]:
    """Return the columns with at most ``max_cardinality`` distinct non-null values.

    Excluding the other columns avoids shuffling free text.
    """
    estimates = (
        estimate_cardinality(df, columns, max_cardinality).collect() if columns else []
    )
    return [row.column_name for row in estimates if row.is_low_cardinality]


def collect_small_vocabularies(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> dict[str, list[str]]:
    """Collect the sorted distinct non-null values of each column that has at most ``max_cardinality`` of them."""
    eligible_cols = low_cardinality_columns(df, columns, max_cardinality)
    if not eligible_cols:
        return {}
    vocab_df = (
        aggregate_by_category(df, eligible_cols)
        .groupBy("column_name")
        .agg(array_sort(collect_list("category")))
    )
    return {name: [] for name in eligible_cols} | dict(vocab_df.collect())


def assign_feature_roles(
    df: DataFrame, columns: Sequence[str], unused: Sequence[str], max_cardinality: int
) -> DataFrame:
    """Assign each column a ``role`` in a linear model, and a ``feature_position`` if it is a feature.

    Numeric columns come first, then those with at most ``max_cardinality`` distinct values, both in table order.
    """
    numeric_cols, other_cols = columns_by_type(df, columns)
    metadata_df = create_local_df(
        df.sparkSession,
        [
            (name, index, name in numeric_cols, name in unused)
            for index, name in enumerate(columns)
        ],
        "column_name string, place int, is_numeric boolean, is_unused boolean",
    )
    role = (
        when(col("is_unused"), "unused")
        .when(col("is_numeric"), "numeric")
        .when(col("n_distinct") <= max_cardinality, "category")
        .otherwise("high_cardinality")
    )
    is_feature = col("role").isin("numeric", "category")
    position = row_number().over(
        Window.partitionBy(is_feature).orderBy(desc("is_numeric"), "place")
    )
    roles = metadata_df.join(
        broadcast(distinct_counts(df, other_cols)), "column_name", "left"
    ).withColumn("role", role)
    return roles.select(
        "column_name",
        "is_numeric",
        "n_distinct",
        "role",
        when(is_feature, position).alias("feature_position"),
    )


def count_unseen_values(
    reference_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the values in ``new_df`` that are absent from ``reference_df`` and the rows affected.

    Aggregates the union of both tables instead of joining them, to avoid join skew on frequent values.
    """
    values = [as_category(name).alias(name) for name in columns]
    union_df = reference_df.select(*values, lit(False).alias("_is_new")).union(
        new_df.select(*values, lit(True))
    )
    aggs = count_if("_is_new").alias("n_new"), bool_and("_is_new").alias("only_new")
    category_stats = aggregate_by_category(union_df, columns, *aggs)
    is_unseen = col("only_new") & col("category").isNotNull()
    is_unseen_null = col("only_new") & col("category").isNull()
    n_unseen_rows = F.sum(when(is_unseen, col("n_new")).otherwise(0))
    report = category_stats.groupBy("column_name").agg(
        count_if(is_unseen).alias("n_unseen_values"),
        n_unseen_rows.alias("n_unseen_rows"),
        try_divide(n_unseen_rows, F.sum("n_new")).alias("unseen_share"),
        F.sum(when(is_unseen_null, col("n_new"))).alias("n_unseen_nulls"),
        F.min(when(is_unseen, struct(-col("n_new"), "category")))["category"].alias(
            "top_unseen"
        ),
    )
    return fill_missing_column_counts(
        report, columns, ["n_unseen_values", "n_unseen_rows", "n_unseen_nulls"]
    )
