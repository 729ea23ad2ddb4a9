"""Build a table's full data profile in long format, for use in reports and dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from wellcast.operators import frequencies, numeric
from wellcast.operators.columns import columns_by_type
from wellcast.operators.frames import materialise_summary

_PROFILE_COLUMN_TYPES = {
    "column_name": "string",
    "item": "string",
    "position": "int",
    "value_text": "string",
    "value_number": "double",
    "n_rows": "bigint",
}
_LISTED_VALUES = 10
_HISTOGRAM_BINS = 50

# Alert thresholds for the fraction of missing values or zeros, and for absolute skewness.
_ALERT_SHARE = 0.01
_ALERT_SKEWNESS = 20


def build_profile(
    counts_df: DataFrame, schema: StructType, max_cardinality: int
) -> DataFrame:
    """Profile a table from its :func:`value_counts` alone, so that the table itself is scanned only once.

    ``counts_df`` is read several times and should be cached.
    Each output row is identified by ``section``, ``column_name``, ``item`` and ``position``:

    ========== ============================================================================
    overview   row, column and missing cell counts for the whole table
    type       a column's data type in ``value_text``
    statistic  one measure of a column, named by ``item``
    histogram  a bin, with its lower edge in ``value_number`` and its count in ``n_rows``
    frequent   one of the most frequent values, ranked by ``position``
    extreme    one of the smallest or largest values, ranked by ``position``
    alert      a column is constant, unique, high-cardinality, often missing or 0, or skewed
    ========== ============================================================================
    """
    numeric_counts_df = counts_df.select(
        "column_name", col("value_number").alias("value"), "n_rows"
    ).filter("value IS NOT NULL")
    column_stats_df = materialise_summary(
        frequencies.summarise_columns(counts_df, schema, max_cardinality)
        .join(_value_measures(counts_df), "column_name", "left")
        .join(
            numeric.describe_distribution_from_counts(numeric_counts_df),
            "column_name",
            "left",
        )
    )
    types_df = column_stats_df.select(
        "column_name", col("data_type").alias("value_text")
    )
    bins_df = numeric.histograms_from_counts(
        numeric_counts_df, column_stats_df, _HISTOGRAM_BINS
    ).withColumnRenamed("n_values", "n_rows")
    lower_edge = (
        col("min_value")
        + col("bin") * (col("max_value") - col("min_value")) / _HISTOGRAM_BINS
    )
    frequent_df = frequencies.most_frequent_values(counts_df, _LISTED_VALUES)
    extremes_df = frequencies.smallest_and_largest_values(counts_df, _LISTED_VALUES)
    sections = [
        _build_section(
            "overview", _unpivot_measures(_build_overview(column_stats_df), [])
        ),
        _build_section("type", types_df, item=lit("data_type")),
        _build_section(
            "statistic", _unpivot_measures(column_stats_df, ["column_name"])
        ),
        _build_section(
            "histogram",
            bins_df,
            item=lit("bin"),
            position=col("bin"),
            value_number=lower_edge,
        ),
        _build_section(
            "frequent", frequent_df, item=lit("value"), position=col("rank")
        ),
        _build_section("extreme", extremes_df, item=col("side"), position=col("rank")),
        _build_section("alert", _build_alerts(column_stats_df)),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_section(name: str, df: DataFrame, **overrides: Column) -> DataFrame:
    exprs = {
        "position": lit(0),
        **{column: col(column) for column in df.columns},
        **overrides,
    }
    fields = [
        exprs.get(field, lit(None)).cast(data_type).alias(field)
        for field, data_type in _PROFILE_COLUMN_TYPES.items()
    ]
    return df.select(lit(name).alias("section"), *fields)


def _unpivot_measures(wide_df: DataFrame, id_cols: list[str]) -> DataFrame:
    measure_cols, _ = columns_by_type(wide_df)
    return wide_df.unpivot(id_cols, measure_cols, "item", "value_number").dropna(
        subset="value_number"
    )


def _value_measures(counts_df: DataFrame) -> DataFrame:
    """Compute each column's sum, negative value count and string length statistics."""
    n_rows = col("n_rows")
    numeric_value = col("value_number")
    length = F.length("value_text")
    return counts_df.groupBy("column_name").agg(
        F.sum(numeric_value * n_rows).alias("sum"),
        F.sum((numeric_value < 0).cast("int") * n_rows).alias("n_negative"),
        F.min(length).alias("min_length"),
        (F.sum(length * n_rows) / F.sum(when(length.isNotNull(), n_rows))).alias(
            "mean_length"
        ),
        F.max(length).alias("max_length"),
    )


def _build_overview(column_stats_df: DataFrame) -> DataFrame:
    return column_stats_df.agg(
        F.max("n_rows").alias("n_rows"),
        count("*").alias("n_columns"),
        count("n_zeros").alias("n_numeric_columns"),
        count_if(col("n_missing") > 0).alias("n_columns_with_missing"),
        count_if(col("n_distinct") == 0).alias("n_columns_all_missing"),
        F.sum("n_missing").alias("n_missing_cells"),
        try_divide(F.sum("n_missing"), F.sum("n_rows")).alias("missing_cell_share"),
    )


def _build_alerts(column_stats_df: DataFrame) -> DataFrame:
    rules = {
        "constant": col("is_constant"),
        "unique": col("is_unique") & (col("n_rows") > 0),
        "high_cardinality": col("is_high_cardinality"),
        "missing": col("missing_share") > _ALERT_SHARE,
        "zeros": try_divide("n_zeros", "n_rows") > _ALERT_SHARE,
        "skewed": F.abs("skewness") > _ALERT_SKEWNESS,
    }
    triggered_alerts = array_compact(
        array(*[when(rule, name) for name, rule in rules.items()])
    )
    return column_stats_df.select(
        "column_name", explode(triggered_alerts).alias("item")
    )
