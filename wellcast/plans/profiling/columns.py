"""Jobs that profile the raw columns of the training pumps, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from wellcast import schema
from wellcast.operators import cardinality, frequencies, numeric
from wellcast.operators.cells import aggregate_columns, value_counts
from wellcast.operators.columns import columns_by_type
from wellcast.operators.frames import cached
from wellcast.operators.ranking import top_k
from wellcast.operators.redundancy import column_dependencies
from wellcast.operators.report import build_profile
from wellcast.operators.split import SPLIT, TRAIN, filter_split
from wellcast.plans.datasets import load_labelled_pumps, split_pumps
from wellcast.schema import KEY, MAX_CATEGORIES, NUMERIC_COLUMNS
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.sources.storage import scratch_tables


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` labelled pumps by id, limited to the columns that models use."""
    pumps = PumpTables(spark, data_dir).labelled(schema.FEATURE_COLUMNS)
    return top_k(pumps, n_rows, [KEY], name="position").select(
        "position", *pumps.columns
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and missing, distinct and zero counts, with alerts for unusable columns.

    All counts are exact, and text is compared without normalisation. A column is flagged if it is constant,
    is unique on every row, or has too many distinct text values to one-hot encode.
    """
    pumps = PumpTables(spark, data_dir).features
    return frequencies.summarise_columns(
        value_counts(pumps, pumps.columns), pumps.schema, MAX_CATEGORIES
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each non-numeric column."""
    pumps = PumpTables(spark, data_dir).features
    return cardinality.distinct_counts(pumps, columns_by_type(pumps)[1])


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-numeric column's cardinality, with an exact check of whether it is low enough to encode.

    A single pass builds one sketch per column, so no values are shuffled.
    """
    pumps = PumpTables(spark, data_dir).features
    return cardinality.estimate_cardinality(
        pumps, columns_by_type(pumps)[1], MAX_CATEGORIES
    )


def frequent_values(
    spark: SparkSession, data_dir: str, n_values: int = 10
) -> DataFrame:
    """Return each column's most frequent values, to reveal placeholders and dominant categories.

    Missing values are not listed, but count towards the ``share`` denominator. Ties go to the smaller value.
    """
    pumps = PumpTables(spark, data_dir).features
    top_values = frequencies.most_frequent_values(
        value_counts(pumps, schema.ATTRIBUTES), n_values
    )
    share = col("n_rows") / pumps.select(count("*")).scalar()
    return top_values.select(
        "column_name",
        "rank",
        "value_text",
        "value_number",
        "n_rows",
        share.alias("share"),
    )


def frequent_values_approx(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Find each text column's heavy hitters (frequency of at least ``1 / one_in``) without counting rare values."""
    heavy_hitters = frequencies.find_heavy_hitters(
        PumpTables(spark, data_dir).features, schema.TEXT_COLUMNS, one_in
    )
    return heavy_hitters.withColumnRenamed("n_rows", "rows_estimate")


def extreme_values(spark: SparkSession, data_dir: str, n_values: int = 10) -> DataFrame:
    """Return the smallest and largest values of each numeric column, to reveal data entry errors."""
    extremes = frequencies.smallest_and_largest_values(
        value_counts(PumpTables(spark, data_dir).features, NUMERIC_COLUMNS), n_values
    )
    return extremes.select(
        "column_name", "side", "rank", col("value_number").alias("value"), "n_rows"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column.

    Placeholders are included so that they show up in the statistics. Quartiles interpolate between adjacent values.
    """
    summary = numeric.describe(PumpTables(spark, data_dir).features, NUMERIC_COLUMNS)
    return summary.select("column_name", "n_values", *numeric.SUMMARY_STATS)


def describe_numeric_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Summarise each numeric column in a single pass, with quartiles accurate to within ``rank_error`` in rank."""
    summary = numeric.describe_approx(
        PumpTables(spark, data_dir).features, NUMERIC_COLUMNS, rank_error
    )
    return summary.select("column_name", "n_values", *numeric.SUMMARY_STATS)


def numeric_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tail percentiles, IQR, MAD, skewness and kurtosis of each numeric column.

    ``mad`` is the median absolute deviation. Skewness and excess kurtosis are corrected for sample
    size, and are null for a constant column.
    """
    stats = numeric.describe_distribution(
        PumpTables(spark, data_dir).features, NUMERIC_COLUMNS
    )
    return stats.select(
        "column_name", "n_values", "p05", "p95", "iqr", "mad", "skewness", "kurtosis"
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return numeric.histograms(
        PumpTables(spark, data_dir).features, NUMERIC_COLUMNS, n_bins
    )


def placeholder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value placeholders (zero or the near-zero latitude) by region."""

    def build_aggregations(name: str) -> dict[str, Column]:
        value = col(name)
        return {
            "n_rows": count("*"),
            "n_null": count_if(value.isNull()),
            "n_zero": count_if(value == 0),
            "n_near_zero": count_if(
                value.isin(*schema.PLACEHOLDERS[name]) & (value != 0)
            ),
        }

    counts = aggregate_columns(
        PumpTables(spark, data_dir).features,
        list(schema.PLACEHOLDERS),
        build_aggregations,
        ["region"],
    )
    return counts.withColumn(
        "missing_share", expr("(n_null + n_zero + n_near_zero) / n_rows")
    )


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between categorical columns, to help decide which to drop.

    Returns one row per ordered pair of low-cardinality text columns. ``column_a`` determines
    ``column_b`` if each value of the first maps to a single value of the second, and ``n_exceptions``
    counts the rows that violate the dependency.
    """
    return column_dependencies(
        PumpTables(spark, data_dir).features, schema.TEXT_COLUMNS, MAX_CATEGORIES
    )


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ``profile`` of the train split: overview, statistics, histograms, values and alerts.

    The profile is a long-format table with one row per metric; :func:`build_profile` lists its sections. Labels are
    joined once, and values are counted on a compressed copy of the train rows that is deleted when the job ends.
    """
    train_df = filter_split(
        split_pumps(load_labelled_pumps(PumpTables(spark, data_dir))), TRAIN
    ).drop(SPLIT)
    with scratch_tables(spark, "train") as materialise, cached(
        value_counts(materialise(train_df), train_df.columns)
    ) as counts:
        return (
            Outputs(spark, output_dir)
            .table("profile")
            .replace(build_profile(counts, train_df.schema, MAX_CATEGORIES))
        )
