"""Summary statistics for numeric columns. Only null and NaN values are excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wellcast.functions.values import as_number
from wellcast.operators.cells import (
    aggregate_columns,
    fill_missing_column_counts,
    unpivot_numeric,
)
from wellcast.operators.frames import materialise_summary, create_local_df
from wellcast.operators.joins import natural_join
from wellcast.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = ["mean", "std", "min_value", *QUARTILES, "max_value"]


def moments(value: Column) -> dict[str, Column]:
    """Return aggregate expressions for the counts, mean, sample standard deviation, min and max of a double column."""
    return {
        "n_values": count(value),
        "n_missing": count("*") - count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def column_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``min_value`` and ``max_value`` per ``column_name``."""
    return aggregate_columns(
        df,
        columns,
        lambda name: {
            "min_value": F.min(as_number(name)),
            "max_value": F.max(as_number(name)),
        },
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments and exact quartiles per column, optionally for a small number of groups."""
    quartiles = _quantile_table(
        unpivot_numeric(df, columns, keep=by), [*by, "column_name"], QUARTILES
    )
    summary = aggregate_columns(df, columns, lambda name: moments(as_number(name)), by)
    return natural_join(summary, broadcast(quartiles), "left")


def describe_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`describe` in a single pass, with quartiles within ``rank_error`` of their true rank."""

    def build_aggs(name: str) -> dict[str, Column]:
        quartiles = approximate_quantiles(
            as_number(name), list(QUARTILES.values()), rank_error
        )
        return {
            **moments(as_number(name)),
            **{label: quartiles[index] for index, label in enumerate(QUARTILES)},
        }

    return aggregate_columns(df, columns, build_aggs)


def approximate_quantiles(
    value: Column, probabilities: list[float], rank_error: float
) -> Column:
    """Return an aggregate for an array of approximate quantiles. Sketch accuracy is doubled to allow for rounding."""
    return percentile_approx(value, probabilities, round(2 / rank_error))


def describe_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`describe` statistics plus tail percentiles, IQR, MAD and bias-corrected skewness and kurtosis."""
    return fill_missing_column_counts(
        describe_distribution_from_counts(_unpivot_with_unit_counts(df, columns)),
        columns,
        ["n_values"],
    )


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int = 50) -> DataFrame:
    """Return ``n_values`` for each of ``n_bins`` equal-width bins per column, including empty bins.

    A constant column has only bin 0, and a column without values has no bins.
    """
    return histograms_from_counts(
        _unpivot_with_unit_counts(df, columns),
        materialise_summary(column_bounds(df, columns)),
        n_bins,
    )


def describe_distribution_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`describe_distribution` from rows of ``column_name``, a non-null ``value`` and its ``n_rows``."""
    probabilities = {
        "min_value": 0.0,
        "p05": 0.05,
        **QUARTILES,
        "p95": 0.95,
        "max_value": 1.0,
    }
    quantiles = _quantile_table(counts, ["column_name"], probabilities, "n_rows")
    # Centre on the median for numerical stability: it is always within one standard deviation of the mean.
    offsets = counts.join(broadcast(quantiles), "column_name").selectExpr(
        "column_name",
        "n_rows",
        "value - median AS offset",
        "abs(value - median) AS value",
    )
    quantiles_with_mad = quantiles.join(
        _quantile_table(offsets, ["column_name"], {"mad": 0.5}, "n_rows"), "column_name"
    )
    shifted_moments = offsets.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        *[
            expr(f"sum(n_rows{' * offset' * k}) / sum(n_rows) AS s{k}")
            for k in (1, 2, 3, 4)
        ],
    )
    central_moments = shifted_moments.join(
        broadcast(quantiles_with_mad), "column_name"
    ).selectExpr(
        "*",
        "double(n_values) AS n",
        "s2 - s1 * s1 AS m2",
        "s3 - 3 * s1 * s2 + 2 * pow(s1, 3) AS m3",
        "s4 - 4 * s1 * s3 + 6 * s1 * s1 * s2 - 3 * pow(s1, 4) AS m4",
    )
    return central_moments.selectExpr(
        "column_name",
        "n_values",
        "median + s1 AS mean",
        "IF(n > 1, sqrt(m2 * n / (n - 1)), NULL) AS std",
        *probabilities,
        "q3 - q1 AS iqr",
        "mad",
        "IF(n > 2, sqrt(n * (n - 1)) / (n - 2) * try_divide(m3, pow(m2, 1.5)), NULL) AS skewness",
        "IF(n > 3, (n - 1) / (n - 2) / (n - 3) * ((n + 1) * try_divide(m4, m2 * m2) - 3 * (n - 1)), NULL) AS kurtosis",
    )


def histograms_from_counts(
    counts: DataFrame, bounds: DataFrame, n_bins: int
) -> DataFrame:
    """Compute :func:`histograms` from value counts, given each column's ``min_value`` and ``max_value``."""
    ranges = bounds.select("column_name", "min_value", "max_value").dropna()
    low, high = col("min_value"), col("max_value")
    last_bin = when(low < high, n_bins - 1).otherwise(0)
    bin_index = least(
        floor(try_divide(n_bins * (col("value") - low), high - low)), last_bin
    )
    binned_df = counts.join(broadcast(ranges), "column_name").withColumn(
        "bin", bin_index.cast("int")
    )
    bin_counts = binned_df.groupBy("column_name", "bin").agg(
        F.sum("n_rows").alias("n_values")
    )
    all_bins = ranges.select(
        "column_name", explode(sequence(lit(0), last_bin)).alias("bin"), low, high
    )
    return all_bins.join(broadcast(bin_counts), ["column_name", "bin"], "left").fillna(
        0, ["n_values"]
    )


def _unpivot_with_unit_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_numeric(df, columns).dropna().withColumn("n_rows", lit(1))


def _quantile_table(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    quantiles = exact_quantiles(
        df, "value", by, list(probabilities.values()), weight_col
    )
    schema = StructType(
        [df.schema[name] for name in by]
        + [StructField(name, DoubleType()) for name in probabilities]
    )
    return create_local_df(
        df.sparkSession,
        [(*group, *values) for group, values in quantiles.items()],
        schema,
    )
