"""Imputation and scaling of numeric columns using statistics fitted on the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, var_pop, when

from wellcast.functions.values import as_number
from wellcast.ml.stage import StageParam, Stage
from wellcast.operators.cells import unpivot_numeric
from wellcast.operators.numeric import approximate_quantiles
from wellcast.operators.quantiles import exact_quantiles

# Scaled values below this magnitude are treated as floating-point error on a value equal to the mean.
ZERO_TOLERANCE = 1e-9


class ColumnStats(NamedTuple):
    """Mean and population variance of a column's non-missing values, and the fraction of rows that have a value."""

    mean: float
    variance: float
    present: float


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics for each column with at least one value. Constant columns have no rounding error."""
    if not columns:
        return {}
    is_constant = F.min("value") == F.max("value")
    stats_df = (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop("value")),
            count("value") / count("*"),
        )
    )
    column_stats = {
        name: ColumnStats(*stats)
        for name, *stats in stats_df.dropna(subset="mean").collect()
    }
    return {name: column_stats[name] for name in columns if name in column_stats}


def stddev_or_one(variance: float) -> float:
    """Return the standard deviation, or 1.0 if it is zero so that constant columns are only centred."""
    return math.sqrt(variance) or 1.0


def standardise_value(value: Column, mean: float, scale: float) -> Column:
    scaled = (value - mean) / scale
    return when(F.abs(scaled) < ZERO_TOLERANCE, 0.0).otherwise(scaled)


class NumericImputer(Stage, Estimator):
    """Fits a fill value for each column's nulls and NaNs.

    Unlike MLlib's ``Imputer``, this does not round the mean of integer columns, use the lower of
    two middle values as the median, or fail on an empty column.
    """

    inputCols = StageParam("numeric columns, which are replaced by filled doubles")
    strategy = StageParam("'mean', 'median' or 'approximate_median'", "mean")
    rankError = StageParam(
        "how far from the middle, as a share of the values, an approximate median may lie",
        0.001,
    )

    def _fit(self, dataset: DataFrame) -> NumericImputerModel:
        columns = self["inputCols"]
        strategy = self["strategy"]
        if strategy == "mean":
            fill_values = {
                name: stats.mean
                for name, stats in compute_column_stats(dataset, columns).items()
            }
        elif strategy == "median":
            medians = exact_quantiles(
                unpivot_numeric(dataset, columns), "value", ["column_name"], [0.5]
            )
            fill_values = {name: median for (name,), (median,) in medians.items()}
        elif strategy == "approximate_median":
            median = approximate_quantiles(col("value"), [0.5], self["rankError"])[0]
            fill_values = dict(
                unpivot_numeric(dataset, columns)
                .groupBy("column_name")
                .agg(median)
                .collect()
            )
        else:
            raise ValueError(f"unknown strategy: {strategy}")
        return NumericImputerModel(
            fills={name: fill_values.get(name) for name in columns}
        )


class NumericImputerModel(Stage, Model):
    fills = StageParam(
        "the fill of each column; a column that had no value has None and becomes null throughout"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (
                    _null_double()
                    if fill_value is None
                    else coalesce(as_number(name), lit(fill_value))
                )
                for name, fill_value in self["fills"].items()
            }
        )


class Scaler(Stage, Estimator):
    """Fits each column's mean and population standard deviation for standardisation. Missing values are preserved."""

    inputCols = StageParam("numeric columns, which are replaced by scaled doubles")

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        column_stats = compute_column_stats(dataset, self["inputCols"])
        scaling = {
            name: [stats.mean, stddev_or_one(stats.variance)]
            for name, stats in column_stats.items()
        }
        return ScalerModel(
            scaling={name: scaling.get(name) for name in self["inputCols"]}
        )


class ScalerModel(Stage, Model):
    scaling = StageParam(
        "mean and scale of each column; a column that had no value has None and becomes null"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: (
                    _null_double()
                    if mean_and_scale is None
                    else standardise_value(as_number(name), *mean_and_scale)
                )
                for name, mean_and_scale in self["scaling"].items()
            }
        )


def _null_double() -> Column:
    return lit(None).cast("double")
