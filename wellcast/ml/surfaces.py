"""Predicted probability surfaces over a two-feature grid, for plotting as heat maps."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from wellcast.functions.values import as_number, named
from wellcast.ml.stage import PROBABILITIES
from wellcast.operators.frames import materialise_summary


def linspace_value(start: Column, stop: Column, index: Column, size: int) -> Column:
    """Return the value at ``index`` of ``size`` evenly spaced values, with exact endpoints ``start`` and ``stop``."""
    return when(index == size - 1, stop).otherwise(
        start + index * ((stop - start) / (size - 1))
    )


def build_feature_grid(
    df: DataFrame, x_col: str, y_col: str, size: int = 100
) -> DataFrame:
    """Build a ``size`` by ``size`` grid over the ranges of two columns. The grid is empty if either has no values.

    The origin is at the top left: ``x_col`` increases with ``i`` and ``y_col`` decreases with ``j``.
    """
    if size < 2:
        raise ValueError("a grid needs at least two points along each axis")
    x, y = as_number(x_col), as_number(y_col)
    bounds_df = df.agg(F.min(x), F.max(x), F.max(y), F.min(y)).toDF(
        "left", "right", "top", "bottom"
    )
    indices = explode(sequence(lit(0), lit(size - 1)))
    grid_df = (
        materialise_summary(bounds_df.dropna())
        .withColumn("i", indices)
        .withColumn("j", indices)
    )
    return grid_df.select(
        "i",
        "j",
        linspace_value(col("left"), col("right"), col("i"), size).alias(x_col),
        linspace_value(col("top"), col("bottom"), col("j"), size).alias(y_col),
    )


def score_grid(
    grid_df: DataFrame, model: Transformer, class_index: int = -1
) -> DataFrame:
    """Add one class's predicted ``probability`` to the grid. A negative index counts from the last class."""
    probability = element_at(
        PROBABILITIES, class_index + 1 if class_index >= 0 else class_index
    )
    return model.transform(grid_df).select(
        *map(named, grid_df.columns), probability.alias("probability")
    )


def surface_to_matrix(surface_df: DataFrame, y_col: str) -> DataFrame:
    """Return one row per ``j`` with its ``y_col`` value and a ``probabilities`` array ordered by ``i``."""
    sorted_points = array_sort(collect_list(struct("i", "probability")))
    return surface_df.groupBy("j", named(y_col)).agg(
        sorted_points["probability"].alias("probabilities")
    )
