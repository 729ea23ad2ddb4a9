"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

The MCD estimate is the mean and covariance of the most tightly clustered half of a group. It is computed
with concentration steps (Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise median:
select the half closest to the current estimate, then refit on it. A floor is added to each variance to
keep the matrix invertible when most rows share a coordinate value (Boudt et al., 2020).

Each step aggregates all rows once into narrow distance bins. Groups are never sorted or collected,
so heavily skewed groups are safe, and the estimates remain a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    least,
    lit,
    log,
    median,
    rint,
)

from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint

_SUPPORT_FRACTION = 0.5
_GRID = 1024
_BINS_PER_LOG_UNIT = 32
_LOG_DETERMINANT_TOLERANCE = 0.01


def quantize(value: Column) -> Column:
    """Round a coordinate to a binary fraction, which makes sums order-independent and reduces cardinality."""
    return rint(value * _GRID) / _GRID


def fit_estimates(
    points: DataFrame, stddev_floors: Sequence[float], max_steps: int = 20
) -> DataFrame:
    """Estimate ``centre`` and ``precision`` (upper triangle, row-major) per ``cohort`` from the ``point`` column.

    Points are arrays of coordinates rounded with :func:`quantize`, and ``stddev_floors`` gives the minimum standard
    deviation of each coordinate. Iteration stops once no cohort's log-determinant changes by more than 0.01.
    """
    n_dimensions = len(stddev_floors)
    medians = array(*[median(col("point")[i]) for i in range(n_dimensions)])
    initial_precision = [
        stddev_floors[i] ** -2.0 if i == j else 0.0 for i, j in _cells(n_dimensions)
    ]
    initial_columns = {
        "precision": lit(initial_precision),
        "log_determinant": lit(math.inf),
    }
    estimates = checkpoint(
        points.groupBy("cohort")
        .agg(medians.alias("centre"))
        .withColumns(initial_columns)
    )
    for _ in range(max_steps):
        estimates = checkpoint(
            _invert_covariances(
                _fit_nearest_half(with_estimates(points, estimates), stddev_floors),
                n_dimensions,
            )
        )
        if estimates.filter(
            F.abs(col("before") - col("log_determinant")) > _LOG_DETERMINANT_TOLERANCE
        ).isEmpty():
            break
    return estimates.select("cohort", "centre", "precision")


def with_estimates(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Left join the estimates on ``cohort``. Rows whose cohort has no estimate get nulls."""
    return points.join(broadcast_if_small(estimates, 512), "cohort", "left")


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = [
        f"{1 if i == j else 2} * precision[{index}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for index, (i, j) in enumerate(_cells(n_dimensions))
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _consistency_factor(n_dimensions: int) -> float:
    """Return the factor that scales the covariance of the central half of normal data to the full covariance."""
    cutoff = chi_square_quantile(_SUPPORT_FRACTION, n_dimensions)
    dof = n_dimensions + 2
    return _SUPPORT_FRACTION / _wilson_hilferty_distribution(dof).cdf(
        (cutoff / dof) ** (1 / 3)
    )


def _cells(n_dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dimensions), 2))


def _cell_column_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _fit_nearest_half(
    points_with_estimates: DataFrame, stddev_floors: Sequence[float]
) -> DataFrame:
    """Compute ``centre`` and covariance from each cohort's nearest half. The boundary bin gets a fractional weight."""
    axes = range(len(stddev_floors))
    cells = _cells(len(stddev_floors))
    moments = {f"mean_{i}": f"point[{i}]" for i in axes} | {
        _cell_column_name(i, j): f"point[{i}] * point[{j}]" for i, j in cells
    }
    distance_bin = floor(
        log(squared_distance(len(stddev_floors)) + 1e-3) * _BINS_PER_LOG_UNIT
    )
    bin_totals = points_with_estimates.groupBy(
        "cohort", col("log_determinant").alias("before"), distance_bin.alias("shell")
    ).agg(
        count("*").alias("n"),
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()],
    )
    cohort_window = Window.partitionBy("cohort")
    n = col("n")
    remaining_support = (
        F.sum(n).over(cohort_window) + len(stddev_floors) + 1
    ) * _SUPPORT_FRACTION - (F.sum(n).over(cohort_window.orderBy("shell")) - n)
    means = (
        bin_totals.withColumn("part", least(remaining_support / n, lit(1.0)))
        .filter("part > 0")
        .groupBy("cohort", "before")
        .agg(
            *[
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            ]
        )
    )
    factor = _consistency_factor(len(stddev_floors))
    covariances = [
        f"({_cell_column_name(i, j)} - mean_{i} * mean_{j}) * {factor}D + {stddev_floors[i] ** 2 if i == j else 0}D AS {_cell_column_name(i, j)}"
        for i, j in cells
    ]
    centre = ", ".join(f"mean_{i}" for i in axes)
    return means.selectExpr(
        "cohort", "before", f"array({centre}) AS centre", *covariances
    )


def _invert_covariances(covariances: DataFrame, n_dimensions: int) -> DataFrame:
    """Invert each row's matrix by sweeping on every pivot (Goodnight, 1979) and negating the result."""

    def build_sweep_expr(i: int, j: int, k: int) -> str:
        if k not in (i, j):
            return f"{_cell_column_name(i, j)} - {_cell_column_name(i, k)} * {_cell_column_name(k, j)} / {_cell_column_name(k, k)}"
        return (
            f"{-1 if i == j else _cell_column_name(i, j)} / {_cell_column_name(k, k)}"
        )

    passthrough_columns = ["cohort", "before", "centre"]
    cells = _cells(n_dimensions)
    matrix = covariances.withColumn("log_determinant", lit(0.0))
    for k in range(n_dimensions):
        entries = [
            f"{build_sweep_expr(i, j, k)} AS {_cell_column_name(i, j)}"
            for i, j in cells
        ]
        matrix = matrix.selectExpr(
            *passthrough_columns,
            f"log_determinant + ln({_cell_column_name(k, k)}) AS log_determinant",
            *entries,
        )
    precision = ", ".join(f"-{_cell_column_name(i, j)}" for i, j in cells)
    return matrix.selectExpr(
        *passthrough_columns, "log_determinant", f"array({precision}) AS precision"
    )
