"""Prediction accuracy metrics and comparison with the majority-class baseline."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from wellcast.functions.values import named
from wellcast.ml.stage import PREDICTION
from wellcast.operators.split import SPLIT, TRAIN, VALIDATION


class EvaluationMetrics(NamedTuple):
    """Metrics for one train/validation split. ``baseline`` is the fraction of training rows in the majority class."""

    n_train: int
    n_validation: int
    baseline: float | None
    train_accuracy: float | None
    validation_accuracy: float | None


METRICS_SCHEMA = "n_train bigint, n_validation bigint, baseline double, train_accuracy double, validation_accuracy double"


def confusion_counts(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per group, true class and predicted class. All metrics here can be derived from it."""
    return scored_df.groupBy(*map(named, by), named(label), PREDICTION).agg(
        count("*").alias("n_rows")
    )


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate over :func:`confusion_counts` that counts the scored rows matching ``condition``."""
    return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))


def is_correct(label: str) -> Column:
    return named(label) == col(PREDICTION)


def accuracy_per_split(scored_df: DataFrame, label: str) -> DataFrame:
    """Return each split's row count, correct prediction count and accuracy, along with the overall accuracy."""
    counts_df = scored_df.groupBy(SPLIT).agg(
        count("*").alias("n_rows"), count_if(is_correct(label)).alias("n_correct")
    )
    global_window = Window.partitionBy()
    return counts_df.withColumns(
        {
            "accuracy": col("n_correct") / col("n_rows"),
            "overall_accuracy": F.sum("n_correct").over(global_window)
            / F.sum("n_rows").over(global_window),
        }
    )


def accuracy_per_group(
    scored_df: DataFrame, label: str, by: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """Return each group's ``accuracy`` and the ``baseline`` accuracy of predicting the global majority class.

    Each extra keyword argument adds a column counting the rows whose true and predicted class match its condition.
    """
    confusion_df = confusion_counts(scored_df, label, by)
    class_totals_df = confusion_df.groupBy(named(label)).agg(
        F.sum("n_rows").alias("total")
    )
    majority_class = class_totals_df.select(
        min_by(named(label), struct(-col("total"), named(label)))
    ).scalar()
    return (
        confusion_df.withColumn("_is_commonest", named(label) == majority_class)
        .groupBy(*map(named, by))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (count_rows_where(is_correct(label)) / F.sum("n_rows")).alias("accuracy"),
            (count_rows_where(col("_is_commonest")) / F.sum("n_rows")).alias(
                "baseline"
            ),
            *[
                count_rows_where(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )


def evaluate_predictions(scored_df: DataFrame, label: str) -> EvaluationMetrics:
    """Compute train and validation metrics in a single pass over predictions with a ``split`` column."""
    is_train = col(SPLIT) == TRAIN
    is_validation = col(SPLIT) == VALIDATION
    conditions = [
        is_train,
        is_validation,
        is_train & is_correct(label),
        is_validation & is_correct(label),
    ]
    counts = (
        scored_df.filter(is_train | is_validation)
        .groupBy(named(label))
        .agg(*map(count_if, conditions))
        .collect()
    )
    n_train, n_validation, n_train_correct, n_validation_correct = (
        sum(row[i] for row in counts) for i in range(1, 5)
    )
    majority_count = max((row[1] for row in counts), default=0)
    return EvaluationMetrics(
        n_train,
        n_validation,
        share(majority_count, n_train),
        share(n_train_correct, n_train),
        share(n_validation_correct, n_validation),
    )


def share(numerator: int, denominator: int) -> float | None:
    """Return the ratio, or None if the denominator is zero."""
    return numerator / denominator if denominator else None
