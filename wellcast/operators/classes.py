"""Class distributions by split, group and categorical value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    try_divide,
)

from wellcast.functions.classes import class_proportions
from wellcast.functions.values import named
from wellcast.operators.cardinality import filter_by_cardinality
from wellcast.operators.cells import aggregate_by_category
from wellcast.operators.ranking import rank_small_groups
from wellcast.operators.split import SPLIT, TRAIN, VALIDATION, split_sizes


def get_majority_class(df: DataFrame, label: str) -> str | None:
    """Return the most frequent class, breaking ties alphabetically, or None if no row is labelled."""
    counts = (
        df.filter(named(label).isNotNull()).groupBy(named(label).alias("name")).count()
    )
    majority_row = counts.orderBy(desc("count"), "name").first()
    return majority_row.name if majority_row else None


def count_classes_per_split(df: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows``, ``share`` and ``rank`` for each class within the train and validation splits."""
    sizes = split_sizes(df, label).withColumnsRenamed(
        {"n_train": TRAIN, "n_validation": VALIDATION}
    )
    counts = sizes.unpivot(named(label), [TRAIN, VALIDATION], SPLIT, "n_rows").filter(
        col("n_rows") > 0
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy(SPLIT))
    shares = counts.select(SPLIT, named(label), "n_rows", share.alias("share"))
    return rank_small_groups(shares, [desc("n_rows"), named(label)], by=[SPLIT])


def majority_accuracy(df: DataFrame, label: str) -> DataFrame:
    """Return one row with the train split's majority class and its baseline accuracy on both splits."""
    majority_row = min_by(struct("*"), struct(-col("n_train"), named(label)))
    totals = split_sizes(df, label).agg(
        majority_row.alias("leader"),
        *[coalesce(F.sum(c), lit(0)).alias(c) for c in ("n_train", "n_validation")],
    )
    return totals.select(
        col("leader")[label].alias("majority_class"),
        "n_train",
        "n_validation",
        try_divide("leader.n_train", "n_train").alias("train_accuracy"),
        try_divide("leader.n_validation", "n_validation").alias("validation_accuracy"),
    )


def class_mix(
    df: DataFrame, by: Sequence[str], label: str, classes: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and the class proportions, ``p_<class>``, for each group."""
    return df.groupBy(*map(named, by)).agg(
        count("*").alias("n_rows"), *class_proportions(named(label), classes)
    )


def class_shares_by_category(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence[str],
    max_cardinality: int,
) -> DataFrame:
    """Return class proportions per category, including null, for columns within ``max_cardinality``."""
    return filter_by_cardinality(
        aggregate_by_category(df, columns, *class_proportions(named(label), classes)),
        max_cardinality,
    )
