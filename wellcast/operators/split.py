"""A reproducible stratified train/validation split with exact class proportions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, floor, lit, when, xxhash64

from wellcast.functions.values import named
from wellcast.operators.quantiles import order_statistics

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
VALIDATION_SHARE = 0.2


def validation_row_count(
    class_size: Column, fraction: float = VALIDATION_SHARE
) -> Column:
    """Return a class's validation row count: ``class_size * fraction``, rounded to the nearest integer."""
    return floor(class_size * fraction + 0.5)


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    fraction: float = VALIDATION_SHARE,
) -> DataFrame:
    """Add a ``split`` column, holding out exactly :func:`validation_row_count` rows of every class.

    The rows with the lowest hashes of seed and key in each class go to validation. Only each class's
    cutoff hash is computed, so the rows themselves are never sorted or shuffled and the split is a
    plain column expression. ``key_col`` must be unique; bigint keys have no hash collisions.
    """
    if not 0 < fraction < 1:
        raise ValueError("the validation share must lie between 0 and 1")
    key_hash = xxhash64(lit("split"), lit(seed), named(key_col))
    hashes_df = df.select(named(label_col).alias("label"), key_hash.alias("draw"))
    # Hashes are uniform over 64 bits. With this estimate the search takes one pass, or two for very large classes.
    expected_cutoff = (fraction - 0.5) * 2.0**64
    cutoffs = order_statistics(
        hashes_df,
        "draw",
        ["label"],
        lambda n: array(validation_row_count(n, fraction) - 1),
        near=expected_cutoff,
    )

    split_expr = when(lit(False), VALIDATION)
    for (label,), cutoff in sorted(cutoffs.items(), key=repr):
        split_expr = split_expr.when(
            named(label_col).eqNullSafe(label) & (key_hash <= cutoff.values[0]),
            VALIDATION,
        )
    return df.withColumn(SPLIT, split_expr.otherwise(TRAIN))


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col(SPLIT) == split)


def split_sizes(
    df: DataFrame, label_col: str, fraction: float = VALIDATION_SHARE
) -> DataFrame:
    """Compute ``n_train`` and ``n_validation`` per class from the class sizes, without performing the split."""
    n_validation = validation_row_count(count("*"), fraction)
    return df.groupBy(named(label_col)).agg(
        (count("*") - n_validation).alias("n_train"), n_validation.alias("n_validation")
    )
