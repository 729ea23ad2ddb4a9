"""Ranking and top-k operators that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wellcast.operators.joins import natural_join
from wellcast.sources.storage import checkpoint

Order = Sequence[Column | str]


def rank_small_groups(
    df: DataFrame, order_by: Order, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 1. Use only for small groups, such as lists of features or classes."""
    return df.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, k: int, order_by: Order, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of the table or of each group, numbered from 1.

    For ``k`` up to 1000, Spark keeps only ``k`` rows per group in each task before the shuffle, so
    groups may be of any size.
    """
    if not by:
        return rank_small_groups(df.orderBy(*order_by).limit(k), order_by, name=name)
    return rank_small_groups(df, order_by, by, name).filter(col(name) <= k)


def top_and_bottom(df: DataFrame, k: int, score_col: str, tie_break: str) -> DataFrame:
    """Return the top and bottom ``k`` rows by signed score, tagged with ``side`` and ranked from each end."""
    top_df = top_k(df, k, [desc(score_col), tie_break]).withColumn("side", lit("top"))
    bottom_df = top_k(df, k, [asc_nulls_last(score_col), tie_break]).withColumn(
        "side", lit("bottom")
    )
    return top_df.unionByName(bottom_df)


def add_row_numbers(
    df: DataFrame, order_by: Order, by: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of a few very large groups consecutively from 1. ``order_by`` must have no ties in a group.

    Range partitioning splits each group into sorted runs across tasks. A row's number is its position in its
    run plus the sizes of the preceding runs. There are at most as many runs as partitions plus groups.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    # Range boundaries are sampled, so checkpoint the runs to keep both reads consistent.
    runs_df = checkpoint(
        sorted_df.withColumns(
            {"_run": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    run_sizes_df = runs_df.groupBy(*by, "_run").agg(
        count("*").alias("length"), F.min("_place").alias("start")
    )
    n_preceding = F.sum("length").over(Window.partitionBy(*by).orderBy("_run")) - col(
        "length"
    )
    offsets_df = run_sizes_df.select(
        *by, "_run", (n_preceding - col("start") + 1).alias("_shift")
    )
    numbered_df = natural_join(runs_df, broadcast(offsets_df)).withColumn(
        name, col("_place") + col("_shift")
    )
    return numbered_df.drop("_run", "_place", "_shift")
