"""Utilities for creating and collecting small DataFrames, caching, partitioning and running concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellcast.functions.values import named

# Below the minimum, task startup overhead dominates; above the maximum, a task risks spilling.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_LIGHT_TASK = 25_000
# Rows wider than this count as multiple rows when sizing partitions that are held in memory.
_COLUMNS_PER_ROW = 5

_MAX_SUMMARY_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives Spark exact size statistics without running a job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising a ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def materialise_summary(summary: DataFrame) -> DataFrame:
    """Materialise a small summary on the driver so that later reads do not rescan the source table."""
    rows = collect_bounded(summary, _MAX_SUMMARY_ROWS, "rows in a summary")
    return create_local_df(summary.sparkSession, rows, summary.schema)


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each named ``dataset``."""
    shapes = [
        df.agg(lit(name), count("*"), lit(len(df.columns))).toDF(
            "dataset", "n_rows", "n_columns"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, shapes)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context, unless already cached. Lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_blocks(blocks: RDD) -> Iterator[RDD]:
    """Persist an RDD of arrays for repeated passes within the context, like :func:`cached`."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows``: a few for small inputs, otherwise a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (cores * _MAX_ROWS_PER_TASK))
    return max(1, min(tasks_per_core * cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))


def sort_partition_count(spark: SparkSession, n_rows: int, n_columns: int) -> int:
    """Return :func:`partition_count` adjusted for sorting. Wider rows get more partitions to avoid spills."""
    width_adjusted_count = partition_count(
        spark, n_rows * math.ceil(n_columns / _COLUMNS_PER_ROW)
    )
    return max(1, min(width_adjusted_count, math.ceil(n_rows / _MIN_ROWS_PER_TASK)))


def repartition_evenly(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by a high-cardinality key, sizing partitions by approximate row count rather than shuffle bytes."""
    return df.repartition(partition_count(df.sparkSession, n_rows), named(key))


def light_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return :func:`partition_count` capped for work under a microsecond per row, where task overhead dominates."""
    return max(
        1,
        min(
            partition_count(spark, n_rows), math.ceil(n_rows / _MIN_ROWS_PER_LIGHT_TASK)
        ),
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table that has too few input files to use all cores for expensive per-row work.

    A Parquet row group of up to a million rows is read by one task. Very small or large tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    n_rows = df.count()
    should_repartition = (
        4 * _MIN_ROWS_PER_TASK < n_rows < cores * _MAX_ROWS_PER_TASK / 2
    )
    return repartition_evenly(df, key, n_rows) if should_repartition else df


def run_in_parallel(
    spark: SparkSession, work: Callable, items: Iterable, threads: int
) -> list:
    """Submit independent Spark jobs concurrently to keep executors busy between stages."""
    with ThreadPoolExecutor(threads) as pool:
        # Wrap once per item, since each wrapper holds one copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]
