"""Corpus table readers, plus the word and row key definitions shared by all operators.

``documents`` has an integer ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``pages`` has an integer ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import FileSystemClient

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_ROW_GROUP_BYTES = 2**27


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return _read(spark, f"{corpus_dir}/documents.parquet", "doc_id")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return _read(spark, f"{corpus_dir}/pages.parquet", "page_id")


def _read(spark: SparkSession, path: str, partition_key: str) -> DataFrame:
    return prepare_text_scan(spark.read.parquet(path), partition_key)


def prepare_text_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Tune a table scan for processing whose cost scales with text size.

    Limits Arrow batches to 4 MiB unless the session already sets a limit. Repartitions by
    ``partition_key`` only if the table has too few row groups to keep the cores busy.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    files = [unquote(uri) for uri in df.inputFiles()]
    if (
        0 < len(files) < n_cores
        and 2 * sum(FileSystemClient(spark, file).size(file) for file in files)
        < n_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores, partition_key)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``, so ids may be null or duplicated.

    The key is a struct and is never null itself, so it matches in joins even when ``doc_id`` is null.
    """
    hash_inputs = [
        expr
        for name in columns
        for expr in (col(name).cast("string"), col(name).isNull())
    ]
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*hash_inputs).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join on :func:`row_key` against a materialized one-column table."""
    key_col = unique_column_name(docs, "listed_key")
    return docs.join(
        broadcast_if_small(keys.toDF(key_col), 64), key == col(key_col), how
    )
