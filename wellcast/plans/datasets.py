"""The train/validation split shared by all jobs, and the datasets used to fit models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wellcast.operators.columns import select_features
from wellcast.operators.frames import cached, repartition_evenly
from wellcast.operators.split import SPLIT, TEST, stratified_split
from wellcast.schema import KEY, LABEL, SEED
from wellcast.sources.pump_tables import PumpTables

_MAX_BROADCAST_LABELS = 1_000_000


def split_pumps(labelled_df: DataFrame) -> DataFrame:
    """Add a ``split`` column, holding out 20% of every class. The split depends only on ids and labels."""
    return stratified_split(labelled_df, KEY, LABEL, SEED)


def union_test_pumps(split_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the split pumps with the test pumps, which get a true ``is_test``, the split ``test`` and a null label."""
    unlabelled_df = test_df.withColumns(
        {LABEL: lit(None).cast("string"), SPLIT: lit(TEST)}
    ).select(split_df.columns)
    return split_df.withColumn("is_test", lit(False)).unionByName(
        unlabelled_df.withColumn("is_test", lit(True))
    )


def load_labelled_pumps(tables: PumpTables) -> DataFrame:
    """Join all pump columns to the labels without sorting the wide rows, which would spill to disk.

    In the shuffle hash join, each task hashes a bounded partition of the labels and streams the pump rows.
    """
    n_rows = tables.labels.count()
    return repartition_evenly(tables.features, KEY, n_rows).join(
        repartition_evenly(tables.labels, KEY, n_rows).hint("shuffle_hash"), KEY
    )


def cache_labelled_for_fitting(
    tables: PumpTables, columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache the key, ``columns`` and label of the labelled pumps, partitioned and sorted for reproducible fits.

    Both tables are co-partitioned first, so the join needs no further shuffle. Spark chooses broadcast joins by
    file size, and a label can compress to under a byte, so large label counts force a sort-merge join instead.
    """
    n_rows = tables.labels.count()
    features_df = select_features(tables.features, KEY, columns)
    labels_df = repartition_evenly(tables.labels, KEY, n_rows)
    if n_rows > _MAX_BROADCAST_LABELS:
        labels_df = labels_df.hint("merge")
    return _cache_sorted(
        repartition_evenly(features_df, KEY, n_rows).join(labels_df, KEY)
    )


@contextmanager
def split_for_fitting(
    tables: PumpTables, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Like :func:`cache_labelled_for_fitting`, with the ``split`` column added."""
    with cache_labelled_for_fitting(tables, columns) as pumps:
        yield split_pumps(pumps)


def cache_stored_for_fitting(
    pumps: DataFrame, n_rows: int
) -> AbstractContextManager[DataFrame]:
    """Like :func:`cache_labelled_for_fitting`, for about ``n_rows`` pumps that were stored with their labels."""
    return _cache_sorted(repartition_evenly(pumps, KEY, n_rows))


@contextmanager
def _cache_sorted(pumps: DataFrame) -> Iterator[DataFrame]:
    # Seeded estimators sample by partition and row order, so neither may depend on the storage layout.
    with cached(pumps.sortWithinPartitions(KEY)) as cached_df:
        if cached_df.isEmpty():
            raise ValueError("there are no labelled pumps to learn from")
        yield cached_df
