"""Deduplicate to the latest record per key.

These functions use aggregations rather than window functions. Map-side aggregation keeps one
candidate per key in each task before the shuffle, so a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from wellcast.functions.values import named


def latest_column_groups_per_key(
    df: DataFrame, key: str | Sequence[str], *column_groups: Sequence[str]
) -> DataFrame:
    """Return one row per key, taking each column group from its own latest record.

    Each group lists its ordering columns first. Nulls sort before any value. The result is unaffected
    by row order or duplicates, and can be passed in again with newer rows for incremental updates.
    """
    keys = [named(name) for name in ([key] if isinstance(key, str) else key)]
    latest_exprs = {
        f"_part_{index}": F.max(struct(*map(named, group)))
        for index, group in enumerate(column_groups)
    }
    latest_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in latest_exprs.items()]
    )
    return latest_df.select(*keys, *[f"{name}.*" for name in latest_exprs])


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest ``order_by`` values for each key."""
    key_and_order_cols = {*([key] if isinstance(key, str) else key), *order_by}
    other_cols = [name for name in df.columns if name not in key_and_order_cols]
    return latest_column_groups_per_key(df, key, [*order_by, *other_cols]).select(
        *map(named, df.columns)
    )
