"""Helpers for natural, salted and broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from wellcast.functions.values import named

_MAX_BROADCAST_BYTES = 2**25


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Perform a null-safe inner or left join on all shared columns, keeping one copy of each join key."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("the tables share no column name to join on")
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported kind of join: {how}")
    key_aliases = {name: f"_shared_{index}" for index, name in enumerate(join_keys)}
    conditions = [
        named(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_left_join(
    df: DataFrame, keys_df: DataFrame, lookup_df: DataFrame, on: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table that is too large to broadcast, salting the join key to handle skew in ``df``.

    ``lookup_df`` must be unique by ``on``. The salt is a hash of ``salt_by``, and each lookup row is
    replicated only for the salts that occur with its key. ``keys_df`` holds the ``on`` and ``salt_by``
    values of ``df``; passing it separately prevents chained lookups from recomputing earlier joins.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64(named(salt_by)), lit(n_salts)).alias("_salt")
    salted_lookup_df = keys_df.select(named(on), salt).distinct().join(lookup_df, on)
    return (
        df.select("*", salt).join(salted_lookup_df, [on, "_salt"], "left").drop("_salt")
    )


def broadcast_if_small(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most 32 MB. Larger tables are left to a shuffle join.

    This triggers a count, so ``df`` should already be materialised.
    """
    return broadcast(df) if df.count() * bytes_per_row <= _MAX_BROADCAST_BYTES else df
