"""Parse date strings whose format varies by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    when,
)

from wellcast.functions.dates import parse_date
from wellcast.functions.values import named
from wellcast.operators.joins import broadcast_if_small, natural_join
from wellcast.sources.storage import checkpoint


def infer_dates(
    df: DataFrame, text: str, by: str, formats: Sequence[str], name: str
) -> DataFrame:
    """Add each group's inferred ``date_format``, and each row's parsed date as ``name``.

    A group's format is the one that parses the most rows, or null if none parses any. Ties go to the first listed.
    It resolves ambiguous dates such as 03/04/2022. Strings it cannot parse fall back to the first matching format.
    """
    if not formats:
        raise ValueError("at least one date format is needed")
    dates = col("_days")
    counts = col("_counts")
    best_index = col("_best")
    parsed_df = checkpoint(
        df.withColumn(
            "_days", array(*[parse_date(named(text), pattern) for pattern in formats])
        )
    )
    match_counts = parsed_df.groupBy(named(by)).agg(
        array(*[count(dates[i]) for i in range(len(formats))]).alias("_counts")
    )
    argmax = when(
        array_max(counts) > 0, array_position(counts, array_max(counts)) - 1
    ).cast("int")
    group_formats = broadcast_if_small(
        checkpoint(match_counts.select(named(by), argmax.alias("_best"))), 256
    )
    return natural_join(parsed_df, group_formats).select(
        *map(named, df.columns),
        get(lit(list(formats)), best_index).alias("date_format"),
        coalesce(get(dates, best_index), get(array_compact(dates), 0)).alias(name),
    )
