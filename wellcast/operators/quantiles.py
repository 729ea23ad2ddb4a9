"""Exact order statistics without sorting or shuffling the values.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here each pass
builds a histogram of bounded size instead and finds the bin that contains the target rank, and the
next pass searches only that bin. A search ends when its rank is the bin's first or last value or
the bin has a single distinct value. Each pass narrows a bin by a factor of over 10,000, so a million
values take two or three passes and a trillion about four. Duplicate values do not slow it down.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    floor,
    lit,
    log1p,
    posexplode,
    sequence,
    signum,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wellcast.functions.values import named
from wellcast.operators.frames import collect_bounded, create_local_df
from wellcast.operators.joins import natural_join

_BANDS_PER_E_FOLD = 256
_BINS_PER_BRACKET = 16_384
_MAX_SEARCHES = 1_000_000


class RankedValues(NamedTuple):
    """A group's value count and its values at the requested ranks."""

    n_values: int
    values: list


@dataclass
class _RankSearch:
    """Search state for the value at zero-based ``rank`` among ``size`` values from ``low`` to ``high``."""

    group: tuple
    band: int
    low: float
    high: float
    size: int
    rank: int

    @property
    def bracket(self) -> tuple:
        return (
            *self.group,
            self.band,
            self.low,
            self.high,
            self.size <= _BINS_PER_BRACKET,
        )

    @property
    def answer(self) -> float | None:
        if self.rank == 0 or self.low == self.high:
            return self.low
        return self.high if self.rank == self.size - 1 else None


def order_statistics(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    weight: str | None = None,
    near: float = 0.0,
) -> dict[tuple, RankedValues]:
    """Return the values at the given ranks in each group. Suits a modest number of groups of any size.

    ``value_col`` names a double or bigint column without NaN or infinities; nulls are skipped.
    ``weight`` optionally names a column of frequency weights. ``ranks_fn`` maps a group's value count
    to an array of zero-based ranks. Out-of-range ranks are ignored, and a group with no valid rank
    is omitted. ``near`` is an initial estimate of the results; a good one reduces the number of passes.
    """
    group_cols = [f"group_{index}" for index in range(len(by))]
    # Log-scale bands centred on the estimate cover any range, so no minimum and maximum are needed.
    offset = named(value_col).cast("double") - near
    band = floor(signum(offset) * log1p(F.abs(offset)) * _BANDS_PER_E_FOLD)
    selected_df = df.select(
        *map(named, by), named(value_col), named(weight) if weight else lit(1), band
    )
    values_df = selected_df.toDF(*group_cols, "value", "weight", "band").filter(
        "value IS NOT NULL"
    )

    bands_df = _histogram(values_df, group_cols, "band").withColumn(
        "total", F.sum("size").over(Window.partitionBy(*group_cols))
    )
    targets_df = bands_df.select(
        "*", posexplode(ranks_fn(col("total"))).alias("slot", "rank")
    )
    matched_bins = sorted(
        collect_bounded(
            _filter_bins_containing_rank(targets_df),
            _MAX_SEARCHES,
            "ranks over all groups",
        ),
        key=lambda row: row.slot,
    )
    searches = [
        _RankSearch(
            row[: len(group_cols)], row.band, row.low, row.high, row.size, row.rank
        )
        for row in matched_bins
    ]

    while pending := [search for search in searches if search.answer is None]:
        _narrow_brackets(values_df, group_cols, pending)

    results: dict[tuple, RankedValues] = {}
    for row, search in zip(matched_bins, searches):
        results.setdefault(search.group, RankedValues(row.total, [])).values.append(
            search.answer
        )
    return results


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[tuple, list[float]]:
    """Return each group's quantiles, linearly interpolated at rank ``p * (n - 1)`` for each probability ``p``."""

    def get_bounding_ranks(n: Column) -> Column:
        return array(
            *[
                round_fn((n - 1) * p)
                for p in probabilities
                for round_fn in (floor, ceil)
            ]
        )

    def interpolate(ranked: RankedValues) -> list[float]:
        bounds = zip(
            probabilities, ranked.values[::2], ranked.values[1::2], strict=True
        )
        return [
            low + (high - low) * math.modf((ranked.n_values - 1) * p)[0]
            for p, low, high in bounds
        ]

    return {
        group: interpolate(ranked)
        for group, ranked in order_statistics(
            df, value_col, by, get_bounding_ranks, weight
        ).items()
    }


def equal_frequency_edges(
    df: DataFrame, by: str, n_bins: int, weight: str | None = None
) -> dict:
    """Split each group's ``value`` into ``n_bins`` bins and return the distinct upper edges of all but the last.

    The first bin contains only the minimum, and the others have equal counts.
    """

    def get_edge_ranks(n: Column) -> Column:
        return transform(
            sequence(lit(0), lit(n_bins - 2)),
            lambda index: floor(n * index / (n_bins - 1)),
        )

    ranked_by_group = order_statistics(df, "value", [by], get_edge_ranks, weight)
    return {
        group: sorted(set(ranked.values))
        for (group,), ranked in ranked_by_group.items()
    }


def _histogram(values_df: DataFrame, by: Sequence[str], bin_col: str) -> DataFrame:
    """Compute each bin's size, minimum and maximum, and the cumulative count ``before`` it in its group."""
    bins_df = values_df.groupBy(*by, bin_col).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_total = F.sum("size").over(Window.partitionBy(*by).orderBy(bin_col))
    return bins_df.withColumn("before", running_total - col("size"))


def _filter_bins_containing_rank(bins_df: DataFrame) -> DataFrame:
    """Keep the bins that contain their target ``rank``, and make the rank relative to the start of the bin."""
    relative_df = bins_df.withColumn("rank", col("rank") - col("before"))
    return relative_df.filter((col("rank") >= 0) & (col("rank") < col("size")))


def _narrow_brackets(
    values_df: DataFrame, group_cols: Sequence[str], searches: Sequence[_RankSearch]
) -> None:
    """Narrow every search's bracket in place, in one pass. Small brackets use one bin per distinct value."""
    spark = values_df.sparkSession
    value_type = values_df.schema["value"].dataType
    bracket_ids = {
        bracket: index
        for index, bracket in enumerate(
            dict.fromkeys(search.bracket for search in searches)
        )
    }
    schema = StructType([values_df.schema[name] for name in (*group_cols, "band")])
    schema.add("start", value_type).add("stop", value_type).add(
        "is_small", "boolean"
    ).add("bracket", "integer")
    brackets_df = create_local_df(
        spark, [(*bracket, index) for bracket, index in bracket_ids.items()], schema
    )
    targets_df = create_local_df(
        spark,
        [
            (index, bracket_ids[search.bracket], search.rank)
            for index, search in enumerate(searches)
        ],
        "search int, bracket int, rank bigint",
    )

    value = col("value")
    start = col("start")
    stop = col("stop")
    # Prefiltering by band drops most values and is far cheaper than looking each one up in the join.
    candidates_df = values_df.filter(
        f"band IN ({', '.join(map(str, {search.band for search in searches}))})"
    )
    in_bracket_df = natural_join(candidates_df, broadcast(brackets_df)).filter(
        value.between(start, stop)
    )
    equal_width_bin = floor((value - start) / (stop - start) * _BINS_PER_BRACKET)
    binned_df = in_bracket_df.withColumn(
        "bin", when(col("is_small"), value).otherwise(equal_width_bin)
    )
    matched_bins = _filter_bins_containing_rank(
        _histogram(binned_df, ["bracket"], "bin").join(broadcast(targets_df), "bracket")
    ).collect()

    if sum(row.size < searches[row.search].size for row in matched_bins) != len(
        searches
    ):
        raise ValueError(
            "the values are not finite, or they changed between two passes"
        )
    for row in matched_bins:
        search = searches[row.search]
        search.low, search.high, search.size, search.rank = (
            row.low,
            row.high,
            row.size,
            row.rank,
        )
