"""Generate signatures for shingle sets so that any two similar sets share at least one.

This uses prefix filtering (Chaudhuri et al., 2006): with shingles in a global order, rarest first, the prefixes
of two similar sets must overlap. The join is size-aware (Deng, Tao and Li, 2018). A small set is indexed by
every two-shingle subset of its prefix, since it has few subsets and they are selective even when the
individual shingles are common. A large set is added to the inverted list of each shingle in its prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    flatten,
    floor,
    log2,
    size,
    transform,
    when,
    xxhash64,
)

from wellcast.llm.batches import flat_map_rows, slice_batches_by_text_size
from wellcast.llm.shingles import Shingler
from wellcast.sources.storage import checkpoint

_Size = TypeVar("_Size", int, Column)

_SUBSET_SIZE = 2
# Extend the prefix beyond its minimum length by one shingle per this many shingles in the set.
_SHINGLES_PER_EXTRA = 20
_SLICE_BYTES = 2**22
_MIN_FREQUENT_COUNT = 4
_MAX_FREQUENT_SHINGLES = 1_000_000
# Upper limit of the boundary search, since larger sets have hundreds of subsets.
_MAX_BOUNDARY = 256
# Shuffling one signature costs about as much as scanning this many inverted list entries.
_ENTRIES_PER_SIGNATURE = 200


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the bounds it implies for a set of size ``n`` (an int or a Column)."""

    percent: int

    def __post_init__(self):
        # Above 50%, two distinct similar sets share at least _SUBSET_SIZE shingles.
        if not 50 < self.percent <= 100:
            raise ValueError(
                "the least similarity must be above 50 percent and at most 100"
            )

    def spare(self, n: _Size) -> _Size:
        """Return the maximum number of shingles that can be missing from a similar set."""
        return _floor_divide(n * (100 - self.percent), 100)

    def prefix(self, n: _Size) -> _Size:
        return self.spare(n) + _SUBSET_SIZE + _floor_divide(n, _SHINGLES_PER_EXTRA)

    def shared(self, n: _Size) -> _Size:
        """Return the minimum prefix overlap with any similar set, regardless of that set's size."""
        return _SUBSET_SIZE + _floor_divide(n - self.spare(n), _SHINGLES_PER_EXTRA)


def find_frequent_shingles(
    texts: DataFrame, shingler: Shingler
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of up to a million of the most frequent shingles, and lower bounds on their counts.

    All texts are scanned, but a shingle is counted only when it repeats within a slice of a few megabytes, so the
    long tail is never shuffled. The counts only order the shingles: they affect performance, never the result.
    """

    def count_repeated_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches, _SLICE_BYTES):
            batch_shingles = np.concatenate(
                [shingler(text) for text in set(batch["text"].to_pylist())]
            )
            shingles, counts = np.unique(batch_shingles, return_counts=True)
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "n": counts[counts > 1]}
            )

    totals = (
        texts.select("text")
        .mapInArrow(count_repeated_shingles, "shingle long, n long")
        .groupBy("shingle")
        .sum("n")
    )
    counts = totals.toDF("shingle", "n").filter(col("n") >= _MIN_FREQUENT_COUNT)
    counts = checkpoint(counts.withColumn("octave", floor(log2("n"))))
    histogram = counts.groupBy("octave").count().collect()
    top_buckets = [
        low
        for low, _ in histogram
        if sum(n for high, n in histogram if high >= low) <= _MAX_FREQUENT_SHINGLES
    ]
    most_frequent = (
        counts.filter(col("octave").isin(top_buckets))
        .drop("octave")
        .toArrow()
        .sort_by("shingle")
    )
    return most_frequent["shingle"].to_numpy(), most_frequent["n"].to_numpy()


def profile_sets(
    texts: DataFrame, shingler: Shingler, threshold: JaccardThreshold
) -> DataFrame:
    """Compute the shingle set's ``n_shingles``, ``digest`` and ``prefix`` for each (``key``, ``text``) row.

    The first ``n_rare`` shingles of the prefix are not frequent shingles. ``list_entries`` estimates
    the total inverted list length of the remaining ones.
    """
    frequent, counts = find_frequent_shingles(texts, shingler)
    frequent, counts = np.append(frequent, np.iinfo(np.int64).max), np.append(counts, 0)

    def profile_row(key: dict, text: str) -> Iterator[tuple]:
        shingles = shingler(text)
        indices = frequent.searchsorted(shingles)
        frequencies = counts[indices] * (frequent[indices] == shingles)
        prefix_idx = frequencies.argsort(kind="stable")[
            : threshold.prefix(len(shingles))
        ]
        n_rare = len(prefix_idx) - np.count_nonzero(frequencies[prefix_idx])
        list_entries = frequencies[prefix_idx].sum()
        yield key, len(shingles), xxhash.xxh3_128_digest(shingles), shingles[
            prefix_idx
        ], int(n_rare), int(list_entries)

    profile_schema = "n_shingles long, digest binary, prefix array<long>, n_rare int, list_entries long"
    return flat_map_rows(
        texts,
        profile_row,
        f"key {texts.schema['key'].dataType.simpleString()}, {profile_schema}",
    )


def choose_boundary(sets: DataFrame, threshold: JaccardThreshold) -> int:
    """Choose the size at which a set counts as large, minimizing the estimated cost of subsets and list scans."""
    by_size = sets.filter(col("n_shingles") < _MAX_BOUNDARY).groupBy("n_shingles")
    size_stats = by_size.agg(count("*"), F.sum("list_entries")).collect()

    def estimate_cost(boundary: int) -> float:
        return sum(
            (n < boundary)
            * n_sets
            * math.comb(threshold.spare(n) + _SUBSET_SIZE, _SUBSET_SIZE)
            + _is_indexed(n, boundary, threshold)
            * (n_sets * threshold.prefix(n) + entries / _ENTRIES_PER_SIGNATURE)
            for n, n_sets, entries in size_stats
        )

    return min(range(1, _MAX_BOUNDARY + 1), key=estimate_cost)


def build_signatures(
    boundary: int, threshold: JaccardThreshold, frequent: bool
) -> Column:
    """Return a set's signatures made up only of frequent shingles if ``frequent`` is true, otherwise the rest."""
    n, n_rare = col("n_shingles"), col("n_rare")
    min_prefix = F.slice("prefix", 1, (threshold.spare(n) + _SUBSET_SIZE).cast("int"))

    def slice_by_frequency(by_shingle: Column) -> Column:
        return (
            F.slice(by_shingle, n_rare + 1, size("prefix"))
            if frequent
            else F.slice(by_shingle, 1, n_rare)
        )

    def hash_pairs(first: Column, index: Column) -> Column:
        return transform(
            F.slice(min_prefix, index + 2, size("prefix")),
            lambda second: xxhash64(first, second),
        )

    empty_array = array().cast("array<long>")
    return concat(
        when(
            n < boundary, flatten(slice_by_frequency(transform(min_prefix, hash_pairs)))
        ).otherwise(empty_array),
        when(
            _is_indexed(n, boundary, threshold), slice_by_frequency(col("prefix"))
        ).otherwise(empty_array),
    )


def _is_indexed(n: _Size, boundary: int, threshold: JaccardThreshold) -> bool | Column:
    """Return whether a set belongs in the inverted index: it is large, or could be similar to a large set."""
    return 100 * n >= threshold.percent * boundary


def _floor_divide(dividend: _Size, divisor: int) -> _Size:
    return (
        floor(dividend / divisor)
        if isinstance(dividend, Column)
        else dividend // divisor
    )
