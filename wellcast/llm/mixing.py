"""Source mixing to target weights by systematic sampling (Madow, 1949), using only DataFrame functions.

Each source's documents are assigned consecutive intervals whose lengths equal their expected copy
counts. All intervals are shifted by one random offset, and a document is emitted once for each integer
in its interval. Because documents are ordered by size, a source deviates from its target by less than
the size of its largest document, regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wellcast.llm.corpus import unique_column_name, text_or_empty, word_count
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

_RANDOM_VALUES = 2**40


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` to rows with ``doc_id``, ``source`` and ``size``.

    A budget of ``budget_share`` times the total size is split across sources by ``weights``: either a mapping by
    source (unlisted sources get 0) or a sequence assigned round-robin to sources in code point order, nulls last.
    Each target is capped at ``max_repeats`` times its source's size; the excess is redistributed by weight.

    Rows with a size of 0 or null get no copies. Ties in size are broken by a hash of the ID, so the result
    is deterministic for a given seed. Duplicate rows count as separate documents. Other columns are
    preserved, except that existing columns with an output column's name are overwritten.
    """
    row_col = unique_column_name(docs, "row")
    source = col("source").cast("string")
    size = coalesce(col("size").cast("long"), lit(0))
    random_value = _deterministic_uniform(seed, col("doc_id"))
    # Salt buckets spread equal sizes across tasks. They follow the random sort order, so their count changes no result.
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_key = struct(
        struct(source.alias("name")).alias("source"),
        size.alias("size"),
        floor(random_value * n_buckets),
    )
    keyed_df = docs.select(
        struct("*").alias(row_col), block_key.alias("block"), random_value.alias("draw")
    )

    blocks_df = checkpoint(
        keyed_df.groupBy("block").agg(count("*").alias("n_rows"))
    ).select("*", "block.*")
    sources_df = blocks_df.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size")
    )
    targets_df = checkpoint(
        _with_targets(sources_df, weights, budget_share, max_repeats)
    )
    block_window = Window.partitionBy("block").orderBy("draw", col(row_col)["doc_id"])
    ranked_df = (
        keyed_df.withColumn("place", row_number().over(block_window))
        .join(_with_row_offsets(blocks_df), "block")
        .join(broadcast_if_small(targets_df, 256), "source")
    )

    # Expected copies are constant per source, so the prefix sum is a product and accumulates no rounding error.
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = floor(_deterministic_uniform(seed, col("source")) * 2**10) / 2**10
    rank = col("rows_ahead") + col("place")
    uncapped_copies = floor(rank * expected_copies + offset) - floor(
        (rank - 1) * expected_copies + offset
    )
    copies = when(col("size") > 0, least(uncapped_copies, lit(max_repeats))).otherwise(
        0
    )
    new_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": copies,
        "taken": copies * col("size"),
    }
    passthrough_columns = [
        col(row_col)[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return ranked_df.select(
        *passthrough_columns,
        *[value.alias(name) for name, value in new_columns.items()],
    )


def mix_documents(docs: DataFrame, weights: Weights, **settings: float) -> DataFrame:
    """Emit unchanged copies of each row according to :func:`plan_mix`, sized by ``text`` word count (0 if null)."""
    sized_df = docs.select(
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
        struct("*").alias("document"),
    )
    plan_df = plan_mix(sized_df, weights, **settings)
    exploded_df = plan_df.select(
        "document", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return exploded_df.select("document.*")


def _deterministic_uniform(seed: int, value: Column) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(lit(seed), value), _RANDOM_VALUES) / _RANDOM_VALUES


def _with_targets(
    sources_df: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling with a cap per source. Return one row per source.

    Each candidate level (size per unit of weight) assumes the first k sources to saturate are at their caps and
    the rest are uncapped. No candidate exceeds the true level and the correct k equals it, so take the maximum.
    """
    weight, cap = col("weight"), col("ceiling")
    weighted_df = sources_df.withColumn("weight", _source_weight(weights)).withColumn(
        "ceiling", col("source_size") * max_repeats
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    saturated_size = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    levels_df = weighted_df.withColumn(
        "level",
        when(weight > 0, (budget - saturated_size) / remaining_weight).otherwise(0.0),
    )
    target = least(cap.cast("double"), weight * F.max("level").over(global_window))
    return levels_df.select("source", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    name = col("source.name")
    if isinstance(weights, Mapping):
        cases = [
            when(name.eqNullSafe(lit(source)), value)
            for source, value in zip(weights, values)
        ]
        return coalesce(*cases, lit(0.0))
    return lit(values)[
        (row_number().over(Window.orderBy(name.asc_nulls_last())) - 1) % len(values)
    ]


def _with_row_offsets(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's row offset within its source using a two-level prefix sum: by size, then by salt bucket."""

    def count_preceding_rows(window: Window) -> Column:
        return F.sum("n_rows").over(window) - col("n_rows")

    size_counts_df = blocks_df.groupBy("source", "size").agg(
        F.sum("n_rows").alias("n_rows")
    )
    size_offsets_df = size_counts_df.select(
        "source",
        "size",
        count_preceding_rows(Window.partitionBy("source").orderBy("size")).alias(
            "smaller"
        ),
    )
    row_offset = col("smaller") + count_preceding_rows(
        Window.partitionBy("source", "size").orderBy("block")
    )
    return blocks_df.join(size_offsets_df, ["source", "size"]).select(
        "block", "source", "size", row_offset.alias("rows_ahead")
    )
