"""Parallel record assembly for CSV files with line breaks in quoted fields, without reading a whole file in one task.

Whether a line starts inside quotes depends on all preceding lines, but each line applies one of only four
state transitions: keep, toggle, always end inside quotes, or always end outside. A block of lines composes
to one of the same four, so blocks are reduced independently and only their results are scanned in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    ltrim,
    max_by,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    when,
)

from wellcast.functions.csv_fields import (
    NULL_TOKENS,
    ends_with_open_quote,
    field_values,
)
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.csv_lines import expand_struct_once
from wellcast.sources.storage import checkpoint

_CHUNKS_PER_RUN = 1024


def reassemble_lines(chunks: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Rebuild ``line_no`` and ``line_text`` from arbitrarily split ``piece_text`` chunks, ordered by ``piece_no``."""
    block_keys = [*file_keys, "run"]
    n_newlines = col("n_ends")
    counted_chunks = chunks.withColumns(
        {
            "run": floor(col("piece_no") / _CHUNKS_PER_RUN),
            "n_ends": regexp_count("piece_text", lit("\n")),
        }
    )
    file_window = Window.partitionBy(*file_keys).orderBy("run")
    block_window = Window.partitionBy(*block_keys).orderBy("piece_no")
    block_totals = counted_chunks.groupBy(block_keys).agg(
        F.sum(n_newlines).alias("n_ends")
    )
    offsets = block_totals.select(
        *block_keys, (F.sum(n_newlines).over(file_window) - n_newlines).alias("earlier")
    )
    parts = (
        counted_chunks.join(offsets, block_keys)
        .withColumn(
            "first_line",
            col("earlier") + F.sum(n_newlines).over(block_window) - n_newlines + 1,
        )
        .select("*", posexplode(split("piece_text", "\n")).alias("place", "line_text"))
        .withColumn("line_no", col("first_line") + col("place"))
    )
    is_complete = col("place").between(1, n_newlines - 1)
    merged = (
        parts.filter(~is_complete)
        .groupBy(*file_keys, "line_no")
        .agg(_concat_ordered_text("piece_no", "").alias("line_text"))
    )
    return parts.filter(is_complete).select(merged.columns).union(merged)


def assemble_records(
    lines: DataFrame, file_keys: Sequence[str], run_lines: int = 50_000
) -> DataFrame:
    """Return one row per record, with ``file_keys``, its starting ``line_no`` and its full text as ``line_text``.

    ``lines`` must be split on line feeds with carriage returns intact. Line endings inside quotes are preserved;
    the trailing one and any byte order mark are stripped. Records of up to ``run_lines`` lines (the block size) are
    always merged. Beyond twice that, such as after an unclosed quote, lines are emitted individually.
    """
    block_keys = [*file_keys, "run"]
    text = col("line_text")
    without_bom = when(
        col("line_no") == 1, ltrim(text, lit("\N{BYTE ORDER MARK}"))
    ).otherwise(text)
    transition = array(
        ends_with_open_quote(text), ends_with_open_quote(concat(lit('"'), text))
    ).cast("array<int>")
    file_window = Window.partitionBy(*file_keys).orderBy("run")
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    block_lines = lines.withColumns(
        {"run": floor(col("line_no") / run_lines), "line_text": without_bom}
    )
    scanned = checkpoint(
        _with_quote_states(
            block_lines.select(
                *block_keys, "line_no", text, transition.alias("effect")
            ),
            block_window,
        )
    )

    blocks = scanned.groupBy(block_keys).agg(
        array(*[max_by(col("after")[i], "line_no") for i in (0, 1)]).alias("effect")
    )
    entry_states = _with_quote_states(blocks, file_window).select(
        *block_keys, col("before")[0].alias("entry")
    )
    line_states = scanned.join(
        broadcast_if_small(checkpoint(entry_states), 512), block_keys
    )
    starts_in_quotes, ends_in_quotes = (
        col(state)[col("entry")] == 1 for state in ("before", "after")
    )

    multiline_parts = line_states.filter(starts_in_quotes | ends_in_quotes)
    start = F.max(when(~starts_in_quotes, col("line_no")))
    previous_starts = multiline_parts.groupBy(
        *file_keys, (col("run") + 1).alias("run")
    ).agg(start.alias("earlier_start"))
    multiline_records = (
        multiline_parts.join(previous_starts, block_keys, "left")
        .withColumn(
            "start", coalesce(start.over(block_window), "earlier_start", "line_no")
        )
        .groupBy(*file_keys, "start")
        .agg(_concat_ordered_text("line_no", "\n"))
    )
    records = (
        line_states.filter(~starts_in_quotes & ~ends_in_quotes)
        .select(*file_keys, "line_no", text)
        .union(multiline_records)
    )
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return records.withColumn("line_text", without_trailing_cr)


def parse_fields(
    records: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Drop headers and empty records and add a ``fields`` array, which is null if the quoting is malformed."""
    data_records = records.filter("line_no > 1 AND line_text != ''")
    return expand_struct_once(
        data_records,
        struct(field_values(col("line_text"), null_tokens).alias("fields")),
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition (``effect``) with the quote state ``before`` and ``after`` the row.

    All three are pairs holding the resulting state when starting outside quotes (0) and inside quotes (1).
    """
    from_outside = col("effect")[0]
    from_inside = col("effect")[1]
    n_toggles = col("flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside + n_toggles), ignorenulls=True
    ).over(window)
    state_after = array(
        *[(coalesce(last_reset, lit(start)) + n_toggles) % 2 for start in (0, 1)]
    ).cast("array<int>")
    return (
        df.withColumn("flips", count_if(from_outside > from_inside).over(window))
        .withColumn("after", state_after)
        .withColumn("before", coalesce(lag("after").over(window), lit([0, 1])))
        .drop("effect", "flips")
    )


def _concat_ordered_text(order_column: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_column, "line_text")))["line_text"],
        separator,
    )
