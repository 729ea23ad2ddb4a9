"""Corpus-wide passage deduplication using sliding spans of sentences (Raffel et al., 2020).

Each span of consecutive sentences is hashed. The first occurrence of each hash in the corpus is kept, and
the sentences of all later occurrences are removed. The global shuffle carries only hashes and positions.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    rank,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wellcast.llm.batches import iter_rows, slice_batches_by_text_size
from wellcast.llm.corpus import row_key, unique_column_name, text_or_empty
from wellcast.sources.storage import checkpoint

_SENTENCE_END = re.compile(r"""[.!?…]["')\]”’]{0,3}\s+|[。！？\n]\s*""")
_WORD = re.compile(r"\S+")
# Sentences longer than _RUN_ON_WORDS words are split into clauses of at most _CLAUSE_WORDS words.
_RUN_ON_WORDS = 50
_CLAUSE_WORDS = 15
_SLICE_BYTES = 2**22
# Spans are identified by a 96-bit hash, so collisions remain unlikely even with trillions of spans.
_HASH_STRUCT_FORMAT = "<qi4x"
_SPAN_SCHEMA = pa.schema(
    {
        "high": pa.int64(),
        "low": pa.int32(),
        "doc_id": pa.int64(),
        "content": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "seen_nearby": pa.bool_(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "sentences": pa.int64()})


def remove_repeated_spans(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 20
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed_sentences`` and ``removed_chars``.

    A span is ``span_sentences`` consecutive sentences, extended until it has ``min_words`` words so that common
    phrases are kept. Fewer sentences also form a span if they reach ``min_words``. Sentences end at a newline or
    at ``.!?`` followed by whitespace, and are compared ignoring case and spacing. Text without such boundaries,
    such as transcripts, is split into clauses treated as sentences, so duplicates over 50 words are still found.

    The first occurrence is determined by lowest ``doc_id`` (nulls last), then by position in the text. Rows with
    the same ID and text count as one document and get the same result. All rows are preserved, even if their
    text becomes empty; null text stays null. Existing columns with either added name are overwritten.
    """
    if span_sentences < 1 or min_words < 1:
        raise ValueError("a span needs at least one sentence and one word")
    keyed_df = docs.select(
        row_key("text").alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    spans_df = keyed_df.mapInArrow(
        lambda batches: _list_spans(batches, span_sentences, min_words),
        from_arrow_schema(_SPAN_SCHEMA),
    )
    hash_window = Window.partitionBy("high", "low").orderBy(
        asc_nulls_last("doc_id"), "content", "start"
    )
    duplicates_df = spans_df.withColumn("rank", rank().over(hash_window)).where(
        "seen_nearby OR rank > 1"
    )

    key_col, ranges_col, result_col = (
        unique_column_name(docs, base_name)
        for base_name in ("span_key", "covered", "result")
    )
    by_document = duplicates_df.groupBy(F.struct("doc_id", "content").alias(key_col))
    removals_df = checkpoint(
        by_document.agg(collect_set(F.struct("start", "stop")).alias(ranges_col))
    )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_ranges(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                ranges and _remove_sentences(text, ranges)
                for text, ranges in zip(texts.to_pylist(), range_lists.to_pylist())
            ],
            _REMOVAL_RESULT_TYPE,
        )

    deduplicated_text = col(result_col)["text"]
    output_columns = {
        "removed_sentences": coalesce(col(result_col)["sentences"], lit(0)),
        "removed_chars": coalesce(
            length("text") - length(deduplicated_text), lit(0)
        ).cast("long"),
        "text": coalesce(deduplicated_text, col("text")),
    }
    return (
        docs.join(removals_df, row_key("text") == col(key_col), "left")
        .withColumn(
            result_col,
            remove_ranges(
                when(col(ranges_col).isNotNull(), text_or_empty()), ranges_col
            ),
        )
        .withColumns(output_columns)
        .drop(key_col, ranges_col, result_col)
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate back to the original."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    return [
        clause
        for start, stop in pairwise(boundaries)
        if start < stop
        for clause in _split_clauses(text[start:stop])
    ]


def _split_clauses(sentence: str) -> list[str]:
    """Split a run-on sentence before the minimum-hash word in each sliding window. Leave other sentences intact.

    Boundaries are content-defined (winnowing; Schleimer et al., 2003), so a passage splits the same way at any offset.
    """
    if len(sentence) <= 2 * _RUN_ON_WORDS or len(sentence.split()) <= _RUN_ON_WORDS:
        return [sentence]
    hashes = np.array(
        [xxhash.xxh32_intdigest(word.lower().encode()) for word in sentence.split()],
        np.int64,
    )
    starts = np.array([word.start() for word in _WORD.finditer(sentence)])
    window_minima = sliding_window_view(
        hashes * len(sentence) + starts, _CLAUSE_WORDS
    ).min(axis=1)
    boundaries = [
        0,
        *np.setdiff1d(window_minima % len(sentence), starts[:1]).tolist(),
        len(sentence),
    ]
    return [sentence[start:stop] for start, stop in pairwise(boundaries)]


def _hash_spans(
    text: str, span_sentences: int, min_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield each span's hash with its start (inclusive) and stop (exclusive) sentence indices."""
    sentences = [sentence.lower().split() for sentence in split_sentences(text)]
    digests = [xxhash.xxh3_128_digest(" ".join(words).encode()) for words in sentences]
    word_offsets = [0, *accumulate(map(len, sentences))]
    for start in range(len(sentences)):
        min_stop = bisect_left(word_offsets, word_offsets[start] + min_words)
        for stop in range(
            min_stop, min(max(min_stop, start + span_sentences), len(sentences)) + 1
        ):
            yield xxhash.xxh3_128_digest(b"".join(digests[start:stop])), start, stop


def _list_spans(
    batches: Iterable[pa.RecordBatch], span_sentences: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield span records for batches of documents, with map-side deduplication.

    Duplicates within a slice of a few megabytes will always be removed, so they are merged into contiguous ranges
    keyed by document. This limits skew: the task ranking a very common span gets one row per slice, not per copy.
    """
    for batch_slice in slice_batches_by_text_size(batches, _SLICE_BYTES):
        seen, rows = set(), []
        documents = iter_rows(
            [batch_slice.sort_by([("doc_id", "ascending"), ("content", "ascending")])]
        )
        for doc_id, content_hash, text in dict.fromkeys(documents):
            duplicate_ranges = []
            for digest, start, stop in _hash_spans(text, span_sentences, min_words):
                if digest not in seen:
                    seen.add(digest)
                    rows.append(
                        (
                            *struct.unpack(_HASH_STRUCT_FORMAT, digest),
                            doc_id,
                            content_hash,
                            start,
                            stop,
                            False,
                        )
                    )
                elif duplicate_ranges and start <= duplicate_ranges[-1][1]:
                    duplicate_ranges[-1][1] = max(duplicate_ranges[-1][1], stop)
                else:
                    duplicate_ranges.append([start, stop])
            rows += [
                (
                    content_hash ^ (doc_id or 0),
                    0,
                    doc_id,
                    content_hash,
                    start,
                    stop,
                    True,
                )
                for start, stop in duplicate_ranges
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SPAN_SCHEMA)))


def _remove_sentences(
    text: str, ranges: Sequence[Mapping[str, int]]
) -> tuple[str, int]:
    """Return the text without the given sentence ranges, and the number of sentences removed.

    A line break after a removed sentence moves to the preceding retained sentence, unless that already has one.
    """
    removed_indices = {
        index for span in ranges for index in range(span["start"], span["stop"])
    }
    sentences, retained = split_sentences(text), []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            retained.append(sentence)
        elif retained and "\n" in sentence and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip() + sentence[len(sentence.rstrip()) :]
    remaining_text = "".join(retained)
    return (
        remaining_text.rstrip()
        if len(sentences) - 1 in removed_indices
        else remaining_text
    ), len(removed_indices)
