"""Byte-level BPE with a given vocabulary: encode text to token ids and decode ids to bytes.

A regex first pre-tokenizes the text into pieces, and BPE merges are applied to each piece independently.
Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk starts at an
arbitrary offset, so its first piece boundaries may be wrong. The pattern has no lookbehind, so once a chunk
shares a boundary with the preceding text, its later boundaries are correct and the two are merged there.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from wellcast.llm.batches import rows_to_batches, flat_map_rows, iter_rows
from wellcast.llm.corpus import text_or_empty

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# A boundary within this many characters of the end of a chunk may be an artifact of chunking.
_LOOKAHEAD = 3
_MAX_CACHED_PIECES = 200_000
_MAX_CACHED_PIECE_CHARS = 64
_CHUNKS_TYPE = "array<struct<start: long, text: string, lengths: binary>>"
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id. The merge that produces the lowest id is applied first."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    proof: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row of ``docs``.

    Token ids do not depend on the chunk sizes, and no special tokens are used. Null or empty text produces
    no tokens. ``doc_id`` may be null or duplicated. Other columns are ignored. Text that fits in a single
    chunk needs no merging and is encoded without a shuffle.

    If ``proof`` is set, the same Python worker decodes the ids and adds their checksum as ``decoded_sha256``.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks need a positive length, and the overlap cannot be negative"
        )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_long = length("text") > chunk_chars + overlap_chars
    single_chunk = array(struct(lit(0), "text", lit(None))).cast(_CHUNKS_TYPE)
    short_docs = texts.filter(~is_long).select(
        "doc_id", single_chunk.alias("chunks"), lit(1).cast("long").alias("n_rows")
    )
    long_docs = _split_in_chunks(texts.filter(is_long), chunk_chars, overlap_chars)

    def encode_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encode_piece = _PieceIdCache(vocabulary).__getitem__
        for doc_id, chunks, n_rows in iter_rows(batches):
            pieces = (
                merge_chunk_pieces(chunks)
                if len(chunks) > 1
                else split_pieces(chunks[0]["text"])
            )
            ids = np.frombuffer(b"".join(map(encode_piece, pieces)), np.int32)
            yield from [(doc_id, len(ids), ids)] * n_rows

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = rows_to_batches(encode_rows(batches), _ENCODED_SCHEMA)
        return _with_decoded_digest(encoded, vocabulary.tokens()) if proof else encoded

    schema = "doc_id long, n_tokens long, token_ids array<int>" + (
        ", decoded_sha256 string" if proof else ""
    )
    return short_docs.unionByName(long_docs).mapInArrow(encode_batches, schema)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. The result is binary because a token sequence may end mid-character.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null.
    """
    tokens = vocabulary.tokens()

    @arrow_udf("binary")
    def join_tokens(id_lists: pa.Array) -> pa.Array:
        return _join_tokens(id_lists, tokens)

    return join_tokens(token_ids)


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize ``text`` into pieces using the split pattern."""
    masked = _mask_unicode_mismatches(text)
    pieces = _SPLIT_REGEX.findall(masked)
    if masked is text:
        return pieces
    return [
        text[start:stop]
        for start, stop in pairwise(accumulate(map(len, pieces), initial=0))
    ]


def piece_lengths(chunk: str) -> bytes:
    """Return the length in code points of each piece of a chunk, packed as int32 values."""
    return np.fromiter(map(len, split_pieces(chunk)), "<i4").tobytes()


def merge_chunk_pieces(chunks: Sequence[Mapping]) -> list[str]:
    """Rebuild a text's pieces from ordered chunks, each with ``start``, ``text`` and its :func:`piece_lengths`.

    If an overlap has no shared boundary, for example inside a very long word, pre-tokenization
    resumes from the last confirmed boundary until a shared one is found.
    """
    text = "".join(
        [
            *(a["text"][: b["start"] - a["start"]] for a, b in pairwise(chunks)),
            chunks[-1]["text"],
        ]
    )
    masked, boundaries = _mask_unicode_mismatches(text), [0]
    for chunk in chunks:
        end = chunk["start"] + len(chunk["text"])
        chunk_boundaries = list(
            accumulate(
                np.frombuffer(chunk["lengths"], "<i4").tolist(), initial=chunk["start"]
            )
        )
        if end < len(text):
            del chunk_boundaries[bisect_left(chunk_boundaries, end - _LOOKAHEAD) :]
        while (index := bisect_left(chunk_boundaries, boundaries[-1])) < len(
            chunk_boundaries
        ):
            if chunk_boundaries[index] == boundaries[-1]:
                boundaries += chunk_boundaries[index + 1 :]
                break
            boundaries.append(_SPLIT_REGEX.match(masked, boundaries[-1]).end())
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def _mask_unicode_mismatches(text: str) -> str:
    """Replace characters that ``regex`` and tiktoken classify differently. Return the same object if there are none."""
    if text.isascii():
        return text
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    masked = _build_substitution_table()[code_points]
    return (
        text
        if np.array_equal(masked, code_points)
        else masked.tobytes().decode("utf-32-le")
    )


@cache
def _build_substitution_table() -> np.ndarray:
    """Map each code point to one whose ``regex`` class (letter, digit or other) matches its class in tiktoken.

    The two libraries rarely support the same Unicode version, so every character is probed in both.
    """
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = table.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only = {}
    tiktoken_only = {}
    for pattern, placeholder in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matches = bytes(probe.encode_ordinary(all_chars)).decode(), "".join(
            regex.findall(pattern, all_chars)
        )
        tiktoken_points, regex_points = (
            np.frombuffer(chars.encode("utf-32-le"), "<u4") for chars in matches
        )
        regex_only |= dict.fromkeys(
            np.setdiff1d(regex_points, tiktoken_points, assume_unique=True), "#"
        )
        tiktoken_only |= dict.fromkeys(
            np.setdiff1d(tiktoken_points, regex_points, assume_unique=True), placeholder
        )
    for code_point, placeholder in (regex_only | tiktoken_only).items():
        table[code_point] = ord(placeholder)
    return table


def _join_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
    token_lists = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokens.take(valid_ids), mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b""))


def _with_decoded_digest(
    encoded: Iterable[pa.RecordBatch], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in encoded:
        digests = [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in _join_tokens(batch["token_ids"], tokens)
        ]
        yield batch.append_column("decoded_sha256", pa.array(digests, pa.string()))


def _split_in_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each distinct row's ``chunks``, pre-tokenized in parallel, and its occurrence count ``n_rows``."""

    def iter_chunks(
        doc_id: int | None, content_hash: int, text: str
    ) -> Iterator[tuple]:
        for start in range(0, len(text) - overlap_chars, chunk_chars):
            yield doc_id, content_hash, start, text[
                start : start + chunk_chars + overlap_chars
            ]

    @arrow_udf("binary")
    def compute_piece_lengths(chunks: pa.Array) -> pa.Array:
        return pa.array([piece_lengths(chunk.as_py()) for chunk in chunks], pa.binary())

    keyed = texts.select("doc_id", xxhash64("text"), "text")
    return (
        flat_map_rows(
            keyed, iter_chunks, "doc_id long, content long, start long, text string"
        )
        .groupBy("doc_id", "content", "start", "text")
        .count()
        .withColumn(
            "chunk",
            struct("start", "text", compute_piece_lengths("text").alias("lengths")),
        )
        .repartition("doc_id", "content")
        .groupBy("doc_id", "content")
        .agg(
            sort_array(collect_list("chunk")).alias("chunks"),
            F.max("count").alias("n_rows"),
        )
        .drop("content")
    )


class _PieceIdCache(dict):
    """A bounded cache of packed token ids per piece. Most pieces are common words, so they repeat often."""

    def __init__(self, vocabulary: Vocabulary):
        encoder = tiktoken.Encoding(
            "pieces",
            pat_str="(?s).+",
            mergeable_ranks=dict(vocabulary.ranks),
            special_tokens={},
        )
        self._merge = encoder.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merge(piece), np.int32).tobytes()
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids
