import hashlib
import sys
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.made_up import collect_by_id, make_documents, prose
from wellcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    piece_lengths,
    merge_chunk_pieces,
)
from wellcast.llm.jobs import load_multilingual_vocabulary, token_round_trip
from wellcast.operators.frames import create_local_df

TEXTS = [
    None,
    "",
    "I'll say they're here, isn't it?\n\n\nNo  \t 12345 x <|endoftext|>  ",
    "naïve Ελληνικά 日本語のテキスト 😀👍🏽 \x00\x1c\x1f\x85\xa0 　 ½ ٣" * 5,
    "a" * 700 + " " * 300 + "b'l" + "'" * 90 + "ll",
    prose(1, 12_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def oracle(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.text("al's1 \n.", min_size=1, max_size=60), st.integers(1, 12), st.integers(0, 8)
)
def test_merged_chunk_pieces_match_unchunked_split(text, step, overlap):
    starts = range(0, max(1, len(text) - overlap), step)
    slices = [(start, text[start : start + step + overlap]) for start in starts]
    chunks = [
        {"start": start, "text": chunk, "lengths": piece_lengths(chunk)}
        for start, chunk in slices
    ]
    assert merge_chunk_pieces(chunks) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 50, "overlap_chars": 10}])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, oracle, sizes):
    rows = [
        *enumerate(TEXTS),
        (5, TEXTS[5]),
        (5, TEXTS[4]),
        (None, TEXTS[3]),
        (2, TEXTS[2]),
    ]
    encoded_df = encode(
        make_documents(spark, rows).withColumn("chunks", lit(0)),
        vocabulary,
        proof=True,
        **sizes,
    )
    actual = encoded_df.withColumn(
        "decoded", decode(col("token_ids"), vocabulary)
    ).collect()
    expected = [
        (doc_id, oracle.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(
        str((row.doc_id, row.token_ids, bytes(row.decoded))) for row in actual
    ) == Counter(map(str, expected))
    assert all(row.n_tokens == len(row.token_ids) for row in actual)
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.decoded).hexdigest() for row in actual
    )


def test_unicode_character_classes_match_tiktoken(spark, vocabulary, oracle):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # After a letter or digit, a contraction is its own piece; other symbols consume the apostrophe instead.
    texts = [
        "'s".join(characters[start : start + 12_000])
        for start in range(0, len(characters), 12_000)
    ]
    rows = list(enumerate([*texts, *(text[:20_000] for text in texts)]))
    actual = (
        encode(make_documents(spark, rows), vocabulary)
        .toArrow()
        .sort_by("doc_id")["token_ids"]
    )
    assert [
        doc_id
        for doc_id, text in rows
        if actual[doc_id].as_py() != oracle.encode_ordinary(text)
    ] == []


def test_decode_handles_edge_case_ids(spark, vocabulary):
    partial_utf8_ids = [vocabulary.ranks[b"\xc3"]]
    ids_df = create_local_df(
        spark,
        [[None], [[]], [partial_utf8_ids], [[1, None]], [[-1]], [[10**6]]],
        "ids array<int>",
    )
    decoded = ids_df.select(decode(col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == [None, b"", b"\xc3"] + [None] * 3


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert encode(make_documents(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_sample_documents_round_trip(spark, tiny, oracle):
    actual = collect_by_id(token_round_trip(spark, tiny))
    for doc in spark.read.parquet(f"{tiny}/documents.parquet").collect():
        ids = np.array(oracle.encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), doc.text.encode())
        ]
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
