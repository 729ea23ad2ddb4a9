import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up import prose
from wellcast.llm.fingerprints import (
    estimate_similarity,
    phrase_fingerprint,
    extract_phrases,
)
from wellcast.operators.frames import create_local_df


def compare_fingerprints(spark, pairs, size=128):
    texts_df = create_local_df(spark, pairs, "fingerprint string, value string")
    fingerprints_df = texts_df.select(
        *[phrase_fingerprint(col(name), size).alias(name) for name in texts_df.columns]
    )
    return fingerprints_df.select(
        "*", estimate_similarity(*map(col, fingerprints_df.columns), size)
    ).collect()


def exact_jaccard(left, right):
    return len(extract_phrases(left) & extract_phrases(right)) / len(
        extract_phrases(left) | extract_phrases(right)
    )


def test_each_phrase_extends_an_earlier_phrase():
    assert extract_phrases("abababcé😀ab") == {"a", "b", "ab", "abc", "é", "😀"}


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [("abababc", "ababd"), (prose(1, 20), prose(2, 20)), ("abc", "xyz")]
    assert [row[2] for row in compare_fingerprints(spark, pairs)] == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs]
    )


def test_long_text_similarity_is_estimated_from_full_text(spark):
    base_text = prose(1, 30_000)
    pairs = [
        (
            base_text,
            base_text[: len(base_text) * quarters // 4]
            + prose(2, 7_500 * (4 - quarters)),
        )
        for quarters in range(5)
    ]
    pairs.append((base_text, base_text[:300]))
    rows = compare_fingerprints(spark, pairs, size=1024)
    assert [row[2] for row in rows] == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs], abs=0.05
    )
    assert (
        rows[3][0] != rows[3][1]
        and rows[4][0] == rows[4][1]
        and len(rows[0][0].split("-")) == 1024
    )


def test_handles_null_empty_and_duplicate_texts(spark):
    rows = compare_fingerprints(
        spark, [(None, ""), (None, "a"), ("a", "a"), ("a", "a")]
    )
    assert rows[0] == ("", "", 1.0) and [row[2] for row in rows[1:]] == [0.0, 1.0, 1.0]
    assert compare_fingerprints(spark, []) == []
    assert (
        spark.range(1)
        .select(estimate_similarity(lit(None).cast("string"), lit("")))
        .first()[0]
        is None
    )
