import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up import collect_by_id, make_documents, prose, random_words
from wellcast.llm.jobs import documents_without_repeats
from wellcast.llm.repeated_spans import remove_repeated_spans, split_sentences

PASSAGE = prose(0, 56)


def brute_force_remove_spans(texts, span_sentences, min_words):
    seen, results = set(), []
    for text in texts:
        sentences, removed = [
            tuple(sentence.split()) for sentence in split_sentences(text)
        ], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                is_too_long = (
                    len(span) > span_sentences and sum(map(len, span[:-1])) >= min_words
                )
                if sum(map(len, span)) >= min_words and not is_too_long:
                    removed |= set(range(start, stop)) if span in seen else set()
                    seen.add(span)
        results.append(
            " ".join(
                word
                for i, sentence in enumerate(sentences)
                if i not in removed
                for word in sentence
            )
        )
    return results


def test_sentence_splitting_is_lossless():
    sentences = ["Pi is 3.14. ", '"Really?" ', "Yes\n\n", "好。", "好"]
    assert split_sentences("".join(sentences)) == sentences


@given(
    st.lists(
        st.text("aİß \t\x1c\x85\xa0", min_size=1, max_size=4), min_size=60, max_size=120
    )
)
def test_unpunctuated_text_splits_losslessly_into_short_clauses(parts):
    text = " x".join(parts)
    clauses = split_sentences(text)
    assert "".join(clauses) == text
    assert all(1 <= len(clause.split()) <= 15 for clause in clauses)


def test_unpunctuated_passage_is_deduplicated_at_any_offset(spark):
    rows, context_by_id = [], {}
    for i in range(60):
        passage = random_words(i, 51)
        prefix = random_words(f"before {i}", i)
        suffix = random_words(f"after {i}", 30)
        rows += [(i, " ".join(passage)), (100 + i, " ".join(prefix + passage + suffix))]
        context_by_id[100 + i] = " ".join(prefix), " ".join(suffix)
    actual = collect_by_id(
        remove_repeated_spans(make_documents(spark, [*rows, (200, "again " * 50_000)]))
    )
    assert all(actual[i].removed_chars == 0 for i in range(60))
    for doc_id, (prefix, suffix) in context_by_id.items():
        remaining_text = actual[doc_id].text
        assert remaining_text.startswith(prefix) and remaining_text.endswith(suffix)
        assert len(remaining_text.split()) <= len(f"{prefix} {suffix}".split()) + 30
    # The first word is kept, as is the last clause, which is the only one with 15 words.
    assert actual[200].text == "again " * 16


def test_matches_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sentence_pool = [
        prose(seed, n_words, n_words)
        for seed, n_words in enumerate([1, 1, 2, 3, 5, 8, 11])
    ]
    texts = [
        " ".join(rng.choices(sentence_pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    for partitions in (1, 9):
        actual = collect_by_id(
            remove_repeated_spans(
                make_documents(spark, list(enumerate(texts)), partitions), min_words=10
            )
        )
        assert [actual[i].text for i in range(150)] == brute_force_remove_spans(
            texts, 3, 10
        )


def test_keeps_first_occurrence_and_short_common_phrases(spark):
    rows = [
        (5, f"{prose(5)} {PASSAGE.upper()}\n{prose(6)}"),
        (2, f"Yes. No. Thank you. {PASSAGE} {prose(2)}"),
        (7, f"Yes. No. Thank you. {prose(7)}"),
        (8, f"{prose(8, 60_000)} {PASSAGE}"),
        *[(i, PASSAGE) for i in range(100, 400)],
    ]
    actual = collect_by_id(remove_repeated_spans(make_documents(spark, rows)))
    assert (actual[5].text, actual[5].removed_sentences) == (
        f"{prose(5)}\n{prose(6)}",
        7,
    )
    assert [(actual[i].text, actual[i].removed_chars) for i in (2, 7)] == [
        (rows[1][1], 0),
        (rows[2][1], 0),
    ]
    assert (actual[8].text, actual[8].removed_chars) == (
        prose(8, 60_000),
        len(PASSAGE) + 1,
    )
    assert {actual[i].text for i in range(100, 400)} == {""}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, PASSAGE),
        (1, None, None, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (3, prose(3)),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"covered": lit("mine"), "removed_chars": lit("x")}
    )
    actual = remove_repeated_spans(docs).select("doc_id", "text", "covered").collect()
    expected = [(None, "", "mine"), *[(*row[:2], "mine") for row in rows[1:]]]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_removes_text_of_later_duplicates_in_sample_dataset(spark, small):
    actual, seen, duplicate_ids = (
        collect_by_id(documents_without_repeats(spark, small)),
        set(),
        [],
    )
    for doc in (
        spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    ):
        duplicate_ids += [doc.doc_id] * (
            doc.text in seen and len(doc.text.split()) > 50
        )
        seen.add(doc.text)
    assert duplicate_ids and all(
        len(actual[doc_id].text.split()) < 20 for doc_id in duplicate_ids
    )
    assert sum(row.removed_chars == 0 for row in actual.values()) > 0.7 * len(actual)
