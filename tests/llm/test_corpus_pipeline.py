import hashlib
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.made_up import make_documents, prose, random_words

# Fake credential, used only for testing.
LEAKED_SECRET = "password=3f9a1c07e5b2d8460a"


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {i: prose(i) for i in range(60)}
    rows = [
        *[(i, text, "en", "a" if i < 10 else "b") for i, text in clean_texts.items()],
        (100, f"{prose(100)} {LEAKED_SECRET}", "en", "a"),
        (101, clean_texts[3] + " Amen.", "en", "a"),
        (102, clean_texts[4], "en", "a"),
        (103, " | ".join(random_words(103, 90)), "en", "a"),
        (104, None, None, None),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/my corpus/documents.parquet")
    output_rows = corpus_pipeline.run(spark, f"{tmp_path}/my corpus").collect()

    texts = clean_texts | {100: f"{prose(100)} password=[SECRET]"}
    copies = Counter(row.doc_id for row in output_rows)
    assert set(copies) == set(texts)
    assert {copies[i] for i in [*range(10), 100]} == {2} and {
        copies[i] for i in range(10, 60)
    } == {1, 2}
    assert abs(len(output_rows) - 1.5 * len(texts)) <= 1
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in output_rows
    )


def test_stages_handle_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, prose(1, 9000)),
        (1, prose(1, 9000)),
        (None, f"{prose(2)} {LEAKED_SECRET}", None, None),
        (3, None),
        (4, ""),
    ]
    conflicting_columns = [
        "key",
        "size",
        "document",
        "findings",
        "n_secrets",
        "row",
        "block",
        "token_ids",
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, lit(7))
    )
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, "")
        row_counts[name] = len(result_df.collect())
        assert name == "byte_bpe" or result_df.dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), "").count() == 0
    assert row_counts.pop("source_mix") in (3, 4, 5)
    assert row_counts == {
        "quality_rules": 3,
        "near_duplicates": 4,
        "secret_scan": 5,
        "byte_bpe": 5,
    }
