import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import make_documents, has_no_python_udfs, split_words
from wellcast.llm.jobs import source_mix
from wellcast.llm.mixing import mix_documents, plan_mix
from wellcast.operators.frames import create_local_df

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def compute_expected_targets(
    sizes, weight_cycle=(5, 2, 1), budget_share=1.5, max_copies=2
):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }, {}
    while weights:
        budget_per_weight = (
            budget_share * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = {
            source: max_copies * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > max_copies * sizes[source]
        }
        targets |= capped or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_mix(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size or 0 for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            0 <= row.copies <= 2 and row.taken == row.copies * (row.size or 0)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size or 0 for row in source_rows
        )


@pytest.fixture(scope="module")
def sized():
    rng = random.Random(1)
    sources = ["hot"] * 20 + [
        "B",
        "a",
        "",
        None,
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "😀",
        "b",
        "b",
        "b",
        "c",
        "c",
    ]
    rows = [
        (i, rng.choice(sources), rng.choice([7, int(rng.lognormvariate(4, 1))]))
        for i in range(4000)
    ]
    return [
        *rows,
        (None, "a", 5),
        (1, "a", None),
        (2, "wordless", 0),
        *[(3, "hot", 7)] * 300,
    ]


def test_targets_are_redistributed_and_met_within_one_document(spark, sized):
    plan_df = plan_mix(
        create_local_df(spark, sized, SIZED_DOCUMENT_SCHEMA),
        (5, 2, 1),
        budget_share=1.5,
    )
    rows = plan_df.collect()
    assert len(rows) == len(sized) and has_no_python_udfs(plan_df)
    assert_valid_mix(rows)


def test_sampling_depends_only_on_seed(spark, sized):
    def collect_plan(session, rows, seed):
        return Counter(
            plan_mix(
                create_local_df(session, rows, SIZED_DOCUMENT_SCHEMA).repartition(3),
                (5, 2, 1),
                seed=seed,
            ).collect()
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        collect_plan(other_session, sized[::-1], 1)
        == collect_plan(spark, sized, 1)
        != collect_plan(spark, sized, 2)
    )


def test_applies_explicit_weights_and_preserves_columns(spark):
    rows = [
        (i, "one two", "en", source)
        for i, source in enumerate(["a", None, "unlisted"] * 10)
    ]
    docs = make_documents(spark, [*rows, (99, None, None, "a")]).withColumns(
        {"size": lit("mine"), "copies": lit(9)}
    )
    mixed_df = mix_documents(docs, {"a": 2, None: 1})
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.select("source", "size", "copies").collect()) == {
        ("a", "mine", 9): 20,
        (None, "mine", 9): 10,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(make_documents(spark, []), [1]).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_documents(make_documents(spark, []), [-1])


def test_standard_mix_of_sample_documents_is_valid(spark, small):
    rows = source_mix(spark, small).collect()
    assert_valid_mix(rows)
    input_docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc.doc_id: len(split_words(doc.text)) for doc in input_docs
    }
