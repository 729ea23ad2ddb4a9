from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.made_up import (
    collect_by_id,
    make_documents,
    prose,
    has_no_python_udfs,
    random_words,
    split_words,
)
from wellcast.llm import quality, robust_distance
from wellcast.llm.jobs import quality_verdicts
from wellcast.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from wellcast.operators.frames import create_local_df


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_tabular_text(seed):
    return " | ".join(random_words(seed, 60))


# Synthetic texts, each covering one edge case.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a",
    "a b",
    "a a a a",
    "x\ny\n \n \nx\nx \r\ny",
    "é😀\xa0b\x1cc\x0bd <#>",
    "ab c d a bc d",
]


@pytest.fixture(scope="module")
def rows():
    return [
        *[(i, prose(i, 60 + 5 * i)) for i in range(60)],
        *[(100 + i, make_tabular_text(i), "en", "tables") for i in range(35)],
        *[(200 + i, make_tabular_text(200 + i)) for i in range(15)],
        *[(300 + i, make_tabular_text(300)) for i in range(150)],
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, prose(600).upper()),
        (601, prose(601, 40_000) + " " + prose(601, 80)),
        (602, prose(602), None, None),
        (603, make_tabular_text(603), "fr", None),
        (
            604,
            " ".join(random_words(1, 25) + random_words(2, 50) + random_words(1, 25)),
        ),
        (
            605,
            " ".join(random_words(1, 25) + random_words(2, 49) + random_words(1, 25)),
        ),
        (None, prose(700)),
    ]


@pytest.fixture(scope="module")
def verdicts(spark, rows):
    return collect_by_id(
        evaluate_quality(
            make_documents(spark, rows).withColumns({"words": lit(1), "key": lit(2)})
        )
    )


def test_counts_match_brute_force(rows, verdicts):
    for doc_id, text, *_ in rows:
        assert tuple(
            verdicts[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force_counts(text)


def test_base_rules_reject_short_and_repetitive_texts(verdicts):
    failed_ids = {doc_id for doc_id, row in verdicts.items() if row.base_failed}
    assert failed_ids == {*range(500, 500 + len(EDGE_CASE_TEXTS)), 605}
    assert not any(verdicts[doc_id].kept for doc_id in failed_ids)


def test_outliers_are_detected_per_cohort(verdicts):
    assert all(
        verdicts[doc_id].kept
        for doc_id in [*range(60), *range(100, 135), 601, 602, None]
    )
    assert not any(
        verdicts[doc_id].kept
        for doc_id in [*range(200, 215), *range(300, 450), 600, 603]
    )


def test_filter_preserves_passing_rows_and_input_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, "short"),
        (None, prose(2), None, None),
        (None, None),
    ]
    docs = make_documents(spark, rows).withColumn("listed_key", lit("mine"))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and Counter(
        row.doc_id for row in filtered.collect()
    ) == {1: 2, None: 1}
    assert drop_low_quality(make_documents(spark, [])).count() == 0
    assert has_no_python_udfs(
        quality._compute_text_counts(docs)
    ) and has_no_python_udfs(filtered)


def test_robust_estimate_matches_nearest_half_and_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(1)
    true_cov = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, 0, -3], true_cov, 3000),
            rng.normal([9, -6, 0], 0.5, (1000, 3)),
        ]
    )
    points = np.rint(points * 1024) / 1024
    points_df = create_local_df(
        spark, [(1, point) for point in points], "cohort int, point array<double>"
    )
    estimate = robust_distance.fit_estimates(points_df, [0.01] * 3).first()
    precision = np.zeros((3, 3))
    precision[np.triu_indices(3)] = estimate.precision
    precision += np.triu(precision, 1).T

    offsets = points - estimate.centre
    nearest_indices = np.argsort(np.einsum("ij,jk,ik->i", offsets, precision, offsets))[
        :2002
    ]
    assert nearest_indices.max() < 3000 and estimate.centre == pytest.approx(
        [5, 0, -3], abs=0.2
    )
    assert estimate.centre == pytest.approx(
        points[nearest_indices].mean(axis=0), abs=0.05
    )
    expected_cov = np.cov(
        points[nearest_indices].T
    ) * robust_distance._consistency_factor(3)
    assert np.linalg.inv(precision) == pytest.approx(expected_cov, rel=0.1, abs=0.05)


def test_verdicts_match_ground_truth_labels(spark, small):
    labelled = quality_verdicts(spark, small).join(
        spark.read.parquet(f"{small}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.02
