import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from wellcast.operators.frames import create_local_df
from wellcast.operators.split import stratified_split

CLASS_SIZES = {"a": 50, "b": 10, "c": 4003, "three": 3, "two": 2, None: 7}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    return create_local_df(
        spark,
        [(3 * n - 2**40, label) for n, label in enumerate(labels)],
        "id bigint, label string",
    )


def held_out(df, seed=42, share=0.2):
    return (
        stratified_split(df, "id", "label", seed, share)
        .filter("split = 'validation'")
        .collect()
    )


def test_split_samples_exact_fraction_per_class(labelled):
    assert Counter(row.label for row in held_out(labelled)) == {
        "a": 10,
        "b": 2,
        "c": 801,
        "three": 1,
        None: 1,
    }
    assert Counter(row.label for row in held_out(labelled, share=0.9))["a"] == 45


def test_split_depends_on_seed_but_not_partitioning(labelled):
    validation_rows = set(held_out(labelled))
    assert validation_rows == set(held_out(labelled.orderBy(desc("id")).repartition(7)))
    assert validation_rows != set(held_out(labelled, seed=7))


def test_split_is_not_biased_by_id_order(labelled):
    n = sum(CLASS_SIZES.values())
    lower_half_count = sum(row.id < 3 * (n // 2) - 2**40 for row in held_out(labelled))
    assert abs(lower_half_count / (n // 2) - 0.2) < 2 / math.sqrt(n)


def test_applying_split_does_not_shuffle(spark):
    split_df = stratified_split(
        spark.range(100).withColumn("label", col("id") % 3), "id", "label", 1
    )
    assert "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()
