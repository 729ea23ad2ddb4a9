import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.compare import assert_same_rows
from wellcast.operators import cardinality, cleaning, columns, frequencies, ranking
from wellcast.operators.frames import (
    cached,
    collect_bounded,
    create_local_df,
    repartition_evenly,
    partition_count,
)
from wellcast.operators.joins import natural_join, salted_left_join
from wellcast.operators.latest import latest_column_groups_per_key, latest_per_key


def collect_column(df, col_name):
    return [row[col_name] for row in df.collect()]


def test_natural_join_is_null_safe_and_does_not_duplicate_join_key(spark):
    left_df = create_local_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "k int, x string"
    )
    right_df = create_local_df(
        spark, [(2, "p"), (2, "q"), (3, "r"), (None, "s")], "k int, y string"
    )
    assert_same_rows(
        natural_join(left_df, right_df).collect(),
        [(2, "b", "p"), (2, "b", "q"), (None, "c", "s")],
    )


def test_natural_join_raises_without_common_columns(spark):
    with pytest.raises(ValueError, match="share no column"):
        natural_join(spark.range(1), spark.range(1).toDF("other"))


def test_salted_left_join_matches_plain_left_join(spark):
    values = ["hot", "hot", "cold", "unknown", None]
    df = create_local_df(
        spark, [(n, values[n % 5]) for n in range(200)], "id int, value string"
    )
    lookup_df = create_local_df(
        spark, [("hot", 1), ("cold", 2), ("unused", 3)], "value string, code int"
    )
    joined_df = salted_left_join(df, df, lookup_df, "value", "id")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "value", "left").collect())


def test_invalid_column_selections_raise(spark):
    df = create_local_df(spark, [], "id int, x double, flag boolean, label string")
    with pytest.raises(ValueError, match="lacks columns: y, z"):
        columns.drop_columns(df, ["x", "y", "z"])
    with pytest.raises(ValueError, match="cannot be features"):
        columns.select_features(df, "id", ["x", "label"], "label")
    assert columns.columns_by_type(df) == (["id", "x"], ["flag", "label"])


def test_placeholders_are_matched_exactly(spark):
    df = create_local_df(
        spark,
        [(v,) for v in (-2e-08, 0.0, -0.0, -3e-08, float("nan"), None)],
        "y double",
    )
    cleaned_df = cleaning.placeholders_to_null(
        cleaning.nans_to_null(df), {"y": [0.0, -2e-08]}
    )
    assert collect_column(cleaned_df, "y") == [None, None, None, -3e-08, None, None]
    assert collect_column(
        cleaning.add_missing_flags(cleaned_df, ["y"]), "y_missing"
    ) == [True, True, True, False, True, True]


def test_negative_ages_are_preserved_and_null_ages_are_counted(spark):
    df = create_local_df(
        spark,
        [("2011-03-14", year) for year in (1999, None, 2013)],
        "seen string, built bigint",
    )
    age_df = cleaning.add_age(
        cleaning.split_date_text(df, "seen", "seen"), "age", "built", "year_seen"
    )
    result_df = cleaning.add_null_count(age_df, "unknown", "age")
    assert result_df.select("age", "unknown").collect() == [(12, 1), (None, 1), (-2, 1)]


def test_latest_per_key_keeps_latest_row_even_with_nulls(spark):
    df = create_local_df(
        spark,
        [(1, "old", 1), (1, None, 2), (1, None, 2), (2, "only", None)],
        "k int, x string, at int",
    )
    assert_same_rows(
        latest_per_key(df, "k", ["at"]).collect(), [(1, None, 2), (2, "only", None)]
    )


def test_each_column_group_uses_its_own_latest_row(spark):
    rows = [(1, 5, "new", None, None), (1, 2, "old", 2, "judged")]
    df = create_local_df(
        spark, rows, "k int, at int, x string, judged_at int, y string"
    )
    assert latest_column_groups_per_key(
        df, "k", ["at", "x"], ["judged_at", "y"]
    ).collect() == [(1, 5, "new", 2, "judged")]


def test_row_numbers_match_sort_order_across_partitions(spark):
    keys = random.Random(0).sample(range(-(10**15), 10**15), 3000)
    rows = [
        (["big", "big", "big", None, "small"][n % 5], key) for n, key in enumerate(keys)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.add_row_numbers(
        create_local_df(session, rows, "g string, k bigint"), ["k"], ["g"], "n"
    )
    expected = [
        (group, key, n)
        for group in ("big", "small", None)
        for n, key in enumerate(sorted(k for g, k in rows if g == group), 1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 3
    assert_same_rows(numbered_df.collect(), expected)


def test_top_k_prunes_each_group_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("g", col("id") % 2)
    top_df = ranking.top_k(df, 2, [desc("id")], by=["g"])
    assert_same_rows(
        top_df.collect(), [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_top_and_bottom_ranks_by_signed_value_not_magnitude(spark):
    scores_df = create_local_df(
        spark,
        [("a", 3.0), ("b", 0.0), ("c", -5.0), ("d", 3.0)],
        "name string, score double",
    )
    ranked_df = ranking.top_and_bottom(scores_df, 2, "score", "name").select(
        "side", "rank", "name"
    )
    assert_same_rows(
        ranked_df.collect(),
        [("top", 1, "a"), ("top", 2, "d"), ("bottom", 1, "c"), ("bottom", 2, "b")],
    )


def test_low_cardinality_threshold_is_exact(spark):
    df = spark.range(0, 60_000, 1, 5).selectExpr(
        "nullif(id % 51, 50) AS fifty",
        "id % 51 AS fifty_one",
        "id AS unique",
        "'' AS blank",
        "string(NULL) AS absent",
    )
    actual = {
        row.column_name: row
        for row in cardinality.estimate_cardinality(df, df.columns, 50).collect()
    }
    assert [name for name, row in actual.items() if row.is_low_cardinality] == [
        "fifty",
        "blank",
        "absent",
    ]
    assert actual["unique"].distinct_estimate == pytest.approx(60_000, rel=0.05)
    assert [
        actual[name].distinct_estimate for name in ("fifty", "blank", "absent")
    ] == [50, 1, 0]


@pytest.mark.parametrize("placement", ["id < 200", "id >= 19800", "id % 100 = 0"])
def test_heavy_hitter_is_found_regardless_of_row_placement(spark, placement):
    df = spark.range(0, 20_000, 1, 7).selectExpr(
        f"CASE WHEN {placement} THEN '' WHEN id % 125 = 1 THEN 'almost' ELSE string(id) END AS name"
    )
    assert frequencies.find_heavy_hitters(df, ["name"]).collect() == [
        ("name", "", 200, 20_000)
    ]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(17)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_repartition_evenly_is_independent_of_input_partitioning(spark):
    def get_partition_assignments(df):
        return sorted(
            repartition_evenly(df, "id", 12_000)
            .select("id", spark_partition_id())
            .collect()
        )

    assignments = get_partition_assignments(spark.range(0, 12_000, 1, 2))
    assert assignments == get_partition_assignments(spark.range(11_999, -1, -1, 7))
    assert len(Counter(partition for _, partition in assignments)) == partition_count(
        spark, 12_000
    )


def test_partition_count_bounds_partition_size_for_large_tables(spark):
    assert 10**12 / partition_count(spark, 10**12) <= 10**6
