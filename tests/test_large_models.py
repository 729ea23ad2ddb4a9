"""Large models must cost little disk and memory, and give the results of small ones."""

import os
import tracemalloc
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, udf, xxhash64

from tests import made_up
from wellcast.ml.gini import Forest, Tree, TreeModel, growth, model
from wellcast.ml.gini.splitting import Routes, Splitter
from wellcast.plans.datasets import cache_labelled_for_fitting
from wellcast.schema import FEATURE_COLUMNS
from wellcast.sources.pump_tables import PumpTables
from wellcast.sources.storage import checkpoint

TARGET_PARAMS = {"labelCol": "label", "classes": ["a", "b", "c"]}
FEATURES = ["x", "y", "noise", "fixed"]
WIDE_FEATURES = [f"x{place}" for place in range(30)]
N_WIDE_ROWS = 20_000


@pytest.fixture(scope="module")
def wide(spark):
    """Many features, of which the first two decide the class."""
    features = [
        pmod(xxhash64("id", lit(name)), 4).alias(name) for name in WIDE_FEATURES
    ]
    rows = spark.range(0, N_WIDE_ROWS, 1, 2).select("id", *features)
    return rows.withColumn("label", expr("chr(97 + (x0 + x1) DIV 3)"))


def get_shared_file_sizes(spark):
    """The size of every file in the shared folder, but for those that are cleaned away meanwhile."""
    sizes = {}
    for folder, _, names in os.walk(spark.conf.get("spark.checkpoint.dir")):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[folder, name] = Path(folder, name).stat().st_size
    return sizes


def count_bytes_added(spark, before):
    return sum(
        size
        for file, size in get_shared_file_sizes(spark).items()
        if file not in before
    )


def test_a_fit_leaves_no_copy_of_its_rows_behind(spark, wide):
    before = get_shared_file_sizes(spark)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    tree = Tree(inputCols=WIDE_FEATURES, taskRows=6000, **TARGET_PARAMS).fit(wide)
    assert count_bytes_added(spark, before) < N_WIDE_ROWS * len(WIDE_FEATURES) / 4
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert tree.transform(wide).filter("label != prediction").isEmpty()


def test_a_forest_stores_no_rows_per_tree_and_is_the_same_when_finished_in_turns(
    spark, wide, monkeypatch
):
    forest = Forest(
        inputCols=WIDE_FEATURES, keyCol="id", numTrees=4, maxDepth=4, **TARGET_PARAMS
    )
    at_once = forest.fit(wide).nodes.orderBy("tree", "path").collect()
    monkeypatch.setattr(growth, "_DEALT_ROWS_PER_CORE", 1)
    before = get_shared_file_sizes(spark)
    in_turns = forest.fit(wide, {forest.taskRows: 12_000})
    assert count_bytes_added(spark, before) < N_WIDE_ROWS * len(WIDE_FEATURES) / 4
    assert in_turns.nodes.orderBy("tree", "path").collect() == at_once


@pytest.fixture(scope="module")
def forest(points):
    return Forest(
        inputCols=FEATURES, keyCol="id", numTrees=6, taskRows=700, **TARGET_PARAMS
    ).fit(points)


@pytest.fixture
def too_large(forest, monkeypatch):
    """The forest, where a task has room for any one of its trees but not for all, and joins are ruled out."""
    monkeypatch.setattr(model, "_BLOCK_BYTES", 1)
    monkeypatch.delattr(TreeModel, "_judge_by_joins")
    limited = TreeModel(
        forest.nodes,
        inputCols=FEATURES,
        classes=TARGET_PARAMS["classes"],
        broadcastNodes=900,
    )
    assert limited.broadcast() is None
    return limited


def test_a_forest_too_large_to_broadcast_is_scored_without_copying_rows_per_tree(
    points, forest, too_large
):
    rows = points.crossJoin(points.sparkSession.range(40).toDF("copy")).coalesce(1)
    found, expected = (
        own.transform(rows).orderBy("id", "copy").toArrow()
        for own in (too_large, forest)
    )
    assert found.to_pydict() == expected.to_pydict()


def test_a_fitted_forest_is_stored_in_a_few_bytes_per_node(spark, wide):
    noisy = wide.withColumn("label", expr("chr(97 + pmod(xxhash64(id), 3))"))
    before = get_shared_file_sizes(spark)
    fitted = Forest(
        inputCols=WIDE_FEATURES, keyCol="id", numTrees=2, **TARGET_PARAMS
    ).fit(noisy)
    assert count_bytes_added(spark, before) < 8 * fitted.nodes.count()


def test_scoring_by_joins_keeps_no_rows_of_the_levels_it_has_left(spark, wide):
    tree = Tree(inputCols=WIDE_FEATURES, **TARGET_PARAMS).fit(wide)
    before = get_shared_file_sizes(spark)
    scored = tree.transform(wide, {tree.broadcastNodes: 0})
    assert count_bytes_added(spark, before) < 2 * 8 * N_WIDE_ROWS * len(WIDE_FEATURES)
    assert scored.filter("label = prediction").count() == N_WIDE_ROWS


def test_a_row_that_is_drawn_often_is_held_once_and_counts_like_its_copies():
    rows = np.random.default_rng(0).integers(0, 7, (2000, 10), np.uint8)
    splitter = Splitter(
        np.zeros((9, 255)), n_classes=7, n_tried=3, min_leaf_rows=1, max_depth=6
    )

    def finished(own, draws):
        ((_, *arrays),) = splitter.finish_nodes(
            [(0, ((0, "", 1), own, np.full(len(own), draws, np.uint8)))]
        )
        return [array.tolist() for array in arrays]

    copies = rows.repeat(100, axis=0)
    expected = finished(copies, 1)
    tracemalloc.start()
    try:
        assert finished(rows, 100) == expected
        assert tracemalloc.get_traced_memory()[1] < copies.nbytes
    finally:
        tracemalloc.stop()


def test_a_refit_on_shared_bins_has_the_nodes_of_a_fit_from_the_start(points):
    forest = Forest(
        inputCols=FEATURES, keyCol="id", numTrees=2, maxBins=8, **TARGET_PARAMS
    )
    kept = ["noise", "x", "fixed"]
    with forest.refitting(points) as fit:
        found = fit(kept)
    expected = forest.fit(points, {forest.inputCols: kept})
    assert found["inputCols"] == kept
    assert (
        found.nodes.orderBy("tree", "path").collect()
        == expected.nodes.orderBy("tree", "path").collect()
    )


def test_a_blocks_counts_take_a_few_bytes_per_cell():
    bins = np.random.default_rng(0).integers(
        0, [[200], [200], [3]], (3, 50_000), np.uint8
    )
    splitter = Splitter(
        np.zeros((2, 255)), n_classes=3, n_tried=2, min_leaf_rows=1, max_depth=None
    )
    counted = list(
        splitter.count_rows(
            [(np.arange(50_000), bins)] * 5, Routes({(0, ""): (1, 0)}, {}, None)
        )
    )
    assert all(
        cells.itemsize + counts.itemsize <= 4 for _, (_, cells, counts) in counted
    )
    assert [node["counts"] for node in splitter.decide_nodes(counted)] == [
        (5 * np.bincount(bins[-1])).tolist()
    ]


def test_a_wide_level_is_counted_in_parts_that_give_the_same_nodes(points, monkeypatch):
    forest = Forest(
        inputCols=FEATURES, keyCol="id", numTrees=3, maxDepth=2, **TARGET_PARAMS
    )
    sent, widths = growth._Growth._sent, []

    def noting_widths(grown, take, sizes):
        if take.__name__ == "count_rows":
            widths.append(len(sizes))
        return sent(grown, take, sizes)

    monkeypatch.setattr(growth._Growth, "_sent", noting_widths)
    monkeypatch.setattr(growth, "_NODES_PER_COUNT", 2)
    in_parts = (
        forest.fit(points, {forest.taskRows: 600})
        .nodes.orderBy("tree", "path")
        .collect()
    )
    assert widths[:2] == [2, 1] and max(widths) == 2
    assert in_parts == forest.fit(points).nodes.orderBy("tree", "path").collect()


def test_a_forest_too_large_to_broadcast_stores_less_than_a_plain_copy_of_the_scored_rows(
    spark, points, too_large
):
    before = get_shared_file_sizes(spark)
    rows = checkpoint(points.crossJoin(spark.range(40).toDF("copy")).coalesce(1))
    plain = count_bytes_added(spark, before)
    before = get_shared_file_sizes(spark)
    scored = too_large.transform(rows)
    assert count_bytes_added(spark, before) < plain
    assert scored.count() == rows.count()


def test_a_forest_too_large_to_broadcast_leaves_other_columns_as_they_are(
    points, forest, too_large
):
    others = {
        "a.b": expr("map(kind, array(nullif(x, 3), double('NaN')))"),
        "row": expr(
            "named_struct('at', timestamp_seconds(id), 'cost', CAST(x / 7 AS DECIMAL(20, 4)))"
        ),
        "shares": array_to_vector(F.array("x", "y")),
        "nothing": lit(None),
        # Made up for the test: text that is no UTF-8.
        "values": expr("concat(kind, string(X'FF'))"),
    }
    rows = points.withColumns(others).withMetadata("kind", {"comment": "a letter"})
    found, expected = (
        own.transform(rows).withColumn("values", F.hex("values"))
        for own in (too_large, forest)
    )
    assert (
        found.dtypes == expected.dtypes and found.schema["kind"] == rows.schema["kind"]
    )
    assert repr(found.orderBy("id").collect()) == repr(expected.orderBy("id").collect())
    assert too_large.transform(rows.filter("id < 0")).isEmpty()


def test_a_fit_prepares_each_row_once(spark, points):
    prepared = spark.sparkContext.accumulator(0)
    counting = udf(lambda value: prepared.add(1) or value, "double", useArrow=False)
    Tree(inputCols=["x", "y"], maxDepth=2, **TARGET_PARAMS).fit(
        points.withColumn("x", counting("x"))
    )
    assert prepared.value == points.count()


def test_many_labels_in_a_small_file_are_not_gathered_for_a_broadcast(spark, tmp_path):
    ids = np.arange(1_200_000)
    label_file = tmp_path / "pump_labels.parquet"
    labels = pa.table({"id": ids, "status_group": pa.repeat("functional", len(ids))})
    pq.write_table(
        labels,
        label_file,
        use_dictionary=["status_group"],
        column_encoding={"id": "DELTA_BINARY_PACKED"},
    )
    made_up.write_part(
        tmp_path, "pump_features", [made_up.make_pump(1000 * n, n) for n in range(2000)]
    )
    assert label_file.stat().st_size < 100_000
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    with cache_labelled_for_fitting(
        PumpTables(session, tmp_path), FEATURE_COLUMNS
    ) as pumps:
        assert (
            "BroadcastExchange"
            not in pumps._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(row.id for row in pumps.collect()) == ids[::1000].tolist()
