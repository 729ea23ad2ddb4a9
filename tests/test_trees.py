from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_pandas
from wellcast.ml.gini import Forest, TreeModel, growth

CLASSES = ["a", "b", "c"]
TARGET_PARAMS = {"labelCol": "label", "classes": CLASSES}
FEATURES = ["x", "y", "noise", "fixed"]


def weighted_purity(labels):
    return Fraction(
        sum(int((labels == name).sum()) ** 2 for name in CLASSES), max(len(labels), 1)
    )


def gini_gain(labels, goes_right):
    labels = np.asarray(labels)
    goes_right = np.asarray(goes_right)
    return (
        weighted_purity(labels[goes_right])
        + weighted_purity(labels[~goes_right])
        - weighted_purity(labels)
    )


def collect_sorted_nodes(model):
    return sorted(model.nodes.collect(), key=lambda node: (node.tree, node.path))


def test_distributed_and_single_task_training_produce_same_nodes(points, monkeypatch):
    monkeypatch.setattr(growth, "_LEVELS_PER_PACKING", 2)
    forest = Forest(
        inputCols=FEATURES, keyCol="id", numTrees=3, maxBins=8, **TARGET_PARAMS
    )
    distributed_model = forest.fit(
        points.repartition(5, "noise"), {forest.taskRows: 300}
    )
    assert collect_sorted_nodes(distributed_model) == collect_sorted_nodes(
        forest.fit(points)
    )


def test_forest_uses_seeded_bootstrap_and_feature_sampling(points):
    def fit_root_nodes(seed):
        stumps = Forest(
            inputCols=FEATURES, keyCol="id", maxDepth=1, seed=seed, **TARGET_PARAMS
        )
        return stumps.fit(points).nodes.where("path = ''")

    roots = to_pandas(fit_root_nodes(1))
    sizes = roots.counts.map(sum)
    assert (
        len(roots) == 100
        and sizes.mean() == pytest.approx(900, abs=10)
        and sizes.std() == pytest.approx(30, abs=8)
    )
    assert set(roots.feature_index) == {0, 1, 2}
    assert sorted(to_pandas(fit_root_nodes(2)).counts.map(sum)) != sorted(sizes)


def test_join_scoring_matches_broadcast_scoring(points, tmp_path):
    model = Forest(
        inputCols=FEATURES,
        keyCol="id",
        numTrees=3,
        maxDepth=3,
        minLeafRows=150,
        **TARGET_PARAMS
    ).fit(points)
    model.save(str(tmp_path / "model"))
    loaded_model = TreeModel.load(str(tmp_path / "model"))
    join_scored_df = loaded_model.transform(points, {loaded_model.broadcastNodes: 0})
    assert (
        "Python" not in join_scored_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(join_scored_df.collect(), model.transform(points).collect())
