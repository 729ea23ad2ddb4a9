"""Test training jobs against held-out accuracy thresholds and output invariants."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from tests.compare import assert_same_rows, connect_duckdb, to_pandas, run_reference_sql
from wellcast.jobs import JOBS
from wellcast.plans.cleaning.records import wrangle_basic
from wellcast.plans.cleaning.rules import MODEL_FEATURES
from wellcast.plans.training import serving
from wellcast.schema import CLASSES
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

PROBABILITY_COLUMNS = ["p_functional", "p_needs_repair", "p_not_working"]


@pytest.fixture(scope="module")
def result(spark, small):
    """Return a function that runs a job on the small dataset and caches its result."""
    return cache(lambda name: to_pandas(JOBS[name](spark, small)))


@pytest.fixture(scope="module")
def baseline(result):
    return result("majority_baseline").train_accuracy[0]


def accuracy(predictions, split):
    rows = predictions[predictions.split == split]
    return (rows.prediction == rows.status_group).mean()


def assert_valid_probabilities(predictions):
    probabilities = predictions[PROBABILITY_COLUMNS].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities >= 0).all()
    assert (
        predictions.prediction == np.array(CLASSES)[probabilities.argmax(axis=1)]
    ).all()


def assert_ranked(df, score_col, tie_break_col):
    sorted_df = df.sort_values([score_col, tie_break_col], ascending=[False, True])
    assert sorted_df["rank"].tolist() == [*range(1, len(df) + 1)]


@pytest.mark.parametrize(
    ("model", "lead"),
    [("logistic", 0.12), ("tree", 0.04), ("forest", 0.10), ("boosting", 0.15)],
)
def test_submissions_beat_baseline_on_shared_split(result, baseline, model, lead):
    predictions = result(f"{model}_submission")
    assert_valid_probabilities(predictions)
    assert (
        accuracy(predictions, "train")
        > accuracy(predictions, "validation")
        > baseline + lead
    )
    splits = predictions[~predictions.is_test].set_index("id").split.sort_index()
    assert splits.equals(result("stratified_split").set_index("id").split.sort_index())
    assert predictions.is_test.sum() == len(result("predict_status"))


@pytest.mark.parametrize("model", ["logistic", "tree", "forest", "boosting"])
def test_submissions_score_all_edge_case_rows(spark, awkward, tmp_path, model):
    predictions = to_pandas(
        JOBS[f"{model}_submission"](spark, awkward, str(tmp_path), save_model=True)
    )
    assert_valid_probabilities(predictions)
    assert len(predictions) == 291 + 60

    outputs = Outputs(spark, str(tmp_path))
    test_predictions = predictions[predictions.is_test].set_index("id").prediction
    template = connect_duckdb(awkward).sql("SELECT id FROM pump_template").fetchall()
    assert_same_rows(
        outputs.csv("submission").read().collect(),
        [(key, test_predictions.get(key)) for (key,) in template],
    )
    assert outputs.record("scores").read()["validation_accuracy"] == accuracy(
        predictions, "validation"
    )

    rescored_df = serving.score_with_saved_model(
        spark, outputs.path("model"), PumpTables(spark, awkward).test
    )
    assert (
        dict(rescored_df.select("id", "prediction").collect())
        == test_predictions.to_dict()
    )


@pytest.mark.parametrize(
    ("name", "options", "n_rows"),
    [
        ("location_model_comparison", {}, 3),
        ("location_logistic_surface", {"grid_size": 4}, 16),
        ("location_tree_surface", {"max_depth": 3, "grid_size": 4}, 16),
        ("depth_sweep_surfaces", {"max_depth": 3, "grid_size": 4}, 48),
        ("tree_depth_sweep", {"max_depth": 1}, 1),
    ],
)
def test_edge_case_rows_produce_no_null_results(spark, awkward, name, options, n_rows):
    result_df = to_pandas(JOBS[name](spark, awkward, **options))
    assert len(result_df) == n_rows and result_df.notna().all(axis=None)
    fractions = result_df.filter(regex="accuracy|error|probability")
    assert not fractions.empty and ((fractions >= 0) & (fractions <= 1)).all(axis=None)


def test_coefficients_are_centred_and_dry_ranks_in_bottom_ten(result):
    coefficients = result("logistic_coefficients").query("feature_index >= 0")
    assert coefficients.groupby("feature_index").coefficient.sum().abs().max() < 1e-6
    functional_coefs = (
        coefficients.query("status_group == 'functional'")
        .coefficient.sort_values()
        .to_numpy()
    )
    bottom, top = (
        rows.sort_values("rank")
        for _, rows in result("top_bottom_coefficients").groupby("side")
    )
    np.testing.assert_allclose(bottom.coefficient, functional_coefs[:10], atol=1e-3)
    np.testing.assert_allclose(top.coefficient, functional_coefs[::-1][:10], atol=1e-3)
    assert ("quantity", "dry") in zip(bottom.column_name, bottom.category)


def test_only_tree_beats_baseline_on_location_features(result, baseline):
    scores = result("location_model_comparison").set_index("model")
    assert scores.train_accuracy["majority"] == baseline and set(scores.baseline) == {
        baseline
    }
    assert scores.validation_accuracy["location_logistic"] == pytest.approx(
        baseline, abs=0.02
    )
    assert scores.validation_accuracy["location_tree"] > baseline + 0.02


def test_location_tree_beats_baseline_by_five_points_on_large_dataset(spark, large):
    tree_scores = (
        JOBS["location_model_comparison"](spark, large)
        .where("model = 'location_tree'")
        .first()
    )
    assert tree_scores.validation_accuracy > tree_scores.baseline + 0.05


def test_logistic_surface_matches_newton_reference_solution(result, small):
    pumps = (
        run_reference_sql(wrangle_basic, small)
        .query("not is_test")
        .merge(connect_duckdb(small).sql("FROM pump_labels").df())
    )
    coords = pumps[["longitude", "latitude"]]
    x = coords.fillna(coords.mean()).assign(one=1).to_numpy()
    y = pd.get_dummies(pumps.status_group).to_numpy()
    weights, penalty = np.zeros(9), np.diag([1, 1, 0] * 3)

    def predict_proba(features):
        exp_logits = np.exp(features @ weights.reshape(3, 3).T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(20):
        p = predict_proba(x)
        hessian = np.einsum(
            "nab,ni,nj->aibj", p[:, :, None] * (np.eye(3) - p[:, None, :]), x, x
        ).reshape(9, 9)
        weights -= np.linalg.pinv(hessian + penalty, 1e-12) @ (
            ((p - y).T @ x).ravel() + penalty @ weights
        )

    surface = result("location_logistic_surface")
    grid = surface[["longitude", "latitude"]].assign(one=1).to_numpy()
    np.testing.assert_allclose(
        surface.probability, predict_proba(grid)[:, 0], atol=1e-6
    )
    np.testing.assert_allclose(
        surface.filter(like="_coefficient").loc[0], weights[:2], atol=1e-6
    )


def test_train_accuracy_is_monotonic_in_tree_depth(spark, small, baseline, tmp_path):
    sweep = (
        to_pandas(JOBS["tree_depth_sweep"](spark, small, str(tmp_path)))
        .set_index("max_depth")
        .sort_index()
    )
    assert sweep.index.tolist() == list(range(1, 21))
    assert (
        sweep.train_accuracy.is_monotonic_increasing
        and (sweep.n_leaves <= 2**sweep.index).all()
    )
    assert sweep.index[sweep.is_best].tolist() == [sweep.validation_accuracy.idxmax()]
    assert sweep.validation_accuracy.max() > baseline + 0.04
    nodes = to_pandas(Outputs(spark, str(tmp_path)).table("nodes").read()).groupby(
        "max_depth"
    )
    assert (nodes.size().tolist(), nodes.rule.count().tolist()) == (
        [3] + [7] * 19,
        [1] + [3] * 19,
    )


def test_surface_variance_increases_with_depth(result):
    surfaces = result("depth_sweep_surfaces").groupby("max_depth").probability
    assert surfaces.size().tolist() == [10_000] * 20
    assert (surfaces.nunique() <= 2 ** np.arange(1, 21)).all()
    assert surfaces.std()[1] < surfaces.std()[6] < surfaces.std()[16]
    assert (
        result("location_tree_surface").probability.std()
        > 5 * result("location_logistic_surface").probability.std()
    )


def test_surface_probability_is_higher_near_functional_pumps(result, small):
    pivot_args = {"index": "longitude", "columns": "latitude", "values": "probability"}
    grid = result("depth_sweep_surfaces").query("max_depth == 16").pivot(**pivot_args)
    assert grid.equals(result("location_tree_surface").pivot(**pivot_args))

    pumps = (
        run_reference_sql(wrangle_basic, small)
        .query("not is_test")
        .merge(connect_duckdb(small).sql("FROM pump_labels").df())
    )
    nearest_indices = [
        axis.get_indexer(pumps[axis.name].fillna(pumps[axis.name].mean()), "nearest")
        for axis in grid.axes
    ]
    probabilities = grid.to_numpy()[tuple(nearest_indices)]
    is_functional = pumps.status_group == "functional"
    assert (
        probabilities[is_functional].mean()
        > probabilities[~is_functional].mean() + 0.05
    )


def test_saved_model_reproduces_predictions_from_raw_rows(spark, small, tmp_path):
    scored_df = to_pandas(
        serving.saved_model_scoring(spark, small, str(tmp_path))
    ).set_index("id")
    assert_valid_probabilities(scored_df)
    assert scored_df.prediction.equals(
        scored_df.loaded_prediction
    ) and scored_df.p_functional.equals(scored_df.loaded_p_functional)

    dry_df = spark.read.parquet(PumpTables(spark, small).path("pump_test")).where(
        "quantity = 'dry'"
    )
    rescored_df = to_pandas(
        serving.score_with_saved_model(spark, str(tmp_path / "model"), dry_df)
    ).set_index("id")
    pd.testing.assert_frame_equal(
        rescored_df, scored_df.loc[rescored_df.index, rescored_df.columns]
    )
    assert (rescored_df.prediction == "not working").mean() > 0.8


def test_saved_tree_explanation_matches_recomputed_stats_and_importances(
    spark, tiny, tmp_path
):
    nodes = {
        row.node: row
        for row in serving.saved_model_explanation(spark, tiny, str(tmp_path)).collect()
    }
    tables = PumpTables(spark, tiny)
    outputs = Outputs(spark, str(tmp_path))
    model = outputs.model().load()

    def traverse_tree(rows, path=""):
        node = nodes[path or "root"]
        yield node, rows
        if node.feature is not None:
            goes_right = rows[node.feature].astype(float) > node.threshold
            yield from traverse_tree(rows[~goes_right], path + "L")
            yield from traverse_tree(rows[goes_right], path + "R")

    def weighted_gini(node):
        return node.n_rows * (1 - sum(node[col] ** 2 for col in PROBABILITY_COLUMNS))

    gains = pd.Series(0.0, MODEL_FEATURES)
    for node, pumps in traverse_tree(to_pandas(model.transform(tables.labelled()))):
        assert (node.n_rows, node.p_functional) == (
            len(pumps),
            (pumps.status_group == "functional").mean(),
        )
        if node.feature is None:
            assert (
                np.stack(pumps.probabilities)
                == [node[col] for col in PROBABILITY_COLUMNS]
            ).all()
        else:
            children = [nodes[node.node.removeprefix("root") + side] for side in "LR"]
            gains[node.feature] += weighted_gini(node) - sum(
                map(weighted_gini, children)
            )
    features = (
        to_pandas(outputs.table("features").read())
        .set_index("feature")
        .loc[MODEL_FEATURES]
    )
    np.testing.assert_allclose(
        features.impurity_importance, gains / gains.sum(), atol=1e-9
    )

    root = nodes["root"]
    eval_df = to_pandas(
        model.transform(
            tables.reports.dropna(subset="status_group").dropDuplicates(["report_id"])
        )
    )
    permuted_df = eval_df.drop(columns=root.feature).merge(
        eval_df[root.feature], how="cross"
    )
    leaves = [
        (node, rows)
        for node, rows in traverse_tree(permuted_df)
        if node.feature is None
    ]
    n_correct = sum(
        (
            rows.status_group
            == CLASSES[np.argmax([node[col] for col in PROBABILITY_COLUMNS])]
        ).sum()
        for node, rows in leaves
    )
    expected_accuracy_drop = (
        eval_df.prediction == eval_df.status_group
    ).mean() - n_correct / len(permuted_df)
    assert root.permutation_importance == pytest.approx(
        expected_accuracy_drop, abs=1.5 / len(eval_df) ** 0.5
    )
    assert root.impurity_importance == features.impurity_importance[root.feature]
