from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from wellcast.ml import surfaces
from wellcast.ml.classifiers import Logistic, Majority, Scorecard
from wellcast.ml.gini import Forest, Tree
from wellcast.operators.frames import create_local_df

CLASSES = ["a", "b", "c"]
TARGET_PARAMS = {"labelCol": "label", "classes": CLASSES}


@pytest.mark.parametrize(
    "kind", [Logistic, Tree, partial(Forest, keyCol="id"), Majority]
)
@pytest.mark.parametrize("present", [["a", "b"], ["b"]])
def test_class_missing_from_training_keeps_its_probability_index(points, kind, present):
    train_df = points.filter(col("label").isin(present)).filter("id < 60")
    scored = (
        kind(inputCols=["x", "y"], **TARGET_PARAMS)
        .fit(train_df)
        .transform(train_df)
        .collect()
    )
    probabilities = np.array([row.probabilities for row in scored])
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities[:, 2].max() < 0.01
    assert {row.prediction for row in scored} <= set(present)


def test_feature_grid_has_ascending_x_and_descending_y(spark):
    bounds_df = create_local_df(
        spark, [(0.0, 4.0), (10.0, None), (None, 0.0)], "x double, y double"
    )
    expected = [
        (i, j, x, y)
        for i, x in enumerate([0.0, 5.0, 10.0])
        for j, y in enumerate([4.0, 2.0, 0.0])
    ]
    grid = surfaces.build_feature_grid(bounds_df, "x", "y", size=3)
    assert_same_rows(grid.collect(), expected)

    model = Scorecard(scores={"a": "0", "b": "ln(1 + x + y)"})
    top_row = (
        surfaces.surface_to_matrix(surfaces.score_grid(grid, model), "y")
        .filter("j = 0")
        .first()
    )
    assert top_row.probabilities == pytest.approx([5 / 6, 10 / 11, 15 / 16])
