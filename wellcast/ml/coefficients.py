"""Inspect a fitted logistic regression model on the standardised feature scale."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from wellcast.functions.classes import class_index
from wellcast.functions.values import named
from wellcast.ml.classifiers import ClassNames, find_stage
from wellcast.ml.design import DesignMatrixModel
from wellcast.ml.stage import PROBABILITIES
from wellcast.operators.frames import create_local_df

INTERCEPT_INDEX = -1


def get_standardised_coefficients(
    model: PipelineModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the equivalent coefficients (classes by features) and intercepts for standardised features."""
    design_model = find_stage(model, DesignMatrixModel)
    lr_model = find_stage(model, LogisticRegressionModel)
    weights = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    if design_model["standardise"]:
        return weights, intercepts
    means, scales = np.array(
        [(feature.mean, feature.scale) for feature in design_model.features]
    ).T
    return weights * scales, intercepts + weights @ means


def build_coefficient_table(
    spark: SparkSession, model: PipelineModel, label_col: str
) -> DataFrame:
    """Return one ``coefficient`` row per class and feature, with intercepts at ``feature_index`` -1."""
    features = find_stage(model, DesignMatrixModel).features
    rows = []
    for class_name, weights, intercept in zip(
        _get_classes(model), *get_standardised_coefficients(model), strict=True
    ):
        rows.append((class_name, INTERCEPT_INDEX, None, None, intercept))
        rows += [
            (class_name, index, f.column_name, f.category, weights[index])
            for index, f in enumerate(features)
        ]
    schema = "class string, feature_index int, column_name string, category string, coefficient double"
    return create_local_df(spark, rows, schema).withColumnRenamed("class", label_col)


def penalised_log_loss(model: PipelineModel, df: DataFrame, label_col: str) -> float:
    """Compute the training objective: total log loss plus half the sum of squared standardised coefficients."""
    likelihood = col(PROBABILITIES)[class_index(named(label_col), _get_classes(model))]
    (log_likelihood,) = model.transform(df).agg(F.sum(log(likelihood))).first()
    weights, _ = get_standardised_coefficients(model)
    return float(np.sum(weights**2) / 2 - log_likelihood)


def _get_classes(model: PipelineModel) -> Sequence[str]:
    return find_stage(model, ClassNames)["classes"]
