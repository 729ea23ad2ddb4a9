"""Unfitted pipelines of preprocessing stages and a classifier. Each takes raw pump records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wellcast.functions.dates import ISO_DATE
from wellcast.ml.boosting import BoostedTrees
from wellcast.ml.classifiers import Logistic, Majority
from wellcast.ml.design import FEATURES
from wellcast.ml.evaluation import EvaluationMetrics, evaluate_predictions
from wellcast.ml.gini import Forest, Tree
from wellcast.operators.split import SPLIT, TRAIN, VALIDATION, filter_split
from wellcast.plans.cleaning.rules import MODEL_FEATURES
from wellcast.plans.features import preparations
from wellcast.schema import CLASSES, COORDINATES, KEY, LABEL, SEED

TARGET_PARAMS = {"labelCol": LABEL, "classes": CLASSES}

_HELD_OUT = "held_out"


def majority_pipeline() -> Pipeline:
    return Pipeline(stages=[Majority(**TARGET_PARAMS)])


def logistic_pipeline(**params) -> Pipeline:
    """Build a logistic regression pipeline. The solver handles standardisation, so one-hot features stay sparse."""
    classifier = Logistic(
        inputCols=[FEATURES], standardise=True, **TARGET_PARAMS, **params
    )
    return Pipeline(
        stages=[*preparations.build_linear_stages(standardise=False), classifier]
    )


def converged_logistic_pipeline() -> Pipeline:
    """Build a logistic pipeline with a tight tolerance: rare-category coefficients converge long after predictions."""
    return logistic_pipeline(tol=1e-10)


def tree(min_leaf_rows: int = 1, **params) -> Pipeline:
    """Build a decision tree pipeline on the linear model's features, without scaling."""
    classifier = Tree(
        inputCols=[FEATURES], minLeafRows=min_leaf_rows, **TARGET_PARAMS, **params
    )
    return Pipeline(
        stages=[*preparations.build_linear_stages(standardise=False), classifier]
    )


def ordinal_tree_pipeline(max_depth: int | None = None) -> Pipeline:
    """Build a decision tree pipeline on the ensemble models' features, with at least 20 rows per leaf."""
    classifier = Tree(
        inputCols=MODEL_FEATURES, minLeafRows=20, maxDepth=max_depth, **TARGET_PARAMS
    )
    return Pipeline(stages=[*preparations.build_ensemble_stages("median"), classifier])


def forest(
    impute_strategy: str,
    features: Sequence[str] = MODEL_FEATURES,
    date_pattern: str = ISO_DATE,
    **params,
) -> Pipeline:
    """Build a random forest pipeline with ordinal-encoded categories and ``mean`` or ``median`` numeric imputation."""
    classifier = Forest(
        inputCols=list(features), keyCol=KEY, seed=SEED, **TARGET_PARAMS, **params
    )
    return Pipeline(
        stages=[
            *preparations.build_ensemble_stages(
                impute_strategy, features, date_pattern
            ),
            classifier,
        ]
    )


def boosting_pipeline(date_pattern: str = ISO_DATE, **params) -> Pipeline:
    """Build a boosted trees pipeline with ordinal-encoded categories and no numeric imputation."""
    classifier = BoostedTrees(inputCols=MODEL_FEATURES, **TARGET_PARAMS, **params)
    return Pipeline(
        stages=[
            *preparations.build_ensemble_stages(fill=None, date_pattern=date_pattern),
            classifier,
        ]
    )


def early_stopping_boosting_pipeline(**params) -> Pipeline:
    """Build a boosting pipeline with deeper trees, a higher learning rate and early stopping on validation error."""
    merged_params = {"maxDepth": 7, "learningRate": 0.5, "patience": 50, **params}
    classifier = BoostedTrees(
        inputCols=MODEL_FEATURES,
        validationCol=_HELD_OUT,
        **TARGET_PARAMS,
        **merged_params,
    )
    return Pipeline(stages=[*preparations.build_ensemble_stages(fill=None), classifier])


def location_logistic() -> Pipeline:
    classifier = Logistic(
        inputCols=COORDINATES, standardise=False, tol=1e-12, **TARGET_PARAMS
    )
    return Pipeline(stages=[*preparations.build_location_stages(), classifier])


def location_tree(max_depth: int = 16) -> Pipeline:
    classifier = Tree(inputCols=COORDINATES, maxDepth=max_depth, **TARGET_PARAMS)
    return Pipeline(stages=[*preparations.build_location_stages(), classifier])


def fit_preprocessing(pipeline: Pipeline, pumps: DataFrame) -> PipelineModel:
    """Fit all stages except the classifier on the train split."""
    return Pipeline(stages=pipeline.getStages()[:-1]).fit(filter_split(pumps, TRAIN))


def fit_on_split(
    pipeline: Pipeline, pumps: DataFrame, preprocessor: PipelineModel | None = None
) -> PipelineModel:
    """Fit the pipeline on the train split. Validation rows are passed to the classifier only for early stopping."""
    preprocessor = preprocessor or fit_preprocessing(pipeline, pumps)
    classifier = pipeline.getStages()[-1]
    uses_early_stopping = (
        isinstance(classifier, BoostedTrees)
        and classifier["validationCol"] == _HELD_OUT
    )
    fit_df = (
        pumps.withColumn(_HELD_OUT, col(SPLIT) == VALIDATION)
        if uses_early_stopping
        else filter_split(pumps, TRAIN)
    )
    return PipelineModel(
        [*preprocessor.stages, classifier.fit(preprocessor.transform(fit_df))]
    )


def fit_and_evaluate(pipeline: Pipeline, pumps: DataFrame) -> EvaluationMetrics:
    """Fit the pipeline on the train split and evaluate it on both splits."""
    return evaluate_predictions(fit_on_split(pipeline, pumps).transform(pumps), LABEL)


def split_pipeline_model(model: PipelineModel) -> tuple[PipelineModel, Transformer]:
    """Split a fitted pipeline into its preprocessor and its classifier, which expects preprocessed rows."""
    return PipelineModel(model.stages[:-1]), model.stages[-1]
