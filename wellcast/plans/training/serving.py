"""Jobs that save a fitted pipeline, then load it for scoring or explanation without the training data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, get, lit

from wellcast.functions.classes import class_column_name, to_class_columns
from wellcast.functions.values import nested_literal
from wellcast.ml.design import FEATURES
from wellcast.ml.gini import TreeModel
from wellcast.ml.importance import impurity_importance, tree_permutation_importance
from wellcast.ml.stage import PREDICTION, PROBABILITIES
from wellcast.ml.trees import describe_nodes
from wellcast.operators.ranking import rank_small_groups
from wellcast.plans.datasets import cache_labelled_for_fitting
from wellcast.plans.training import recipes
from wellcast.schema import CLASSES, FUNCTIONAL, KEY, LABEL, SEED, FEATURE_COLUMNS
from wellcast.sources.outputs import ModelStore, Outputs
from wellcast.sources.pump_tables import PumpTables


class Explanation(NamedTuple):
    """A model's ``nodes``, each with its split feature's importances, and all its ``features`` ranked by importance."""

    nodes: DataFrame
    features: DataFrame


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 0,
) -> DataFrame:
    """Fit a pipeline on all labelled pumps, save it as ``model``, and score test pumps with it and its reloaded copy.

    The tree has at least 20 rows per leaf, and no depth limit unless ``max_depth`` is above 0.
    """
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = _fit_and_save(tables, outputs, max_depth)

    comparison_cols = [PREDICTION, class_column_name("p", FUNCTIONAL)]
    loaded_predictions = score_with_saved_model(
        spark, outputs.path("model"), tables.test
    )
    renamed = loaded_predictions.select(
        KEY, *[col(name).alias(f"loaded_{name}") for name in comparison_cols]
    )
    return _flatten_predictions(model.transform(tables.test)).join(renamed, KEY)


def saved_model_explanation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 0,
) -> DataFrame:
    """Fit and save the :func:`saved_model_scoring` pipeline, then reload it and explain every node without refitting.

    Permutation importance uses the deduplicated, labelled resurvey reports. The ranking is written to ``features``.
    """
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    _fit_and_save(tables, outputs, max_depth)
    explanation = explain_saved_model(
        spark, outputs.path("model"), tables.reports, key="report_id"
    )
    outputs.table("features").replace(explanation.features)
    return explanation.nodes.drop("tree", "row_share", "majority_class")


def explain_saved_model(
    spark: SparkSession,
    model_dir: str,
    judged: DataFrame,
    key: str = KEY,
    repeats: int = 5,
) -> Explanation:
    """Explain a saved tree or forest on ordinal-encoded features, using only ``model_dir`` and raw labelled records.

    ``impurity_importance`` is a feature's share of the total gain. ``permutation_importance`` is the mean drop in
    accuracy when it is permuted across ``judged``, deduplicated on ``key``; it is null if no record has a label.
    """
    preprocessor, classifier = recipes.split_pipeline_model(
        ModelStore(spark, model_dir).load()
    )
    if not isinstance(classifier, TreeModel) or classifier["inputCols"] == [FEATURES]:
        raise ValueError(f"{model_dir} holds no tree or forest on coded features")
    feature_names = classifier["inputCols"]
    preprocessed = (
        preprocessor.transform(judged.dropna(subset=LABEL))
        .select(key, LABEL, *feature_names)
        .dropDuplicates([key])
    )
    gain_shares = nested_literal(
        dict(zip(feature_names, impurity_importance(classifier, len(feature_names)))),
        "map<string,double>",
    )
    importances = tree_permutation_importance(
        preprocessed, classifier, key, LABEL, repeats, SEED
    ).select(
        "feature",
        gain_shares[col("feature")].alias("impurity_importance"),
        col("importance").alias("permutation_importance"),
        col("importance_std").alias("permutation_std"),
    )
    nodes = describe_nodes(classifier).withColumn(
        "feature_index", get(lit(feature_names), "feature_index")
    )
    nodes = nodes.withColumnRenamed("feature_index", "feature")
    importance_cols = ["permutation_importance", "impurity_importance"]
    return Explanation(
        nodes.join(broadcast(importances), "feature", "left").select(
            *nodes.columns, *sorted(importance_cols)
        ),
        rank_small_groups(importances, [*map(desc, importance_cols), "feature"]),
    )


def score_with_saved_model(
    spark: SparkSession, model_dir: str, pumps: DataFrame
) -> DataFrame:
    """Return class probabilities and predictions for raw pump records, using only the model saved in ``model_dir``."""
    return _flatten_predictions(ModelStore(spark, model_dir).load().transform(pumps))


def _fit_and_save(
    tables: PumpTables, outputs: Outputs, max_depth: int
) -> PipelineModel:
    with cache_labelled_for_fitting(tables, FEATURE_COLUMNS) as pumps:
        model = recipes.ordinal_tree_pipeline(max_depth).fit(pumps)
    outputs.model().save(model)
    return model


def _flatten_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        KEY, *to_class_columns("p", col(PROBABILITIES), CLASSES), PREDICTION
    )
