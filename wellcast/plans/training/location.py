"""Jobs that fit models on longitude and latitude only, where a tree captures patterns that a linear model cannot."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, explode, get, lit

from wellcast.ml.classifiers import find_stage
from wellcast.ml.evaluation import METRICS_SCHEMA
from wellcast.ml.gini import TreeModel
from wellcast.ml.stage import PROBABILITIES
from wellcast.ml.surfaces import build_feature_grid, score_grid
from wellcast.ml.trees import accuracy_by_depth, at_depths, describe_nodes
from wellcast.operators.frames import (
    run_in_parallel,
    materialise_summary,
    create_local_df,
)
from wellcast.operators.ranking import rank_small_groups
from wellcast.plans.datasets import cache_labelled_for_fitting, split_for_fitting
from wellcast.plans.training import recipes
from wellcast.schema import CLASSES, COORDINATES, FUNCTIONAL, LABEL
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

_DISPLAY_DEPTH = 2
_FUNCTIONAL_INDEX = CLASSES.index(FUNCTIONAL)


def location_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare location-only logistic regression and decision tree models with the majority baseline."""
    pipelines = {
        "majority": recipes.majority_pipeline(),
        "location_logistic": recipes.location_logistic(),
        "location_tree": recipes.location_tree(),
    }
    with split_for_fitting(PumpTables(spark, data_dir), COORDINATES) as pumps:
        rows = run_in_parallel(
            spark,
            lambda name: (name, *recipes.fit_and_evaluate(pipelines[name], pumps)),
            pipelines,
            3,
        )
    return create_local_df(spark, rows, f"model string, {METRICS_SCHEMA}")


def location_logistic_surface(
    spark: SparkSession, data_dir: str, grid_size: int = 100
) -> DataFrame:
    """Compute a logistic model's ``functional`` probability surface, with its longitude and latitude coefficients."""
    grid, model = _build_grid_and_classifier(
        PumpTables(spark, data_dir), recipes.location_logistic(), grid_size
    )
    coefficients = (
        find_stage(model, LogisticRegressionModel)
        .coefficientMatrix.toArray()[_FUNCTIONAL_INDEX]
        .tolist()
    )
    coefficient_cols = {
        f"{name}_coefficient": lit(value)
        for name, value in zip(COORDINATES, coefficients)
    }
    return score_grid(grid, model, _FUNCTIONAL_INDEX).withColumns(coefficient_cols)


def location_tree_surface(
    spark: SparkSession, data_dir: str, max_depth: int = 16, grid_size: int = 100
) -> DataFrame:
    """Compute a tree's ``functional`` probability surface, which shows local patterns that a linear model cannot."""
    grid, model = _build_grid_and_classifier(
        PumpTables(spark, data_dir), recipes.location_tree(max_depth), grid_size
    )
    return score_grid(grid, model, _FUNCTIONAL_INDEX)


def depth_sweep_surfaces(
    spark: SparkSession, data_dir: str, max_depth: int = 20, grid_size: int = 100
) -> DataFrame:
    """Compute a tree's ``functional`` probability surface for each depth limit from 1 to ``max_depth``."""
    grid, tree = _build_grid_and_classifier(
        PumpTables(spark, data_dir), recipes.location_tree(max_depth), grid_size
    )
    probability = col(PROBABILITIES)[_FUNCTIONAL_INDEX].alias("probability")
    return at_depths(tree, grid, grid.columns, range(1, max_depth + 1)).select(
        "max_depth", *grid.columns, probability
    )


def tree_depth_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 20,
) -> DataFrame:
    """Compute train and validation accuracy per depth limit, and write each tree's top levels to ``nodes``.

    A single tree is fitted and truncated at each depth from 1 to ``max_depth``. The smallest depth with the best
    validation accuracy is flagged as ``is_best``.
    """
    depths = range(1, max_depth + 1)
    with split_for_fitting(PumpTables(spark, data_dir), COORDINATES) as pumps:
        preprocessor, tree = recipes.split_pipeline_model(
            recipes.fit_on_split(recipes.location_tree(max_depth), pumps)
        )
        sweep = materialise_summary(
            accuracy_by_depth(tree, preprocessor.transform(pumps), LABEL, depths)
        )
    Outputs(spark, output_dir).table("nodes").replace(_top_nodes(tree, depths))
    ranked = rank_small_groups(sweep, [desc("validation_accuracy"), "max_depth"])
    return ranked.withColumn("is_best", col("rank") == 1).drop("rank")


def _top_nodes(tree: TreeModel, depths: range) -> DataFrame:
    """Return the tree's top levels for each depth limit; limits beyond ``_DISPLAY_DEPTH`` share the same nodes."""
    node_dfs = [
        describe_nodes(tree, display_depth).withColumn(
            "max_depth",
            explode(
                lit(
                    [
                        depth
                        for depth in depths
                        if min(depth, _DISPLAY_DEPTH) == display_depth
                    ]
                )
            ),
        )
        for display_depth in depths[:_DISPLAY_DEPTH]
    ]
    rule = concat(
        get(lit(COORDINATES), "feature_index"),
        lit(" <= "),
        col("threshold").cast("string"),
    )
    return (
        reduce(DataFrame.unionByName, node_dfs)
        .withColumn("rule", rule)
        .drop("tree", "feature_index")
    )


def _build_grid_and_classifier(
    tables: PumpTables, pipeline: Pipeline, grid_size: int
) -> tuple[DataFrame, Transformer]:
    """Fit on all labelled pumps, and return a grid spanning their imputed coordinates with the fitted classifier."""
    with cache_labelled_for_fitting(tables, COORDINATES) as pumps:
        preprocessor, classifier = recipes.split_pipeline_model(pipeline.fit(pumps))
        return (
            build_feature_grid(preprocessor.transform(pumps), *COORDINATES, grid_size),
            classifier,
        )
