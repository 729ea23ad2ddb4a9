"""Jobs that evaluate and explain the rule-based models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wellcast.ml import evaluation, surfaces
from wellcast.ml.importance import permutation_importance
from wellcast.ml.stage import PREDICTION
from wellcast.ml.trees import ROOT, segments
from wellcast.operators.shuffle import with_donors
from wellcast.plans.cleaning.rules import clean_coordinates
from wellcast.plans.datasets import split_pumps
from wellcast.plans.scoring.rules_of_thumb import (
    SCORECARD_INPUTS,
    age_and_flow_scorecard,
    location_scorecard,
    imputed_construction_year_sql,
)
from wellcast.schema import (
    CLASSES,
    COORDINATES,
    FUNCTIONAL,
    KEY,
    LABEL,
    NOT_WORKING,
    SEED,
    FEATURE_COLUMNS,
)
from wellcast.sources.pump_tables import PumpTables


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's accuracy on the train and validation splits."""
    tables = PumpTables(spark, data_dir)
    scored = age_and_flow_scorecard(tables.features).transform(
        split_pumps(tables.labelled(SCORECARD_INPUTS))
    )
    return evaluation.accuracy_per_split(scored, LABEL)


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard with the majority baseline by region, and count broken pumps predicted as functional."""
    tables = PumpTables(spark, data_dir)
    scored = age_and_flow_scorecard(tables.features).transform(
        tables.labelled(["region", *SCORECARD_INPUTS])
    )
    is_missed_failure = (col(LABEL) == NOT_WORKING) & (col(PREDICTION) == FUNCTIONAL)
    return evaluation.accuracy_per_group(
        scored, LABEL, ["region"], n_missed=is_missed_failure
    )


def probability_surface(
    spark: SparkSession, data_dir: str, grid_size: int = 100
) -> DataFrame:
    """Compute the location scorecard's probability of ``functional`` on a square grid spanning the pumps.

    Longitude increases with ``i`` and latitude decreases with ``j``, matching map orientation.
    """
    return _score_location_grid(PumpTables(spark, data_dir), FUNCTIONAL, grid_size)


def probability_matrix(
    spark: SparkSession, data_dir: str, grid_size: int = 100
) -> DataFrame:
    """Return the location scorecard's probability of ``not working`` as a matrix, with north-west at the top left."""
    return surfaces.surface_to_matrix(
        _score_location_grid(PumpTables(spark, data_dir), NOT_WORKING, grid_size),
        "latitude",
    )


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of dry pumps and, among the rest, of those built before and since 1980."""
    tables = PumpTables(spark, data_dir)
    right_branch_conditions = {
        ROOT: col("quantity") == "dry",
        "L": expr(imputed_construction_year_sql(tables.features)) > 1979.5,
    }
    return segments(
        tables.labelled(SCORECARD_INPUTS), right_branch_conditions, LABEL, CLASSES
    )


def column_shuffle(
    spark: SparkSession, data_dir: str, column: str = "quantity", repeats: int = 5
) -> DataFrame:
    """Permute a column across all training pumps ``repeats`` times, keeping its distribution but removing its signal.

    In each repeat, every pump's value is used exactly once. Donor assignment depends only on the ids.
    """
    pumps = PumpTables(spark, data_dir).features.select(KEY, column)
    paired = with_donors(pumps, KEY, pumps.columns, repeats, SEED)
    donor = col("donor")
    return paired.select(
        "repeat",
        KEY,
        column,
        donor[KEY].alias("donor_id"),
        donor[column].alias(f"shuffled_{column}"),
    )


def stated_model_permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 5
) -> DataFrame:
    """Compute each feature's permutation importance for the scorecard on the labelled pumps.

    ``importance`` is the mean drop in accuracy over the repeats. Every feature is permuted and rescored, so those
    that the scorecard does not read have a measured importance of exactly 0.
    """
    tables = PumpTables(spark, data_dir)
    pumps = tables.labelled(FEATURE_COLUMNS)
    model = age_and_flow_scorecard(tables.features)
    ranked = permutation_importance(
        pumps, model, FEATURE_COLUMNS, KEY, LABEL, repeats, SEED
    )
    return ranked.drop("n_rows", "losses")


def _score_location_grid(tables: PumpTables, status: str, grid_size: int) -> DataFrame:
    grid = surfaces.build_feature_grid(
        clean_coordinates(tables.features), *COORDINATES, grid_size
    )
    return surfaces.score_grid(grid, location_scorecard(), CLASSES.index(status))
