"""Jobs that explain the linear classifier by its coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wellcast.ml.coefficients import (
    INTERCEPT_INDEX,
    build_coefficient_table,
    penalised_log_loss,
)
from wellcast.operators.ranking import top_and_bottom
from wellcast.plans.datasets import cache_labelled_for_fitting
from wellcast.plans.training import recipes
from wellcast.schema import FUNCTIONAL, LABEL, FEATURE_COLUMNS
from wellcast.sources.pump_tables import PumpTables


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient for each class and standardised feature, with the final training objective.

    The model is fitted on all labelled pumps. Intercepts have ``feature_index`` -1.
    """
    with cache_labelled_for_fitting(
        PumpTables(spark, data_dir), FEATURE_COLUMNS
    ) as pumps:
        model = recipes.converged_logistic_pipeline().fit(pumps)
        objective = penalised_log_loss(model, pumps, LABEL)
    return build_coefficient_table(spark, model, LABEL).withColumn(
        "objective", lit(objective)
    )


def top_bottom_coefficients(
    spark: SparkSession, data_dir: str, per_side: int = 10
) -> DataFrame:
    """Return the features with the highest and lowest coefficients for the ``functional`` class.

    Features are ranked by signed coefficient, so the ``bottom`` side holds the most negative ones rather than
    those nearest 0.
    """
    with cache_labelled_for_fitting(
        PumpTables(spark, data_dir), FEATURE_COLUMNS
    ) as pumps:
        coefficients = build_coefficient_table(
            spark, recipes.converged_logistic_pipeline().fit(pumps), LABEL
        )
    functional_coefficients = coefficients.filter(
        (col(LABEL) == FUNCTIONAL) & (col("feature_index") != INTERCEPT_INDEX)
    )
    extremes = top_and_bottom(
        functional_coefficients, per_side, "coefficient", tie_break="feature_index"
    )
    return extremes.select(
        "side", "rank", "feature_index", "column_name", "category", "coefficient"
    )
