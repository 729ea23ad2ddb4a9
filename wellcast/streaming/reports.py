"""Streaming jobs that append one output row per incoming report."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellcast.functions.classes import to_class_columns
from wellcast.functions.dates import ISO_DATE
from wellcast.ml.stage import PREDICTION, PROBABILITIES
from wellcast.plans.cleaning.rules import prepare_model_features
from wellcast.plans.datasets import cache_labelled_for_fitting
from wellcast.plans.training import recipes
from wellcast.schema import CLASSES, KEY, LABEL, FEATURE_COLUMNS
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.streaming.sinks import (
    DEFAULT_TRIGGER,
    Pace,
    append_to_table,
    deduplicate_reports,
)


def stream_wrangle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    date_pattern: str = ISO_DATE,
) -> DataFrame:
    """Apply the batch cleaning rules to reports and append their model features to ``cleaned_reports``."""
    reports_df = PumpTables(spark, data_dir).report_stream(pace.files_per_batch)
    cleaned_df = deduplicate_reports(
        prepare_model_features(reports_df, ["report_id", KEY, LABEL], date_pattern)
    )
    return append_to_table(
        cleaned_df, Outputs(spark, output_dir), "cleaned_reports", pace
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Score each report with the linear classifier and append the prediction to ``report_predictions``.

    The first run fits and saves ``model``, the same model whose coefficients ``logistic_coefficients`` reports.
    Restarts load the saved model.
    """
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)

    def fit_model() -> PipelineModel:
        with cache_labelled_for_fitting(tables, FEATURE_COLUMNS) as train_df:
            return recipes.converged_logistic_pipeline().fit(train_df)

    scored_df = (
        outputs.model()
        .load_or_fit(fit_model)
        .transform(tables.report_stream(pace.files_per_batch))
    )
    predictions_df = scored_df.select(
        "report_id",
        KEY,
        LABEL,
        *to_class_columns("p", col(PROBABILITIES), CLASSES),
        PREDICTION,
    )
    return append_to_table(
        deduplicate_reports(predictions_df), outputs, "report_predictions", pace
    )
