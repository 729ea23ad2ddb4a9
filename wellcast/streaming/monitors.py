"""Streaming jobs that maintain monthly metrics to monitor incoming reports for drift from the training data.

Reference values from the training tables are persisted on the first run and reused after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from wellcast.functions.dates import month_of
from wellcast.functions.values import nested_literal
from wellcast.ml.evaluation import is_correct
from wellcast.ml.numbers import NumericImputer
from wellcast.operators.cells import unpivot_numeric
from wellcast.operators.classes import get_majority_class
from wellcast.operators.numeric import moments
from wellcast.operators.ranking import rank_small_groups
from wellcast.plans.cleaning.rules import clean_placeholders
from wellcast.plans.scoring.rules_of_thumb import (
    SCORECARD_INPUTS,
    load_or_create_scorecard,
)
from wellcast.schema import LABEL, NUMERIC_FEATURES
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.streaming.sinks import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_reports,
    publish_aggregates,
)


def stream_class_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the monthly class distribution and majority-class baseline in ``monthly_classes``."""
    labelled_df = (
        PumpTables(spark, data_dir)
        .report_stream(pace.files_per_batch)
        .dropna(subset=LABEL)
    )
    counts_df = (
        _deduplicate_with_month(labelled_df, [LABEL])
        .groupBy("month", LABEL)
        .agg(count("*").alias("n_reports"))
    )

    def add_class_shares(totals_df: DataFrame) -> DataFrame:
        ranked_df = rank_small_groups(
            totals_df, [desc("n_reports"), LABEL], by=["month"]
        )
        share = col("n_reports") / F.sum("n_reports").over(Window.partitionBy("month"))
        return ranked_df.withColumns(
            {"share": share, "is_majority": col("rank") == 1}
        ).drop("rank")

    return publish_aggregates(
        counts_df, Outputs(spark, output_dir), "monthly_classes", pace, add_class_shares
    )


def stream_column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain monthly numeric statistics in ``monthly_profile``, with the training means used for imputation."""
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    training_means = outputs.record("training_means").read_or_build(
        lambda: NumericImputer(inputCols=NUMERIC_FEATURES).fit(
            clean_placeholders(tables.features)
        )["fills"]
    )
    reports_df = _deduplicate_with_month(
        clean_placeholders(tables.report_stream(pace.files_per_batch)), NUMERIC_FEATURES
    )
    agg_exprs = [expr.alias(name) for name, expr in moments(col("value")).items()]
    profile_df = (
        unpivot_numeric(reports_df, NUMERIC_FEATURES, keep=["month"])
        .groupBy("month", "column_name")
        .agg(*agg_exprs)
    )
    comparison_df = profile_df.withColumn(
        "training_mean",
        nested_literal(training_means, "map<string,double>")[col("column_name")],
    )
    return publish_aggregates(comparison_df, outputs, "monthly_profile", pace)


def stream_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain monthly scorecard and baseline accuracy on labelled reports in ``monthly_accuracy``."""
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    baseline = outputs.record("baseline").read_or_build(
        lambda: {LABEL: get_majority_class(tables.labelled([]), LABEL)}
    )
    labelled_df = _deduplicate_with_month(
        tables.report_stream(pace.files_per_batch).dropna(subset=LABEL),
        [LABEL, *SCORECARD_INPUTS],
    )
    scored_df = load_or_create_scorecard(tables, outputs).transform(labelled_df)
    accuracy_df = scored_df.groupBy("month").agg(
        count("*").alias("n_reports"),
        avg(is_correct(LABEL).cast("int")).alias("accuracy"),
        avg((col(LABEL) == lit(baseline[LABEL])).cast("int")).alias("baseline"),
    )
    return publish_aggregates(accuracy_df, outputs, "monthly_accuracy", pace)


def _deduplicate_with_month(reports_df: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate reports, keeping only ``report_id``, the ``month`` of ``reported_at`` and ``columns``."""
    return deduplicate_reports(
        reports_df.select(
            "report_id", month_of(col("reported_at")).alias("month"), *columns
        )
    )
