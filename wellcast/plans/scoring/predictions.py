"""Jobs that score the test pumps with the age-and-flow scorecard and export, rank or upsert the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from wellcast.functions.classes import class_column_name, to_class_columns
from wellcast.ml.stage import PREDICTION, PROBABILITIES
from wellcast.operators.joins import natural_join
from wellcast.operators.latest import latest_column_groups_per_key, latest_per_key
from wellcast.operators.ranking import top_k
from wellcast.plans.scoring.rules_of_thumb import (
    SCORECARD_INPUTS,
    age_and_flow_scorecard,
    load_or_create_scorecard,
)
from wellcast.plans.scoring.submission import write_submission
from wellcast.schema import CLASSES, KEY, NOT_WORKING, REPORT_ORDER
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables


def predict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and predicted class for each test pump."""
    scored = _score_test_pumps(PumpTables(spark, data_dir))
    return scored.select(
        KEY, *to_class_columns("p", col(PROBABILITIES), CLASSES), PREDICTION
    )


def prediction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one predicted class per template id to the ``submission`` CSV."""
    tables = PumpTables(spark, data_dir)
    return write_submission(
        Outputs(spark, output_dir), tables.template, _score_test_pumps(tables)
    )


def maintenance_shortlist(
    spark: SparkSession, data_dir: str, per_district: int = 10
) -> DataFrame:
    """Return each district's top test pumps by failure probability, with its expected number of broken pumps."""
    risk_col = class_column_name("p", NOT_WORKING)
    scored = _score_test_pumps(PumpTables(spark, data_dir))
    pumps = scored.select(
        "lga", KEY, col(PROBABILITIES)[CLASSES.index(NOT_WORKING)].alias(risk_col)
    )
    shortlist = top_k(pumps, per_district, [desc(risk_col), KEY], by=["lga"]).select(
        "lga", "rank", KEY, risk_col
    )
    district_totals = pumps.groupBy("lga").agg(
        count("*").alias("district_pumps"), F.sum(risk_col).alias("expected_broken")
    )
    return natural_join(shortlist, district_totals)


def prediction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score only the resurveyed pumps and upsert the results into the ``predictions`` table.

    The first run writes a prediction for every test pump. Rows track their source report, so the
    merge is idempotent and handles late and duplicate reports.
    """
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = load_or_create_scorecard(tables, outputs)
    reports = tables.reports.dropna(subset=KEY).select(
        KEY, *REPORT_ORDER, *SCORECARD_INPUTS
    )
    rescored = model.transform(latest_per_key(reports, KEY, REPORT_ORDER)).select(
        KEY,
        *REPORT_ORDER,
        PREDICTION,
        lit(None).cast("string").alias("first_prediction"),
    )

    target_table = outputs.keyed_table("predictions", KEY)
    if not target_table.exists():
        initial_predictions = model.transform(tables.test).select(
            KEY, PREDICTION, col(PREDICTION).alias("first_prediction")
        )
        target_table.replace(initial_predictions.to(rescored.schema.toNullable()))
    target_table.merge(
        rescored,
        lambda df: latest_column_groups_per_key(
            df, KEY, [*REPORT_ORDER, PREDICTION], ["first_prediction"]
        ),
    )
    return target_table.read().select(KEY, PREDICTION, "first_prediction", "report_id")


def _score_test_pumps(tables: PumpTables) -> DataFrame:
    return age_and_flow_scorecard(tables.features).transform(tables.test)
