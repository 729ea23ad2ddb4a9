"""Test that streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline

from tests import made_up
from tests.compare import assert_same_rows, to_pandas
from wellcast.plans.features.preparations import build_linear_stages
from wellcast.plans.ingest.delivery import csv_rejected_lines
from wellcast.plans.training.linear import logistic_coefficients
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.streaming import monitors, reports, upserts
from wellcast.streaming.sinks import Pace


def run_micro_batches_with_crash(
    spark, job, table_name, base_dir, before_restart=lambda: None
):
    """Stream a table's rows in random order from four files, simulating a crash before the second batch commits."""
    tables = made_up.make_edge_case_tables()
    rows = tables.pop(table_name)
    random.Random(5).shuffle(rows)
    data_dir = made_up.write_tables(base_dir / "in", tables)
    output_dir = base_dir / "out"
    for part in (0, 1):
        made_up.write_part(data_dir, table_name, rows[part::4], part)
    job(spark, data_dir, str(output_dir), Pace(files_per_batch=1))

    (commit_file,) = output_dir.glob("progress/*/commits/1")
    commit_file.unlink()
    commit_file.with_name(".1.crc").unlink()
    before_restart()
    for part in (2, 3):
        made_up.write_part(data_dir, table_name, rows[part::4], part)
    return job(spark, data_dir, str(output_dir))


def test_stream_scoring_reuses_model_after_restart_and_matches_batch(
    spark, awkward, tmp_path
):
    def modify_training_data():
        made_up.write_part(tmp_path / "in", "pump_labels", [], 0)

    streamed_df = run_micro_batches_with_crash(
        spark, reports.stream_scoring, "pump_resurveys", tmp_path, modify_training_data
    )
    model = Outputs(spark, str(tmp_path / "out")).model().load()
    batch_rows = model.transform(
        PumpTables(spark, awkward).reports.dropDuplicates(["report_id"])
    ).collect()
    expected = [
        (row.report_id, row.id, row.status_group, *row.probabilities, row.prediction)
        for row in batch_rows
    ]
    assert_same_rows(streamed_df.collect(), expected)


def test_streamed_probabilities_match_reported_coefficients(spark, awkward):
    tables = PumpTables(spark, awkward)
    coefficients_pdf = to_pandas(logistic_coefficients(spark, awkward))
    weights = coefficients_pdf.pivot(
        index="feature_index", columns="status_group", values="coefficient"
    ).to_numpy()
    preprocessor = Pipeline(stages=build_linear_stages(standardise=True)).fit(
        tables.labelled()
    )
    features = dict(
        preprocessor.transform(tables.reports).select("report_id", "features").collect()
    )
    scored_pdf = to_pandas(reports.stream_scoring(spark, awkward))
    exp_logits = np.exp(
        np.array([[1, *features[report_id]] for report_id in scored_pdf.report_id])
        @ weights
    )
    np.testing.assert_allclose(
        scored_pdf.filter(regex="^p_"),
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        atol=1e-9,
    )


def test_streamed_predictions_beat_majority_class_baseline(spark, small):
    scored_pdf = (
        to_pandas(reports.stream_scoring(spark, small))
        .dropna()
        .sort_values("report_id")
        .groupby("id")
        .last()
    )
    baseline_accuracy = scored_pdf.status_group.value_counts(normalize=True).max()
    assert (
        scored_pdf.prediction == scored_pdf.status_group
    ).mean() > baseline_accuracy + 0.08


@pytest.mark.parametrize(
    "job",
    [
        reports.stream_wrangle,
        monitors.stream_class_distribution,
        upserts.stream_geo_density,
    ],
)
def test_stream_with_no_input_returns_empty_result(spark, tmp_path, job):
    (tmp_path / "pump_resurveys.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []
