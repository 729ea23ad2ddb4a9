"""Tests for data jobs whose results cannot be expressed in SQL, and for the side outputs that jobs write."""

import csv
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    to_pandas,
    run_reference_sql,
)
from wellcast import schema
from wellcast.plans.cleaning import records
from wellcast.plans.features import encoding
from wellcast.plans.ingest import labelling, revisits
from wellcast.plans.profiling import columns, places
from wellcast.plans.scoring import diagnostics, predictions
from wellcast.plans.statements import load_job_sql
from wellcast.sources.outputs import Outputs
from wellcast.sources.storage import FileSystemClient


@pytest.fixture(scope="module")
def split(spark, awkward):
    return (
        to_pandas(labelling.stratified_split(spark, awkward))
        .set_index("id")
        .sort_index()
    )


def labelled(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql("FROM pump_features JOIN pump_labels USING (id)")
        .df()
        .set_index("id")
        .sort_index()
    )


def load_scorecard_inputs(data_dir):
    """Return the ``functional`` scores, dry flags and labels of the labelled pumps as arrays."""
    pumps = labelled(data_dir)
    mean_year = (
        connect_duckdb(data_dir)
        .sql("SELECT avg(nullif(construction_year, 0)) FROM pump_features")
        .fetchall()[0][0]
    )
    year = (
        pumps.construction_year.astype(float)
        .replace(0, np.nan)
        .fillna(mean_year)
        .to_numpy()
    )
    return (
        0.05 * (year - 1975),
        (pumps.quantity == "dry").to_numpy(),
        pumps.status_group.to_numpy(),
    )


def is_correct_prediction(functional_score, is_dry, label):
    return np.where(
        functional_score >= 3 * is_dry, label == "functional", label == "not working"
    )


def test_stratified_split_holds_out_20_percent_of_each_class(split, awkward):
    assert split.status_group.equals(labelled(awkward).status_group)
    for _, pumps in split.groupby("status_group"):
        assert set(pumps.class_rows) == {len(pumps)}
        assert (
            set(pumps.class_validation_rows)
            == {round(len(pumps) / 5)}
            == {(pumps.split == "validation").sum()}
        )


def test_feature_table_rejects_duplicate_ids(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    tables["pump_test"] *= 2
    with pytest.raises(ValueError, match="id is not a key of pump_test"):
        records.feature_table_build(spark, made_up.write_tables(tmp_path, tables))


def test_accuracy_by_split_counts_correct_scorecard_predictions(spark, awkward, split):
    is_correct = is_correct_prediction(*load_scorecard_inputs(awkward))
    by_split = {
        name: is_correct[split.split == name] for name in ("train", "validation")
    }
    expected = [
        (name, len(part), int(part.sum()), part.mean(), is_correct.mean())
        for name, part in by_split.items()
    ]
    assert_same_rows(diagnostics.accuracy_by_split(spark, awkward).collect(), expected)


def test_scorecard_permutation_importances_are_close_to_expected_values(spark, tiny):
    functional_score, is_dry, label = load_scorecard_inputs(tiny)
    base_accuracy = is_correct_prediction(functional_score, is_dry, label).mean()
    expected = {
        "construction_year": base_accuracy
        - is_correct_prediction(functional_score[:, None], is_dry, label).mean(),
        "quantity": base_accuracy
        - is_correct_prediction(functional_score, is_dry[:, None], label).mean(),
    }
    actual = to_pandas(
        diagnostics.stated_model_permutation_importance(spark, tiny)
    ).set_index("feature")
    assert set(actual.index) == set(schema.FEATURE_COLUMNS) and set(
        actual.base_accuracy
    ) == {base_accuracy}
    assert actual.importance[list(expected)].to_dict() == pytest.approx(
        expected, abs=1.5 / math.sqrt(len(label))
    )
    assert (actual.drop(list(expected))[["importance", "importance_std"]] == 0).all(
        axis=None
    )


def test_shuffled_values_match_donor_rows(spark, awkward):
    for _, rows in to_pandas(diagnostics.column_shuffle(spark, awkward)).groupby(
        "repeat"
    ):
        assert sorted(rows.donor_id) == sorted(rows.id)
        assert (
            rows.set_index("id").quantity[rows.donor_id].tolist()
            == rows.shuffled_quantity.tolist()
        )


def within_rank_error(estimate, values, quantile):
    ordered = np.sort(values.dropna().to_numpy(float))
    low = math.floor((quantile - 0.001) * len(ordered))
    high = math.ceil((quantile + 0.001) * len(ordered)) + 1
    return ordered[max(low, 1) - 1] <= estimate <= ordered[min(high, len(ordered)) - 1]


def test_approximate_quartiles_are_within_rank_error(spark, small):
    pumps = connect_duckdb(small).sql("FROM pump_features").df()
    approx = (
        to_pandas(columns.describe_numeric_approx(spark, small))
        .set_index("column_name")
        .sort_index()
    )
    exact = (
        run_reference_sql(columns.describe_numeric, small)
        .set_index("column_name")
        .sort_index()
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    pd.testing.assert_frame_equal(
        approx.drop(columns=list(quartiles)), exact.drop(columns=list(quartiles))
    )
    assert all(
        within_rank_error(approx[q][name], pumps[name], p)
        for name in approx.index
        for q, p in quartiles.items()
    )


def test_cardinality_estimates_are_close_and_low_cardinality_flag_is_exact(
    spark, small
):
    merged = to_pandas(columns.column_cardinality_approx(spark, small)).merge(
        run_reference_sql(columns.column_cardinality, small)
    )
    assert len(merged) == 30
    assert (
        (merged.distinct_estimate - merged.n_distinct).abs()
        <= np.maximum(2, 0.05 * merged.n_distinct)
    ).all()
    assert (merged.is_low_cardinality == (merged.n_distinct <= 50)).all()


def test_design_matrix_can_be_rebuilt_from_feature_catalog(spark, awkward):
    catalog = to_pandas(encoding.linear_feature_catalog(spark, awkward)).sort_values(
        "feature_index"
    )
    pumps = run_reference_sql(records.wrangle_basic, awkward).sort_values(
        ["is_test", "id"]
    )

    def get_unscaled_values(feature):
        values = pumps[feature.column_name]
        if not feature.is_indicator:
            return values.fillna(feature.mean)
        return [
            (str(v).lower() if isinstance(v, bool) else v) == feature.category
            for v in values
        ]

    rebuilt = np.column_stack(
        [
            (np.array(get_unscaled_values(f)) - f.mean) / f.scale
            for f in catalog.itertuples()
        ]
    )
    expected = run_reference_sql(encoding.linear_design_matrix, awkward).sort_values(
        ["is_test", "id"]
    )
    np.testing.assert_allclose(rebuilt, np.stack(expected.features), atol=1e-9)
    assert catalog.feature_name.str.lower().is_unique


def test_profile_report_describes_train_split(spark, awkward, split, tmp_path):
    train = labelled(awkward)[split.split == "train"]
    report = to_pandas(columns.profile_report(spark, awkward, str(tmp_path)))
    metrics = (
        report.fillna({"column_name": ""})
        .set_index(["section", "column_name", "item", "position"])
        .sort_index()
    )
    assert metrics.index.is_unique
    assert metrics.value_number["overview", "", "n_rows", 0] == len(train)
    assert (
        metrics.value_number["overview", "", "n_missing_cells", 0]
        == train.isna().to_numpy().sum()
    )
    assert (
        metrics.value_number["statistic", "longitude", "median", 0]
        == train.longitude.median()
    )
    assert (
        metrics.value_number["statistic", "funder", "max_length", 0]
        == train.funder.str.len().max()
    )
    assert (
        metrics.value_number["extreme", "gps_height", "largest", 1]
        == train.gps_height.max()
    )
    assert metrics.value_text["frequent", "funder", "value", 1] == "hot"
    assert metrics.n_rows["histogram", "amount"].sum() == train.amount.count()
    alerts = {
        ("recorded_by", "constant"),
        ("id", "unique"),
        ("funder", "high_cardinality"),
        ("amount", "zeros"),
    }
    assert alerts <= {(name, item) for name, item, _ in metrics.loc["alert"].index}
    assert Outputs(spark, str(tmp_path)).table("profile").read().count() == len(report)


def test_geolocated_pumps_are_written_to_points_table(spark, awkward, tmp_path):
    places.location_exploration(spark, awkward, str(tmp_path))
    points = Outputs(spark, str(tmp_path)).table("points").read().collect()
    assert (
        len(points)
        == run_reference_sql(places.geo_class_density, awkward).n_pumps.sum()
    )

    geometry = records.point_geometry(spark, awkward).collect()
    assert_same_rows(
        points,
        [(row.id, row.x, row.y, row.status_group) for row in geometry if row.wkt],
    )
    for row in geometry:
        wkt_coords = (
            tuple(map(float, row.wkt.removeprefix("POINT (")[:-1].split()))
            if row.wkt
            else (None, None)
        )
        assert wkt_coords == (row.x, row.y)


def test_submission_is_plain_csv_and_missing_predictions_are_logged(
    spark, awkward, tmp_path, caplog
):
    for _ in range(2):
        predictions.prediction_export(spark, awkward, str(tmp_path))
    submission_dir = Path(
        Outputs(spark, str(tmp_path)).csv("submission").versions.current().path
    )
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in submission_dir.glob("*.csv")
    ]
    assert all(lines[0] == ["id", "status_group"] for lines in files)
    lines = [line for lines in files for line in lines[1:]]
    assert len(lines) == 58 and ["8888", ""] in lines
    assert "1 of 58 template ids lack a prediction" in caplog.text


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (revisits.resurvey_upsert, "pumps"),
        (predictions.prediction_upsert, "predictions"),
    ],
)
def test_interrupted_upsert_leaves_table_readable_and_can_be_retried(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    tables = made_up.make_edge_case_tables()
    output = str(tmp_path / "out")
    first_batch = made_up.write_tables(
        tmp_path / "early", {**tables, "pump_resurveys": tables["pump_resurveys"][:90]}
    )
    second_batch = made_up.write_tables(
        tmp_path / "late", {**tables, "pump_resurveys": tables["pump_resurveys"][80:]}
    )
    job(spark, first_batch, output)
    target_table = Outputs(spark, output).keyed_table(table, "id")
    rows_before = target_table.read().collect()
    original_create = FileSystemClient.create

    def fail_before_commit(fs, path, content):
        if path.startswith(target_table.versions.path):
            raise InterruptedError
        original_create(fs, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "create", fail_before_commit)
        job(spark, second_batch, output)
    assert_same_rows(target_table.read().collect(), rows_before)
    assert_matches_sql(job(spark, second_batch, output), load_job_sql(job), awkward)
    assert_matches_sql(job(spark, first_batch, output), load_job_sql(job), awkward)


def test_reports_without_an_id_are_quarantined_once(spark, awkward, tmp_path):
    revisits.resurvey_upsert(spark, awkward, str(tmp_path))
    quarantine = (
        Outputs(spark, str(tmp_path)).keyed_table("quarantine", "report_id").read()
    )
    sql = "SELECT DISTINCT report_id FROM pump_resurveys WHERE id IS NULL"
    assert_matches_sql(quarantine.select("report_id"), sql, awkward)
