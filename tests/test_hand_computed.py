"""Test jobs on a small synthetic pump dataset against hand-computed results."""

import math
from datetime import date

import pytest

from tests import made_up
from wellcast.plans.cleaning import records
from wellcast.plans.ingest import labelling
from wellcast.plans.profiling import columns, places, status
from wellcast.plans.scoring import predictions

FIELDS = [
    "quantity",
    "payment",
    "region",
    "longitude",
    "latitude",
    "construction_year",
    "lga",
    "date_recorded",
]
PUMPS = {
    1: ("not working", "dry", "never", "North", 10.0, 10.0, 1975, "A", "14.03.2011"),
    2: ("functional", "dry", "never", "North", 100.0, 20.0, 2015, "A", "2011-03-14"),
    3: ("functional", "enough", "monthly", "North", 0.0, -2e-08, 1975, "A", None),
    4: ("needs repair", "low", "monthly", "North", 30.0, -10.0, 0, "B", None),
    5: ("functional", None, "monthly", None, None, None, 1975, None, None),
}


@pytest.fixture(scope="module")
def few(tmp_path_factory):
    pumps = [
        made_up.make_pump(pump_id, **dict(zip(FIELDS, values)))
        for pump_id, (_, *values) in PUMPS.items()
    ]
    labels = [
        {"id": pump_id, "status_group": values[0]} for pump_id, values in PUMPS.items()
    ]
    tables = {"pump_features": pumps, "pump_test": pumps, "pump_labels": labels}
    return made_up.write_tables(tmp_path_factory.mktemp("few"), tables)


def collect_by_key(df, *key_cols):
    return {tuple(row[name] for name in key_cols): row for row in df.collect()}


def test_quantity_determines_payment_but_not_vice_versa(spark, few):
    actual = collect_by_key(
        columns.redundant_columns(spark, few), "column_a", "column_b"
    )
    assert actual["quantity", "payment"][2:] == (4, 0, True, False)
    assert actual["payment", "quantity"][2:] == (4, 2, False, False)
    assert {name for name, _ in actual} == {
        "quantity",
        "payment",
        "lga",
        "date_recorded",
    } and len(actual) == 12


def test_tiles_split_at_equator_and_90_degrees_east(spark, few):
    tiles = collect_by_key(
        places.map_tile_density(spark, few).filter("zoom <= 2"),
        "zoom",
        "tile_x",
        "tile_y",
    )
    assert {tile: row[3:] for tile, row in tiles.items()} == {
        (0, 0, 0): (1, 1, 1, 140 / 3, 20 / 3),
        (1, 1, 0): (1, 0, 1, 55, 15),
        (1, 1, 1): (0, 1, 0, 30, -10),
        (2, 2, 1): (0, 0, 1, 10, 10),
        (2, 3, 1): (1, 0, 0, 100, 20),
        (2, 2, 2): (0, 1, 0, 30, -10),
    }


def test_maintenance_shortlist_ranks_old_dry_pumps_first_per_district(spark, few):
    def failure_probability(working_logit, broken_logit):
        return math.exp(broken_logit) / (
            math.exp(working_logit) + math.exp(-2) + math.exp(broken_logit)
        )

    actual = collect_by_key(
        predictions.maintenance_shortlist(spark, few, per_district=2), "lga", "rank"
    )
    assert {key: row.id for key, row in actual.items()} == {
        ("A", 1): 1,
        ("A", 2): 2,
        ("B", 1): 4,
        (None, 1): 5,
    }
    assert actual["B", 1].p_not_working == pytest.approx(failure_probability(0.5, 0))
    assert actual["A", 2].district_pumps == 3
    assert actual["A", 2].expected_broken == pytest.approx(
        failure_probability(0, 3)
        + failure_probability(2, 3)
        + failure_probability(0, 0)
    )


def test_class_proportions_by_quantity(spark, few):
    actual = collect_by_key(
        status.status_by_category(spark, few).filter("column_name = 'quantity'"),
        "category",
    )
    proportions = {name: row[3:] for (name,), row in actual.items()}
    assert proportions == {
        "dry": (2, 0.5, 0, 0.5),
        "enough": (1, 1, 0, 0),
        "low": (1, 0, 1, 0),
        None: (1, 1, 0, 0),
    }


def test_placeholders_are_counted_by_region(spark, few):
    actual = collect_by_key(
        columns.placeholder_audit(spark, few), "region", "column_name"
    )
    assert actual["North", "latitude"][2:] == (4, 0, 0, 1, 0.25)
    assert actual["North", "construction_year"][2:] == (4, 0, 1, 0, 0.25)
    assert actual[None, "longitude"][2:] == (1, 1, 0, 0, 1)


def test_split_shapes_reports_actual_row_counts(spark, few, monkeypatch):
    monkeypatch.setattr(
        labelling,
        "split_pumps",
        lambda pumps: pumps.selectExpr("*", "'validation' AS split"),
    )
    row_counts = {
        row.dataset: row.n_rows for row in labelling.split_shapes(spark, few).collect()
    }
    assert row_counts == {"train": 0, "validation": 5, "test": 5}


def test_jobs_accept_custom_date_pattern(spark, few):
    dates = dict(
        records.recorded_date_parts(spark, few, "dd.MM.yyyy")
        .select("id", "recorded_on")
        .dropna()
        .collect()
    )
    assert dates == {1: date(2011, 3, 14)}
    for job in (records.wrangle_full, records.pump_age, records.feature_table_build):
        assert dict(
            job(spark, few, date_pattern="dd.MM.yyyy")
            .select("id", "age")
            .dropna()
            .collect()
        ) == {1: 36}
