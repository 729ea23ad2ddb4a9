"""Test that large-table profiling bounds the rows per task and matches the small-table results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.test_jobs_against_sql import get_executed_plans
from wellcast.operators import cells, frames
from wellcast.plans.profiling.columns import profile_report

N_ROWS = 40_000
ROWS_PER_TASK = 5_000


@pytest.fixture
def table(spark):
    """Return three high-cardinality columns (unique, skewed, and with nulls, NaNs and signed zeros) and a boolean."""
    return spark.range(0, N_ROWS, 1, 4).selectExpr(
        "id + 9007199254740992 AS serial",
        "IF(id % 2 = 0, 'none', string(id DIV 4)) AS name",
        "CASE id % 8 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN double('nan') WHEN 3 THEN NULL ELSE id / 7 END AS x",
        "id % 3 = 0 AS flag",
    )


def treat_as_large(monkeypatch):
    monkeypatch.setattr(cells, "_MAX_FEW_VALUES", 1_000)
    monkeypatch.setattr(frames, "_MAX_ROWS_PER_TASK", ROWS_PER_TASK)


def test_value_counts_bounds_rows_per_partition(table, monkeypatch):
    expected = cells.value_counts(table, table.columns).collect()
    treat_as_large(monkeypatch)
    counts = (
        cells.value_counts(table, table.columns)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert (
        max(
            counts.group_by("task")
            .aggregate([([], "count_all")])["count_all"]
            .to_pylist()
        )
        < 1.5 * ROWS_PER_TASK
    )
    assert_same_rows(
        list(zip(*counts.drop_columns("task").to_pydict().values())), expected
    )


def test_profile_report_joins_wide_rows_once_without_sort_or_checkpoint(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "_MIN_ROWS_PER_TASK", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    previous_plans = get_executed_plans(session)
    profile_df = profile_report(session, awkward, str(tmp_path))
    plans = get_executed_plans(session, after=max(previous_plans, default=-1)).values()
    (join_plan,) = [
        plan for plan in plans if "hashpartitioning(id#" in plan and "funder#" in plan
    ]
    assert "ShuffledHashJoin" in join_plan and "Sort" not in join_plan
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("train-*"))
    assert not profile_df.isEmpty()
