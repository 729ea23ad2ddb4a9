from itertools import groupby

import pytest
from wellcast import cli
from wellcast.jobs import JOBS
from wellcast.plans.training import recipes
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables


def test_every_job_is_listed(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_rejects_options_unsupported_by_job():
    with pytest.raises(SystemExit, match="do not apply to key_audit"):
        cli.main(
            ["run", "key_audit", "--input=in", "--output=out", "--interval=1 minute"]
        )


@pytest.mark.parametrize("assignment", ["bins=4", "n_bins=few", "n_bins"])
def test_invalid_option_error_lists_valid_options(assignment):
    with pytest.raises(
        SystemExit, match="options of numeric_histograms are: n_bins=50"
    ):
        cli.main(
            [
                "run",
                "numeric_histograms",
                "--input=in",
                "--output=out",
                "--set",
                assignment,
            ]
        )


def test_options_are_passed_to_job(spark, awkward, tmp_path):
    cli.main(
        [
            "run",
            "numeric_histograms",
            f"--input={awkward}",
            f"--output={tmp_path}",
            "--set",
            "n_bins=4",
        ]
    )
    assert {
        row.bin
        for row in Outputs(spark, str(tmp_path)).table("result").read().collect()
    } == {0, 1, 2, 3}


def test_scores_table_with_saved_model(spark, awkward, tmp_path):
    tables = PumpTables(spark, awkward)
    outputs = Outputs(spark, str(tmp_path))
    outputs.model().save(recipes.location_tree(3).fit(tables.labelled()))
    cli.main(
        [
            "score",
            f"--model={tmp_path}/model",
            f"--pumps={tables.path('pump_test')}",
            f"--output={tmp_path}",
        ]
    )
    assert outputs.table("result").read().dropna().count() == 60


def test_explains_saved_forest_with_empty_evaluation_set(
    spark, awkward, empty, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    forest = recipes.forest("mean", ["amount", "quantity"], numTrees=2, maxDepth=1)
    outputs.model().save(forest.fit(PumpTables(spark, awkward).labelled()))
    eval_args = [f"--judged={empty}/pump_resurveys.parquet", "--key=report_id"]
    cli.main(
        ["explain", f"--model={tmp_path}/model", *eval_args, f"--output={tmp_path}"]
    )
    features = outputs.table("features").read().collect()
    assert [row.permutation_importance for row in features] == [None, None]
    assert sum(row.impurity_importance for row in features) == pytest.approx(1)
    assert outputs.table("nodes").read().count() == 6
