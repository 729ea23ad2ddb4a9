from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tests import made_up
from wellcast.operators.frames import create_local_df
from wellcast.schema import LINE_SCHEMA
from wellcast.sources.csv_files import read_csv, read_lines
from wellcast.sources.csv_lines import FileLayout, validate_lines, infer_line_types
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables
from wellcast.sources.storage import new_shared_path, scratch_tables, get_shared_dir
from wellcast.sources.versions import COMMIT_FILE_NAME


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).filter(
        when(col("id") < 9, True).otherwise(raise_error(lit("disk on fire")))
    )


def test_shared_path_uses_session_checkpoint_dir(spark):
    assert new_shared_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_overwrites_table(spark, outputs):
    outputs.table("t").replace(spark.range(5))
    outputs.table("t").replace(spark.range(2))
    assert outputs.table("t").read().count() == 2


def test_interleaved_writers_share_version_history(outputs):
    first = outputs.record("r")
    second = outputs.record("r")
    for value, record in enumerate([first, second, second, first]):
        record.replace({"figure": value})
    assert [version.note["figure"] for version in second.versions.newest_first()] == [
        3,
        2,
        1,
        0,
    ]


def test_failed_write_leaves_previous_version_readable(spark, outputs):
    table = outputs.table("t")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(make_failing_df(spark))
    assert table.read().count() == 3
    assert table.replace(spark.range(4)).count() == 4


@pytest.mark.parametrize("kept_bytes", [0, 5])
def test_truncated_commit_file_is_skipped(outputs, kept_bytes):
    record = outputs.record("r")
    record.replace({"figure": 1})
    record.replace({"figure": 2})
    commit_file = Path(record.versions.current().path) / COMMIT_FILE_NAME
    commit_file.write_bytes(commit_file.read_bytes()[:kept_bytes])
    assert record.read() == {"figure": 1}


def test_empty_partitioned_table_preserves_schema(spark, outputs):
    df = create_local_df(spark, [], "part boolean, x bigint")
    assert outputs.table("t").replace(df, partition_by=["part"]).dtypes == df.dtypes


def test_read_or_build_reuses_committed_table(spark, outputs):
    assert outputs.table("t").read_or_build(lambda: spark.range(3)).count() == 3
    assert outputs.table("t").read_or_build(lambda: make_failing_df(spark)).count() == 3


def test_restart_rejects_modified_input_with_same_file_size(spark, outputs, tmp_path):
    def write_and_fingerprint(pump_id):
        made_up.write_part(
            tmp_path / "in",
            "pump_labels",
            [{"id": pump_id, "status_group": "functional"}],
        )
        size = (tmp_path / "in/pump_labels.parquet/part-0.parquet").stat().st_size
        return size, PumpTables(spark, tmp_path / "in").identities("pump_labels")

    size, fingerprint = write_and_fingerprint(1)
    outputs.require_same_inputs(fingerprint)
    outputs.require_same_inputs(
        PumpTables(spark, tmp_path / "in").identities("pump_labels")
    )
    new_size, new_fingerprint = write_and_fingerprint(2)
    assert new_size == size
    with pytest.raises(ValueError, match="other inputs"):
        outputs.require_same_inputs(new_fingerprint)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "brief") as materialise:
        scratch_df = materialise(spark.range(3))
        file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_df.count() == 3 and file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_input_with_missing_columns_is_rejected(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "pump_labels.parquet"))
    with pytest.raises(ValueError, match="pump_labels lacks columns: status_group"):
        PumpTables(spark, str(tmp_path)).labels.count()


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    # Synthetic test file.
    (tmp_path / "a.csv").write_text(
        'n,x,ok,the.note,blank\n1,NA,TRUE,"a ""x"", b",\nN/A,-2e-08,false,7,nan\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert df.collect() == [
        (1, None, True, 'a "x", b', None),
        (None, -2e-08, False, "7", None),
    ]


def test_read_csv_enforces_explicit_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\nmany\n")
    with pytest.raises(ValueError, match="does not match the schema"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("m bigint"))
    with pytest.raises(Exception, match="n is not a bigint: many"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("n bigint")).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes("\N{BYTE ORDER MARK}1\r\n2\r\n".encode())
    (tmp_path / "2.csv").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = read_lines(session, {"numbers": str(tmp_path)}).orderBy("line_id").collect()
    assert [row.line_id for row in lines] == list(range(1, 2003))
    assert (
        [row.line_no for row in lines]
        == [int(row.line_text) for row in lines]
        == [1, 2, *range(1, 2001)]
    )


def make_lines_df(spark, *files):
    rows = [
        ("marks", f"{index}.csv", n, line)
        for index, lines in enumerate(files)
        for n, line in enumerate(lines, 1)
    ]
    return create_local_df(
        spark, [(line_id, *row) for line_id, row in enumerate(rows)], LINE_SCHEMA
    )


MARKS_LAYOUTS = {
    "marks": FileLayout(
        StructType().add("id", "long").add("mark", "string"),
        "id",
        {"mark": ["pass", "fail"]},
    )
}


def test_validate_lines_reports_first_rejection_reason(spark):
    # The malformed lines are synthetic.
    expected_reasons = {
        "1,pass": None,
        "x,?,?": "shape",
        '1,"pass': "shape",
        "x,?": "type",
        ",?": "id",
        "1,?": "label",
        "1,": "label",
    }
    validated_df = validate_lines(
        make_lines_df(spark, ['"id",mark', "", *expected_reasons]), MARKS_LAYOUTS
    )
    assert (
        dict(validated_df.select("line_text", "reason").collect()) == expected_reasons
    )


def test_mismatched_header_fails_ingestion(spark):
    lines_df = make_lines_df(spark, ["id,mark", "1,pass"], ["mark,id", "pass,1"])
    with pytest.raises(Exception, match="unexpected header in 1.csv"):
        validate_lines(lines_df, MARKS_LAYOUTS).collect()
    with pytest.raises(ValueError, match="share one readable header"):
        infer_line_types(lines_df)
