"""Tests for multiline CSV records. All files are synthetic, and results are checked against Python's CSV reader."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date

import pytest

from tests import made_up
from tests.compare import assert_same_rows, connect_duckdb
from wellcast import schema
from wellcast.functions.csv_fields import NULL_TOKENS
from wellcast.operators.date_formats import infer_dates
from wellcast.operators.frames import create_local_df
from wellcast.plans.ingest import field_files
from wellcast.plans.ingest.delivery import import_csv_files
from wellcast.sources.csv_files import read_csv
from wellcast.sources.csv_records import assemble_records, reassemble_lines
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

FIELDS = [
    "a",
    "",
    'in"ch',
    '""',
    '"\n"',
    '"x\r\ny"',
    '"""\n"",b\n\n"',
    '",\n,"',
    '"1\n2\n3\n4"',
]


def parse_expected_records(text):
    """Yield the starting line number and fields of each record."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    start = 1
    for fields in reader:
        if fields:
            yield start, fields
        start = reader.line_num + 1


def test_assembles_records_across_chunk_and_line_batch_boundaries(spark):
    rng = random.Random(1)
    records = [
        ",".join(rng.choices(FIELDS, k=rng.randint(0, 3))) + rng.choice(["\n", "\r\n"])
        for _ in range(600)
    ]
    files = ["".join(records), '\N{BYTE ORDER MARK}"a\nb",c', ""]
    chunks = [
        (n, i + 1, text[3 * i : 3 * i + 3])
        for n, text in enumerate(files)
        for i in range(len(text) // 3 + 1)
    ]
    lines = reassemble_lines(
        create_local_df(spark, chunks, "file int, piece_no int, piece_text string"),
        ["file"],
    )
    actual = assemble_records(lines, ["file"], run_lines=12).collect()
    parsed = [
        (row.file, row.line_no, fields)
        for row in actual
        for _, fields in parse_expected_records(row.line_text)
    ]
    assert sorted(parsed) == [
        (n, *record)
        for n, text in enumerate(files)
        for record in parse_expected_records(text)
    ]


def test_reads_quoted_newlines_across_partition_boundaries(spark, tmp_path):
    rows = [(n, f"{n}\r\n" + 'n,"note"\n' * 30 + "end") for n in range(40)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "note"), *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert session.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
    assert_same_rows(read_csv(session, str(tmp_path), multi_line=True).collect(), rows)

    (tmp_path / "short.csv").write_text('n,note\n1,"a\nb"\n2\n')
    with pytest.raises(Exception, match="short.csv, line 4"):
        read_csv(session, str(tmp_path), multi_line=True)


def test_import_keeps_multiline_records_and_quarantines_only_unclosed_quote_line(
    spark, tmp_path
):
    pumps = [
        made_up.make_pump_line(1, wpt_name='"two\r\nlines"'),
        made_up.make_pump_line(2, wpt_name='"never closed'),
        made_up.make_pump_line(3, wpt_name="plain"),
        made_up.make_pump_line(4),
        made_up.make_pump_line(5, wpt_name='"a\n\nb"'),
    ]
    (tmp_path / "pumps.csv").write_bytes(
        "\r\n".join([",".join(schema.PUMP_COLUMNS), *pumps]).encode()
    )
    (tmp_path / "states.csv").write_text("id,status_group\n1,functional\n")
    names = {
        "features": "pumps",
        "test": "pumps",
        "labels": "states",
        "template": "states",
    }
    import_csv_files(
        spark,
        {kind: f"{tmp_path}/{name}.csv" for kind, name in names.items()},
        f"{tmp_path}/tables",
    )

    imported = dict(
        PumpTables(spark, tmp_path / "tables")
        .features.select("id", "wpt_name")
        .collect()
    )
    assert imported == {
        1: "two\r\nlines",
        3: "plain",
        4: made_up.make_pump(4)["wpt_name"],
        5: "a\n\nb",
    }
    quarantine = Outputs(spark, tmp_path / "tables").table("quarantine").read()
    assert quarantine.select("line_no", "reason").collect() == [(4, "shape")] * 2


@pytest.fixture(scope="module")
def given_records(tiny):
    sql = "SELECT file_id, string_agg(piece_text, '' ORDER BY piece_no) FROM pump_csv_pieces GROUP BY file_id"
    return {
        (file_id, line_no): [
            None if field in NULL_TOKENS else field for field in fields
        ]
        for file_id, text in connect_duckdb(tiny).sql(sql).fetchall()
        for line_no, fields in list(parse_expected_records(text))[1:]
    }


def test_scan_parses_sample_files_into_typed_records(
    spark, tiny, given_records, tmp_path
):
    scanned = field_files.csv_piece_scan(spark, tiny, str(tmp_path))
    types = {field.name: field.dataType.simpleString() for field in schema.PUMP_SCHEMA}
    assert dict(scanned.dtypes[2:]) == types | {
        "population": "double",
        "district_code": "string",
    }
    parsers = {
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "string": str,
    }
    expected = [
        (
            *key,
            *(
                text and parsers[dtype](text)
                for text, (_, dtype) in zip(fields, scanned.dtypes[2:])
            ),
        )
        for key, fields in given_records.items()
        if len(fields) == 40
    ]
    assert_same_rows(scanned.collect(), expected)
    assert Outputs(spark, tmp_path).table("quarantine").read().count() == len(
        given_records
    ) - len(expected)


def parse_expected_date(text, pattern):
    regex = re.sub(
        "yyyy|MM|dd",
        lambda field: f"(?P<{field[0]}>[0-9]{{{len(field[0])}}})",
        re.escape(pattern),
    )
    try:
        return date(
            *map(int, re.fullmatch(regex, text or "").group("yyyy", "MM", "dd"))
        )
    except (AttributeError, ValueError):
        return None


def test_infers_date_format_per_file(spark, tiny, given_records):
    pumps = {
        key: dict(zip(schema.PUMP_COLUMNS, fields))
        for key, fields in given_records.items()
        if len(fields) == 40
    }
    formats = field_files.DATE_FORMATS
    raw_dates = [
        (file_id, pump["date_recorded"]) for (file_id, _), pump in pumps.items()
    ]
    counts = Counter(
        (file_id, fmt)
        for file_id, text in raw_dates
        for fmt in formats
        if parse_expected_date(text, fmt)
    )
    expected = []
    for (file_id, line_no), pump in pumps.items():
        best_fmt = max(
            (fmt for fmt in formats if counts[file_id, fmt]),
            key=lambda fmt: counts[file_id, fmt],
            default=None,
        )
        parsed = next(
            filter(
                None,
                (
                    parse_expected_date(pump["date_recorded"], fmt)
                    for fmt in [best_fmt, *formats]
                    if fmt
                ),
            ),
            None,
        )
        year_built = int(pump["construction_year"] or 0)
        features = (
            (
                parsed.year,
                parsed.month,
                parsed.day,
                parsed.year - year_built if year_built else None,
            )
            if parsed
            else [None] * 4
        )
        expected.append(
            (
                file_id,
                line_no,
                pump["id"] and int(pump["id"]),
                best_fmt,
                parsed,
                *features,
            )
        )
    assert_same_rows(field_files.date_format_inference(spark, tiny).collect(), expected)


def test_ambiguous_dates_use_most_common_group_format_with_ties_broken_by_order(spark):
    expected = [
        (1, "03/04/2022", "dd/MM/yyyy", date(2022, 4, 3)),
        (1, "13/04/2022", "dd/MM/yyyy", date(2022, 4, 13)),
        (1, "10.10.1582", "dd/MM/yyyy", date(1582, 10, 10)),
        (None, "03/04/2022", "MM/dd/yyyy", date(2022, 3, 4)),
        *[
            (3, text, None, None)
            for text in (None, "3/4/2022", "29.02.2023", "01/01/0000")
        ],
        *[(3, text, None, None) for text in ("01x01x2022", "01.01.2022 ")],
    ]
    input_df = create_local_df(
        spark, [row[:2] for row in expected], "file int, text string"
    )
    assert_same_rows(
        infer_dates(
            input_df, "text", "file", field_files.DATE_FORMATS, "day"
        ).collect(),
        expected,
    )
