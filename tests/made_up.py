"""Pump table generators for tests. All values, including the malformed CSV text, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wellcast import schema

SCHEMAS = {
    "pump_features": schema.PUMP_SCHEMA,
    "pump_labels": schema.STATUS_SCHEMA,
    "pump_test": schema.PUMP_SCHEMA,
    "pump_template": schema.STATUS_SCHEMA,
    "pump_csv_lines": schema.LINE_SCHEMA,
    "pump_resurveys": schema.REPORT_SCHEMA,
}

NAN = float("nan")
EDGE_CASE_CATEGORIES = [
    "Other",
    "other",
    "other ",
    "",
    "nan",
    "null",
    None,
    "a.b",
    "a_b",
    "`x`",
    "caf\u00e9",
    "cafe\u0301",
]
DATES = [
    "2022-03-14",
    "2021-12-31",
    "2020-02-29",
    "2023-02-29",
    "2022-02-30",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2022-3-14",
    " 2022-03-14",
    "2022-03-14\n",
    "2022-03-14 10:00",
    "\u0662\u0660\u0662\u0662-03-14",
    "2022",
    "",
    None,
]


def write_part(data_dir, table, rows, part=0):
    """Write ``rows`` as one Parquet part file of ``table``."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])),
        path / f"part-{part}.parquet",
    )


def write_tables(data_dir, tables, n_parts=2):
    for table, rows in tables.items():
        for part in range(n_parts):
            write_part(data_dir, table, rows[part::n_parts], part)
    return str(data_dir)


def make_pump(pump_id, seed=0, **overrides):
    """Build a pump record from ``seed``. One funder and one district are hot keys, each with a third of the rows."""
    choice = random.Random(seed).choice
    values = {name: choice(["a", "b", "c"]) for name in schema.TEXT_COLUMNS}
    values.update(
        id=pump_id,
        amount=choice([0.0, 0.0, -0.0, 0.1, 25.0, 1e12, -3.5, NAN, None, seed / 7]),
        date_recorded=(
            choice(DATES)
            if seed % 2
            else f"2022-{1 + seed % 12:02d}-{1 + seed % 23:02d}"
        ),
        funder=choice(["hot", f"funder {seed}", f"funder {seed // 2}"]),
        installer=choice(EDGE_CASE_CATEGORIES),
        gps_height=choice([0, None, -40, seed, 2 * seed]),
        longitude=choice(
            [0.0, -0.0, NAN, None, 180.0, -33.1, 35.0, 30 + seed / 31, 31 + seed / 37]
        ),
        latitude=choice(
            [
                0.0,
                -2e-08,
                -3e-08,
                NAN,
                None,
                86.0,
                -0.25,
                -1 - seed / 29,
                -2 - seed / 41,
            ]
        ),
        wpt_name=f'well "{seed}", \\ side',
        num_private=None,
        region=choice(["North", "north", None]),
        region_code=7,
        district_code=choice([1, 2]),
        lga=choice(["hot", None, f"district {seed % 9}"]),
        population=choice([0, None]),
        public_meeting=choice([True, False, None]),
        recorded_by="one team",
        scheme_management=f"scheme {seed % 51}",
        permit=choice([True, False]),
        construction_year=choice([0, None, 1975, 1979, 1980, 2030, 1950 + seed % 90]),
        extraction_type=None if seed % 51 == 50 else f"make {seed % 51}",
        payment=choice(["\uff5e", "\U0001f4a7", "nan", None]),
        quantity=choice(["dry", "dry", "Dry", "dry ", "enough", None]),
        source_class=None,
    )
    return {**values, "quantity_group": values["quantity"], **overrides}


def to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_pump_line(pump_id, seed=0, **raw_fields):
    """Build a CSV line for a pump, inserting ``raw_fields`` verbatim without quoting or escaping."""
    values = make_pump(pump_id, seed)
    fields = {
        name: "" if values[name] is None else to_csv_line([values[name]])
        for name in schema.PUMP_COLUMNS
    }
    return ",".join({**fields, **raw_fields}.values())


def make_delivery(files):
    """Build ``pump_csv_lines`` rows from one (file kind, data lines) pair per file."""
    rows = []
    for index, (kind, lines) in enumerate(files):
        columns = (
            schema.PUMP_COLUMNS
            if kind in ("features", "test")
            else schema.STATUS_SCHEMA.names
        )
        for line_no, text in enumerate([",".join(columns), *lines], 1):
            metadata = {
                "file_kind": kind,
                "file_name": f"{kind}_{index}.csv",
                "line_no": line_no,
            }
            rows.append({"line_id": len(rows) + 1, **metadata, "line_text": text})
    return rows


def make_edge_case_delivery():
    long_field = '"' + 'x"",' * 5000 + '"'
    raw_values = {
        "amount": [
            "1.",
            ".5",
            "+1e3",
            "1E-400",
            "1e400",
            "Infinity",
            "1d",
            " 1",
            "0x10",
            '"2.5"',
            "-",
            "1\r",
        ],
        "population": [
            "+7",
            "007",
            "1.0",
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
        ],
        "permit": ["TRUE", "fAlSe", "yes", "1", " true", '"NA"'],
        "funder": [
            '"open',
            '"a"b',
            'a"b',
            '""""',
            '"a,""b"",c"',
            ' "a',
            "a\\",
            '"a\\"',
            "Na",
            long_field,
        ],
        "id": ["", "NULL", '""', "x", "1,2"],
    }
    edge_cases = [(name, text) for name, texts in raw_values.items() for text in texts]
    edge_lines = [
        make_pump_line(500 + n, n, **{name: text})
        for n, (name, text) in enumerate(edge_cases)
    ]
    labels = [f"{n},{schema.CLASSES[n % 3]}" for n in [*range(5, 70), *range(500, 540)]]
    labels += [
        "6,not working",
        '7,"needs repair"',
        "8,Functional",
        "9,",
        ",functional",
        "x,y",
        "10",
    ]
    return make_delivery(
        [
            ("labels", labels),
            (
                "features",
                [*(make_pump_line(n, n) for n in range(60)), "", " ", ",", *edge_lines],
            ),
            (
                "features",
                [
                    make_pump_line(6, 99),
                    make_pump_line(7, 7),
                    make_pump_line(8, 98, amount="lots"),
                    edge_lines[4],
                ],
            ),
            (
                "test",
                [
                    *(make_pump_line(n, n) for n in range(100, 120)),
                    make_pump_line(100, 77),
                    "1,2",
                ],
            ),
            (
                "template",
                [*(f"{n},whatever" for n in range(102, 123)), "103,", "NA,x", '"1,x'],
            ),
            ("test", []),
        ]
    )


def make_edge_case_reports(known_ids):
    rng = random.Random(3)
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(2024, 9, 29, 2, 30),
    ]
    reports = []
    for i in range(150):
        pump_id = (
            known_ids[0]
            if i % 3 == 0
            else rng.choice([None, 10**6 + i % 5, *known_ids[1:12]])
        )
        reported_at = rng.choice(
            [*timestamps, datetime(2024, 3, 1) + timedelta(hours=13 * i)]
        )
        pump = make_pump(
            pump_id, 700 + i, status_group=rng.choice([*schema.CLASSES, None])
        )
        reports.append({"report_id": i * 37 % 151, "reported_at": reported_at, **pump})
    return rng.sample(reports + reports[::6], len(reports) + len(reports[::6]))


def make_edge_case_tables():
    ids = [
        2**62 + 1,
        2**62 + 2,
        -(2**63),
        2**63 - 1,
        0,
        -5,
        *random.Random(1).sample(range(1, 5000), 294),
    ]
    test_ids = [ids[7], *range(6000, 6059)]
    unseen = {
        "basin": "unheard of",
        "recorded_by": None,
        "source_class": "deep",
        "population": 12,
        "permit": None,
    }
    return {
        "pump_features": [make_pump(pump_id, seed) for seed, pump_id in enumerate(ids)],
        "pump_labels": [
            {"id": key, "status_group": random.Random(key).choice(schema.CLASSES)}
            for key in [*ids[:-9], 7777]
        ],
        "pump_test": [
            make_pump(pump_id, 280 + n, **(unseen if n % 4 == 0 else {}))
            for n, pump_id in enumerate(test_ids)
        ],
        "pump_template": [
            {"id": pump_id, "status_group": None} for pump_id in [*test_ids[3:], 8888]
        ],
        "pump_csv_lines": make_edge_case_delivery(),
        "pump_resurveys": make_edge_case_reports([*ids[:8], *test_ids[1:5]]),
    }
