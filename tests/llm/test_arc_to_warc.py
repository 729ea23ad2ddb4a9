import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import col

from wellcast.llm.arc_to_warc import convert_arc_to_warc
from wellcast.llm.archive_files import CorruptArchiveError, open_archive
from wellcast.llm.warc import read_warc, build_warc_record, iter_warc_records

# All captures are synthetic. This payload mimics records; only its declared length distinguishes them from real ones.
TRICKY_PAYLOAD = b"\r\n\r\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 3\nabc\nWARC/1.1\r\n\x00\xff"
LARGE_PAYLOAD = bytes(range(256)) * 12_000


def make_http_response(payload):
    return b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + payload


def make_arc_records(version, captures):
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    version_block = (
        "filedesc://made-up.arc",
        "0.0.0.0",
        "19960923142103",
        f"{version} 0 Test\nURL ...\n".encode(),
    )
    return [
        f"{url} {ip} {date} text/html; charset=x{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, ip, date, content in [version_block, *captures]
    ]


@pytest.fixture(scope="module")
def arc_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("old archives")
    v1_captures = [
        (
            "http://a.example/with space",
            "192.0.2.1",
            "19970102030405",
            make_http_response(TRICKY_PAYLOAD),
        ),
        ("http://b.example/", "0.0.0.0", "199701020304", make_http_response(b"")),
        ("http://c.example/", "-", "19970103", make_http_response(LARGE_PAYLOAD)),
        ("ftp://d.example/file", "192.0.2.2", "19970104000000", TRICKY_PAYLOAD),
    ]
    v2_captures = [
        (
            "http://e.example/",
            "192.0.2.3",
            "19960101000000",
            make_http_response(TRICKY_PAYLOAD),
        ),
        *[("http://f.example/", "192.0.2.4", "19980101000000", make_http_response(b""))]
        * 2,
    ]
    (folder / "deeper").mkdir()
    (folder / "same.arc").write_bytes(b"".join(make_arc_records(1, v1_captures)))
    (folder / "deeper/same.arc.gz").write_bytes(
        b"".join(map(gzip.compress, make_arc_records(2, v2_captures)))
    )
    return str(folder)


def convert_and_read(spark, arc_folder, output_dir, **options):
    report = convert_arc_to_warc(
        spark, arc_folder, str(output_dir), **options
    ).collect()
    return report, read_warc(spark, str(output_dir)).collect()


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, arc_folder, tmp_path):
    report, records = convert_and_read(spark, arc_folder, tmp_path)
    assert sorted((row.n_records, row.n_revisits, row.damage) for row in report) == [
        (4, 2, None),
        (5, 1, None),
    ]
    assert len({row.record_id for row in records}) == 9
    by_host = {row.url and row.url.split("/")[2][0]: row for row in records}
    assert {host: row.record_type for host, row in by_host.items()} == {
        None: "warcinfo",
        "a": "revisit",
        "b": "response",
        "c": "response",
        "d": "resource",
        "e": "response",
        "f": "revisit",
    }
    assert (by_host["a"].refers_to, by_host["f"].refers_to) == (
        by_host["e"].record_id,
        by_host["b"].record_id,
    )
    assert [by_host[host].payload for host in "acde"] == [
        b"",
        LARGE_PAYLOAD,
        TRICKY_PAYLOAD,
        TRICKY_PAYLOAD,
    ]
    assert (
        by_host["a"].payload_digest
        == "sha1:" + base64.b32encode(hashlib.sha1(TRICKY_PAYLOAD).digest()).decode()
    )
    assert (by_host["a"].url, by_host["a"].captured_at) == (
        "http://a.example/with%20space",
        "1997-01-02T03:04:05Z",
    )
    assert by_host["c"].captured_at == "1997-01-03T00:00:00Z"


def test_conversion_is_idempotent_and_writes_one_gzip_member_per_record(
    spark, arc_folder, tmp_path
):
    outputs = []
    for _ in range(2):
        convert_arc_to_warc(spark, arc_folder, str(tmp_path))
        outputs.append([path.read_bytes() for path in sorted(tmp_path.iterdir())])
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2
    first_member = zlib.decompressobj(wbits=31).decompress(outputs[0][0])
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC-Type") == 1
    )


def test_revisits_respect_precedence_and_min_size(spark, arc_folder, tmp_path):
    _, records = convert_and_read(
        spark, arc_folder, tmp_path, min_revisit_bytes=1, precedence=col("url")
    )
    assert [row.url for row in records if row.record_type == "revisit"] == [
        "http://e.example/"
    ]


def test_corrupt_files_are_converted_up_to_first_error(spark, tmp_path):
    # Simulated corruption: truncation, a malformed header, an invalid date, an unknown version and an empty file.
    valid_records = make_arc_records(
        1,
        [
            (
                "http://a.example/",
                "192.0.2.1",
                "19970102030405",
                make_http_response(b"%d" % i),
            )
            for i in range(2)
        ],
    )
    files = {
        "cut.arc": b"".join(valid_records)[:-9],
        "cut.arc.gz": b"".join(map(gzip.compress, valid_records))[:-30],
        "garbled.arc": valid_records[0] + b"nonsense\n" + valid_records[1],
        "date.arc": valid_records[0]
        + valid_records[1].replace(b"19970102", b"19971302"),
        "version.arc": b"".join(make_arc_records(3, [])),
        "empty.arc": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    report, _ = convert_and_read(spark, str(tmp_path / "in"), tmp_path / "out")
    recovered_counts = {
        row.arc_path.rpartition("/")[2]: row.n_records for row in report if row.damage
    }
    assert recovered_counts == {
        "cut.arc": 2,
        "cut.arc.gz": 2,
        "garbled.arc": 1,
        "date.arc": 1,
        "version.arc": 0,
    }


def test_empty_input_directory_returns_no_rows(spark, tmp_path):
    assert convert_and_read(spark, str(tmp_path), tmp_path) == ([], [])


def test_block_digest_mismatch_raises(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_warc_record({"WARC-Type": "resource"}, b"right").replace(
            b"right", b"wrong"
        )
    )
    with open_archive(str(tmp_path / "a.warc")) as stream, pytest.raises(
        CorruptArchiveError, match="digest"
    ):
        list(iter_warc_records(stream))
