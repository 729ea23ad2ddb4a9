"""Convert legacy ARC files to WARC, deduplicating payloads by digest.

The first pass lists every HTTP response with its digest and selects one original per digest. The second
pass streams each ARC file into a WARC file, writing duplicates as revisit records. Payloads are
never shuffled, and each task holds one record in memory at a time.
"""

from __future__ import annotations

import ipaddress
import posixpath
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from gzip import BadGzipFile
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from wellcast.llm.arc import ArcRecord, read_arc
from wellcast.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    open_archive,
    write_archive,
)
from wellcast.llm.batches import flat_map_rows
from wellcast.llm.warc import (
    HTTP_RESPONSE,
    IDENTICAL_PAYLOAD,
    format_sha1_digest,
    split_http_message,
    build_warc_record,
)
from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint

_RESPONSE_SCHEMA = (
    "path string, record_id string, url string, captured_at string, http_headers string,"
    " payload_digest string, payload_bytes long"
)
_REPORT_SCHEMA = (
    "arc_path string, warc_path string, n_records long, n_revisits long, damage string"
)
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f]")


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to ``.warc.gz`` and return one report row per file.

    A ``filedesc`` record becomes a ``warcinfo`` record, an HTTP or DNS response becomes a ``response``, and
    anything else a ``resource``. Record IDs are derived from path and position, so reruns are byte-identical.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated, including empty
    payloads by default. The one with the lowest ``precedence`` stays a response and the others become
    ``revisit`` records that reference it. ``precedence`` may use ``url``, ``captured_at`` (the default) and
    ``http_headers``; ties are broken by record ID. A corrupt file is converted up to the first error, which is
    reported in the ``damage`` column. The report is empty if there are no input files.
    """
    files_df = list_archives(spark, arc_folder, "arc")
    responses_df = checkpoint(
        flat_map_rows(files_df, _list_responses, _RESPONSE_SCHEMA)
    )
    rank = col("captured_at") if precedence is None else precedence
    originals_df = checkpoint(
        responses_df.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.min(struct(rank.alias("rank"), "record_id", "url", "captured_at")).alias(
                "original"
            ),
            count("*"),
        )
        .toDF("payload_digest", "original", "n_copies")
        .filter("n_copies > 1")
    )
    # Grouping by file bounds each list by that file's record count, even for heavily duplicated payloads.
    revisits_df = (
        responses_df.join(broadcast_if_small(originals_df, 512), "payload_digest")
        .filter("record_id != original.record_id")
        .groupBy("path")
        .agg(
            collect_list(
                struct(
                    "record_id", col("original").dropFields("rank").alias("original")
                )
            )
        )
    )

    def convert(path: str, revisits: Sequence[Mapping] | None) -> list[tuple]:
        return [
            _convert_file(
                path,
                warc_folder,
                {item["record_id"]: item["original"] for item in revisits or ()},
            )
        ]

    tasks_df = files_df.join(revisits_df, "path", "left").repartition(
        max(1, files_df.count())
    )
    return checkpoint(flat_map_rows(tasks_df, convert, _REPORT_SCHEMA))


class _ArcRecordReader:
    """Iterate over an ARC file's records with their WARC IDs. On corruption, stop and store the error in ``damage``."""

    def __init__(self, path: str):
        self.path = path
        self.file_id = uuid.uuid5(uuid.NAMESPACE_URL, path)
        self.damage: str | None = None

    def __iter__(self) -> Iterator[tuple[str, ArcRecord]]:
        with open_archive(self.path) as stream:
            try:
                for position, record in enumerate(read_arc(stream)):
                    yield f"<{uuid.uuid5(self.file_id, str(position)).urn}>", record
            except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                self.damage = str(error)


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/")


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _list_responses(path: str) -> Iterator[tuple]:
    for record_id, record in _ArcRecordReader(path):
        if _is_http(record):
            headers, payload = split_http_message(record.content)
            metadata = (
                _escape_uri(record.url),
                record.captured_at,
                headers.decode("latin-1"),
            )
            yield path, record_id, *metadata, format_sha1_digest(payload), len(payload)


def _convert_file(
    path: str, output_dir: str, originals_by_revisit_id: Mapping[str, Mapping]
) -> tuple:
    reader, counts = _ArcRecordReader(path), Counter()
    # The suffix prevents collisions between files with the same name in different directories.
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{reader.file_id.hex[:12]}.warc.gz"

    def iter_warc_records() -> Iterator[bytes]:
        warcinfo_id = None
        for record_id, record in reader:
            if record.describes_file:
                fields = {
                    "WARC-Type": "warcinfo",
                    "WARC-Filename": filename,
                    "Content-Type": "text/plain",
                }
                warcinfo_id, block = record_id, record.content
            else:
                fields, block = _build_warc_fields_and_block(
                    record, originals_by_revisit_id.get(record_id)
                )
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            counts[fields["WARC-Type"]] += 1
            yield build_warc_record(
                {
                    **fields,
                    "WARC-Record-ID": record_id,
                    "WARC-Date": record.captured_at,
                },
                block,
            )

    write_archive(f"{output_dir}/{filename}", iter_warc_records())
    return (
        path,
        f"{output_dir}/{filename}",
        counts.total(),
        counts["revisit"],
        reader.damage,
    )


def _build_warc_fields_and_block(
    record: ArcRecord, original: Mapping | None
) -> tuple[dict[str, str | None], bytes]:
    """Build a record's WARC header fields and content block. A revisit's block contains only the HTTP headers."""
    is_http = _is_http(record)
    headers, payload = (
        split_http_message(record.content) if is_http else (b"", record.content)
    )
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if is_http or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": _escape_uri(record.url),
        "WARC-IP-Address": _normalize_ip_address(record.ip),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": HTTP_RESPONSE if is_http else content_type,
    }
    if original is None:
        return fields, record.content
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
    }
    return fields | revisit_fields, headers


def _normalize_ip_address(address: str) -> str | None:
    """Return None for an unspecified or invalid address. ARC uses 0.0.0.0 or a dash where WARC omits the field."""
    try:
        return None if ipaddress.ip_address(address).is_unspecified else address
    except ValueError:
        return None
