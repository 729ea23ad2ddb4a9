"""WARC 1.1 web archive support (ISO 28500): building records and reading files into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from wellcast.llm.archive_files import (
    CorruptArchiveError,
    list_archives,
    open_archive,
    read_exactly,
)
from wellcast.llm.batches import flat_map_rows

HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_COLUMN_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http_message(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the trailing blank line, and its payload."""
    separator = _END_OF_HEADERS.search(message)
    return (
        (message[: separator.end()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding the block's length and digest."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {' '.join(value.split())}\r\n"
        for name, value in header_fields.items()
        if value
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``CorruptArchiveError`` if a block does not match its SHA-1 digest.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"not the start of a WARC record: {line[:100]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                raw_name, _, value = line.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        block = read_exactly(stream, int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != format_sha1_digest(block):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the WARC files under ``folder`` into one row per record. Each file is streamed by a single task.

    The output has the main WARC fields plus ``http_headers`` (empty unless the block is an HTTP message),
    ``payload_bytes`` and ``payload``. Revisit records store no payload. If ``with_payloads`` is false, ``payload``
    is null and payloads never leave the reader process. A corrupt file raises an error.
    """

    def iter_record_rows(path: str) -> Iterator[tuple]:
        with open_archive(path) as stream:
            for fields, block in iter_warc_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = (
                    split_http_message(block) if is_http else (b"", block)
                )
                field_values = map(fields.get, _COLUMN_FIELDS.values())
                yield path, *field_values, headers.decode("latin-1"), len(payload), (
                    payload if with_payloads else None
                )

    string_columns_ddl = ", ".join(
        f"{name} string" for name in ["path", *_COLUMN_FIELDS, "http_headers"]
    )
    return flat_map_rows(
        list_archives(spark, folder, "warc"),
        iter_record_rows,
        f"{string_columns_ddl}, payload_bytes long, payload binary",
    )
