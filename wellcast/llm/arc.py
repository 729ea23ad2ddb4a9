"""Reader for the legacy ARC web archive format, versions 1 and 2 (Burner and Kahle, 1996).

Each record consists of a header line ending in the content length, the content bytes, and a newline.
The first record (``filedesc``) declares the version, which determines the fields of all header lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from wellcast.llm.archive_files import CorruptArchiveError, read_exactly

# Crawlers may leave unescaped spaces in URLs and content types, so the pattern anchors on the date field.
_SHARED_FIELDS = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}|\d{8}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_SHARED_FIELDS} (?P<length>\d+)", re.ASCII),
    b"2": re.compile(
        rf"{_SHARED_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+)"
        r" (?P<length>\d+)",
        re.ASCII,
    ),
}
_FILEDESC_PREFIX = "filedesc:"
_MAX_HEADER_BYTES = 2**20


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. ``captured_at`` is ISO 8601 in UTC; ``content`` is the raw response, including headers."""

    url: str
    ip: str
    captured_at: str
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an ARC stream. Concatenated files may use different versions."""
    header_pattern = None
    while raw_line := stream.readline(_MAX_HEADER_BYTES):
        line = raw_line.rstrip(b"\r\n").decode(errors="backslashreplace")
        if not line:
            continue
        if line.startswith(_FILEDESC_PREFIX):
            header_pattern = _HEADER_PATTERNS.get(stream.peek(1)[:1])
        if header_pattern is None:
            raise CorruptArchiveError(
                "no description of ARC version 1 or 2 comes first"
            )
        if not (fields := header_pattern.fullmatch(line)):
            raise CorruptArchiveError(
                f"not a header line of this version: {line[:100]!r}"
            )
        content = read_exactly(stream, int(fields["length"]))
        yield ArcRecord(
            fields["url"],
            fields["ip"],
            _to_iso_timestamp(fields["date"]),
            fields["content_type"],
            content,
        )


def _to_iso_timestamp(digits: str) -> str:
    try:
        timestamp = datetime(
            int(digits[:4]),
            *(int(digits[start : start + 2]) for start in range(4, len(digits), 2)),
        )
    except ValueError as error:
        raise CorruptArchiveError(f"{digits} is no date") from error
    return f"{timestamp.isoformat()}Z"
