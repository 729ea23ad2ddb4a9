"""Streaming archive I/O for Spark tasks, on any filesystem Arrow supports (local, HDFS, S3, GCS, Azure)."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed and its remaining records cannot be read."""


def list_archives(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each file with the given extension, optionally followed by ``.gz``."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
    }
    return spark.read.load(input_dir, format="binaryFile", **options).select("path")


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record declares {length} bytes, but only {length - remaining} follow"
        )
    return b"".join(chunks)


def write_archive(
    path: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write each record as a separate gzip member so that readers can seek to it.

    Output goes to a temporary file that is renamed on completion, so task retries are idempotent.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compression_level, mtime=0))
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
