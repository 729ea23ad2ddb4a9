"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to a new directory (``v000001``, ``v000002``, ...) and becomes visible only once a
commit file is written next to the data. A failed job leaves an uncommitted directory, which readers
skip. Nothing is renamed or deleted, so this is also safe on object stores, and a job can read the
current version while writing the next. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wellcast.sources.storage import FileSystemClient

log = logging.getLogger(__name__)

COMMIT_FILE_NAME = "_commit.json"
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Version(NamedTuple):
    path: str
    note: dict


class VersionStore:
    """Manages the committed versions under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = FileSystemClient(spark, self.path)
        self._last_written = 0

    def commit(
        self, metadata: dict, write_fn: Callable[[str], dict | None] | None = None
    ) -> Version:
        """Commit a new version. If given, ``write_fn`` first writes to its directory and may return extra metadata."""
        version_dir = self._unused_folder()
        if write_fn is not None:
            metadata = metadata | (write_fn(version_dir) or {})
        self._files.create(
            f"{version_dir}/{COMMIT_FILE_NAME}", json.dumps(metadata).encode()
        )
        log.log(
            logging.INFO if write_fn else logging.DEBUG, "committed %s", version_dir
        )
        return Version(version_dir, metadata)

    def newest_first(self) -> Iterator[Version]:
        for version_number in sorted(self._numbers(), reverse=True):
            metadata = self._note(self._folder(version_number))
            if metadata is not None:
                yield Version(self._folder(version_number), metadata)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been committed at {self.path}")
        return version

    def _unused_folder(self) -> str:
        """Allocate the next version path. Consecutive commits list the base directory only once."""
        if not self._last_written or self._files.exists(
            self._folder(self._last_written + 1)
        ):
            self._last_written = max(self._numbers(), default=0)
        self._last_written += 1
        return self._folder(self._last_written)

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._files.names_in(self.path)
            if re.fullmatch(r"v\d+", name)
        ]

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"

    def _note(self, version_dir: str) -> dict | None:
        """Return the version's commit metadata, or None if the commit file is missing or partially written."""
        if not self._files.exists(f"{version_dir}/{COMMIT_FILE_NAME}"):
            return None
        try:
            return json.loads(self._files.read(f"{version_dir}/{COMMIT_FILE_NAME}"))
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return None
            raise
