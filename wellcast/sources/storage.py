"""Shared cluster storage, checkpointing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import hashlib
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to a temporary directory removed at process exit.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="wellcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. The files are deleted on exit.

    Unlike checkpoints, these Parquet tables are compressed, have a known size and support column pruning.
    """
    scratch_dir = new_shared_path(spark, purpose)

    def materialise(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialise
    finally:
        FileSystemClient(spark, scratch_dir)._discard(scratch_dir)


class RollingCheckpointer:
    """Keeps only the latest RDD checkpoint. Spark would otherwise retain all of them until garbage collection."""

    def __init__(self, spark: SparkSession):
        get_shared_dir(spark)
        self._spark = spark
        self._written: str | None = None

    @contextmanager
    def replaced_by(self, rdd: RDD) -> Iterator[None]:
        """Checkpoint ``rdd`` after the block's first action on it, and only then delete the previous checkpoint."""
        rdd.checkpoint()
        yield
        if checkpoint_path := rdd.getCheckpointFile():
            self.release()
            self._written = checkpoint_path

    def release(self) -> None:
        """Delete the latest checkpoint. Its RDD can no longer be computed."""
        if self._written is not None:
            FileSystemClient(self._spark, self._written)._discard(self._written)
            self._written = None


class FileSystemClient:
    """Lists, reads and creates small files through the Hadoop FileSystem for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def listing_digest(self, path: str) -> str:
        """Hash the path, length and modification time of a file, or of all files under a directory."""
        files = self._system.listFiles(self._path(path), True)
        listing = []
        while files.hasNext():
            status = files.next()
            listing.append(
                f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            )
        return hashlib.sha256("\n".join(sorted(listing)).encode()).hexdigest()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _discard(self, owned_dir: str) -> None:
        self._system.delete(self._path(owned_dir), True)
