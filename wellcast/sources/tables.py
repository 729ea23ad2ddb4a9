"""A versioned table that is fully overwritten on each write."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellcast.sources.versions import Version, VersionStore

_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "escape": '"'}}


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.name = posixpath.basename(path)
        self.versions = VersionStore(spark, path)
        self._options = {"format": file_format, **_FORMAT_OPTIONS[file_format]}

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        return self._load(self.versions.current())

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata
    ) -> DataFrame:
        """Overwrite the table, attach ``metadata`` to the new version, and return the rows read back from storage."""

        def write(version_dir: str) -> None:
            df.write.save(
                version_dir, partitionBy=list(partition_by) or None, **self._options
            )

        return self._load(
            self.versions.commit({"schema": df.schema.jsonValue(), **metadata}, write)
        )

    def read_or_build(
        self, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored table, building and saving it if no committed version exists."""
        return self.read() if self.exists() else self.replace(build(), partition_by)

    def _load(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.note["schema"]).toNullable()
        return self.spark.read.load(version.path, schema=schema, **self._options).to(
            schema
        )
