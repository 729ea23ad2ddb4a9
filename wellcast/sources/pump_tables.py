"""Readers for the Parquet tables in an input directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wellcast import schema
from wellcast.operators.cleaning import nans_to_null
from wellcast.operators.columns import require_columns, select_features
from wellcast.sources.storage import FileSystemClient


class PumpTables:
    """Lazily loads each input table, validates its required columns and converts NaN to null."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    @cached_property
    def features(self) -> DataFrame:
        """One row per pump available for training."""
        return self._read("pump_features", schema.PUMP_SCHEMA)

    @cached_property
    def labels(self) -> DataFrame:
        """The observed status of each pump."""
        return self._read("pump_labels", schema.STATUS_SCHEMA)

    @cached_property
    def test(self) -> DataFrame:
        """One row per pump to predict."""
        return self._read("pump_test", schema.PUMP_SCHEMA)

    @cached_property
    def template(self) -> DataFrame:
        """The IDs that a submission must include."""
        return self._read("pump_template", schema.STATUS_SCHEMA)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """A batch of raw CSV files, one row per line."""
        return self._read("pump_csv_lines", schema.LINE_SCHEMA)

    @cached_property
    def csv_pieces(self) -> DataFrame:
        """Complete CSV files from field offices, one row per text chunk."""
        return self._read("pump_csv_pieces", schema.CSV_CHUNK_SCHEMA)

    @cached_property
    def reports(self) -> DataFrame:
        """Pump resurvey reports, with one row for each time a report was received."""
        return self._read("pump_resurveys", schema.REPORT_SCHEMA)

    def labelled(self, columns: Sequence[str] = schema.ATTRIBUTES) -> DataFrame:
        """Return the key, ``columns`` and label of each labelled pump."""
        return select_features(
            self.features.join(self.labels, schema.KEY),
            schema.KEY,
            columns,
            schema.LABEL,
        )

    def features_and_test(self) -> DataFrame:
        """Return the union of the training and test pumps, with an ``is_test`` flag."""
        train_df = self.features.select(lit(False).alias("is_test"), "*")
        return train_df.unionByName(self.test.select(lit(True).alias("is_test"), "*"))

    def report_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("pump_resurveys", schema.REPORT_SCHEMA, files_per_batch)

    def csv_line_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("pump_csv_lines", schema.LINE_SCHEMA, files_per_batch)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def identities(self, *names: str) -> dict[str, str]:
        """Return a digest of each table's file listing, used to detect replacements, rewrites and appends."""
        return {
            name: FileSystemClient(self.spark, self.folder).listing_digest(
                self.path(name)
            )
            for name in names
        }

    def _read(self, name: str, expected_schema: StructType) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        require_columns(df, expected_schema.names, name)
        return nans_to_null(df.selectExpr(*expected_schema.names))

    def _stream(
        self, name: str, expected_schema: StructType, files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(expected_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a landing directory.
        return nans_to_null(reader.parquet(f"{self.folder}/{{{name}.parquet}}"))
