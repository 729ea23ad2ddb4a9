"""Job outputs: versioned tables, keyed tables, CSV exports, metrics and fitted models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wellcast.sources.keyed_tables import KeyedTable
from wellcast.sources.storage import new_shared_path
from wellcast.sources.tables import VersionedTable
from wellcast.sources.versions import VersionStore


class MetricsStore:
    """JSON storage for a small set of metrics, such as model scores."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> dict:
        return self.versions.current().note

    def replace(self, metrics: dict) -> dict:
        return self.versions.commit(metrics).note

    def read_or_build(self, build: Callable[[], dict]) -> dict:
        """Return the stored metrics, building and saving them if no committed version exists."""
        return self.read() if self.exists() else self.replace(build())


class ModelStore:
    """Storage for a fitted preprocessing and classification pipeline in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def save(self, model: PipelineModel) -> None:
        self.versions.commit({}, model.write().session(self.spark).save)

    def load(self) -> PipelineModel:
        return (
            PipelineModel.read().session(self.spark).load(self.versions.current().path)
        )

    def load_or_fit(self, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """Load the saved model, or fit and save one if no committed version exists."""
        if self.versions.latest() is not None:
            return self.load()
        model = fit()
        self.save(model)
        return model


class Outputs:
    """The named outputs of one job. ``output_dir`` defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "run")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def require_same_inputs(self, input_metadata: dict) -> None:
        """Record the inputs on the first run, and raise ``ValueError`` if a later run resumes with different ones."""
        if (
            self.record("inputs").read_or_build(lambda: input_metadata)
            != input_metadata
        ):
            raise ValueError(
                f"{self.folder} holds a run on other inputs; give the job a new output folder"
            )

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def csv(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), "csv")

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key)

    def record(self, name: str) -> MetricsStore:
        return MetricsStore(self.spark, self.path(name))

    def model(self, name: str = "model") -> ModelStore:
        return ModelStore(self.spark, self.path(name))
