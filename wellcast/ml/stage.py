"""Base classes for this package's ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

# Output columns of every fitted classifier: an array of probabilities in class order, and the predicted class name.
PROBABILITIES = "probabilities"
PREDICTION = "prediction"

_NO_DEFAULT = object()


class StageParam(Param):
    """A ``Param`` that takes its name from the attribute it is assigned to and has an optional default."""

    def __init__(self, doc: str, default: Any = _NO_DEFAULT):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose params are set by keyword, read as ``stage["name"]`` and persisted with the stage."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(
            **{
                param.name: param.default
                for param in self.params
                if param.default is not _NO_DEFAULT
            }
        )
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class TableBackedModel(Stage, Model):
    """A model with state that grows with the data, held in the ``table`` DataFrame and saved alongside the params."""

    table_name = "table"

    def __init__(self, table: DataFrame | None = None, **settings: Any):
        super().__init__(**settings)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableModelReader(cls)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/{self.instance.table_name}")


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/{model.table_name}")
        return model
