"""What all classifiers share, and the linear ones. They take class names and give class names.

Each ``fit`` returns a model that adds ``probabilities`` (an array in the order of ``classes``)
and ``prediction`` (the most probable class, ties to the earlier).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit
from pyspark.sql.types import ArrayType

from wellcast.functions.classes import (
    argmax_class,
    class_index,
    class_proportions,
    softmax,
)
from wellcast.functions.values import as_number, named
from wellcast.ml.stage import PREDICTION, PROBABILITIES, StageParam, Stage
from wellcast.operators.frames import light_partition_count
from wellcast.sources.storage import checkpoint

_VECTOR, _LABEL = "_vector", "_label"
_OUTPUT_COLUMN_PARAMS = {
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
    "predictionCol": "_class",
}
_COLUMN_PARAMS = {"featuresCol": _VECTOR, "labelCol": _LABEL, **_OUTPUT_COLUMN_PARAMS}

_S = TypeVar("_S")


def find_stage(model: PipelineModel, kind: type[_S]) -> _S:
    """The first stage of a kind in a fitted chain, however deeply it is nested."""

    def stages(stage: Transformer) -> Iterator[Transformer]:
        if isinstance(stage, PipelineModel):
            for inner in stage.stages:
                yield from stages(inner)
        else:
            yield stage

    for stage in stages(model):
        if isinstance(stage, kind):
            return stage
    raise LookupError(f"the model has no {kind.__name__}")


def build_feature_array(dataset: DataFrame, columns: Sequence[str]) -> Column:
    """The features as one array of doubles: the plain columns first, then the elements of arrays.

    A single vector column may stand for all. A column left null by filling counts as the constant 0.
    """
    if _is_single_vector_column(dataset, columns):
        return vector_to_array(named(columns[0]))
    arrays = [
        name for name in columns if isinstance(dataset.schema[name].dataType, ArrayType)
    ]
    numbers = [
        coalesce(as_number(name), lit(0.0)) for name in columns if name not in arrays
    ]
    return concat(array(*numbers).cast("array<double>"), *map(named, arrays))


def are_scalar_features(dataset: DataFrame, columns: Sequence[str]) -> bool:
    """Whether each column is one feature, rather than an array or vector of them."""
    return not any(
        isinstance(dataset.schema[name].dataType, (ArrayType, VectorUDT))
        for name in columns
    )


def _is_single_vector_column(dataset: DataFrame, columns: Sequence[str]) -> bool:
    return [dataset.schema[name].dataType for name in columns] == [VectorUDT()]


class Classifier(Stage, Estimator):
    """The settings that all classifiers share."""

    inputCols = StageParam(
        "numeric or boolean feature columns and arrays of features, or a single vector"
    )
    labelCol = StageParam("the column of class names")
    classes = StageParam("all class names, in the order of the probabilities")

    @contextmanager
    def refitting(
        self, dataset: DataFrame
    ) -> Iterator[Callable[[Sequence[str]], Transformer]]:
        """A function that fits anew on some of the ``inputCols``, for the block only."""
        yield lambda kept: self.fit(dataset, {self.inputCols: list(kept)})


class FeatureAssembler(Stage, Transformer):
    """Gathers features into the vector MLlib reads."""

    inputCols = StageParam(
        "numeric or boolean feature columns and arrays of features, or a single vector"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if _is_single_vector_column(dataset, self["inputCols"]):
            return dataset.withColumn(_VECTOR, named(self["inputCols"][0]))
        return dataset.withColumn(
            _VECTOR, array_to_vector(build_feature_array(dataset, self["inputCols"]))
        )


class ClassNames(Stage, Transformer):
    """Turns MLlib's output into ``probabilities`` and ``prediction``."""

    classes = StageParam("all class names, in the order of the probabilities")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn(
            PROBABILITIES, vector_to_array(col(_OUTPUT_COLUMN_PARAMS["probabilityCol"]))
        )
        predicted = scored.withColumn(
            PREDICTION, argmax_class(col(PROBABILITIES), self["classes"])
        )
        return predicted.drop(_VECTOR, *_OUTPUT_COLUMN_PARAMS.values())


class Logistic(Classifier):
    """Multinomial logistic regression that minimises summed log loss plus half the squared coefficients."""

    standardise = StageParam(
        "whether the penalty applies to coefficients of standardised features", True
    )
    maxIter = StageParam("the most iterations of the solver", 1000)
    tol = StageParam(
        "the relative change of the objective at which the solver stops", 1e-6
    )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        vectors = FeatureAssembler(inputCols=self["inputCols"])
        # Declaring the classes saves MLlib a pass, and keeps a class that training happens to lack.
        declared = {"ml_attr": {"type": "nominal", "vals": list(self["classes"])}}
        label = (
            class_index(named(self["labelCol"]), self["classes"])
            .cast("double")
            .alias(_LABEL, metadata=declared)
        )
        # MLlib sends the rows' whole lineage along with every iteration. A checkpoint prepares them once,
        # keeps tasks small, and is all that a lost executor falls back on.
        model = self._train(
            checkpoint(vectors.transform(dataset).select(_VECTOR, label))
        )
        return PipelineModel([vectors, model, ClassNames(classes=self["classes"])])

    def _train(self, rows: DataFrame) -> Transformer:
        n_rows = rows.count()
        if n_rows == 0:
            raise ValueError("there are no rows to learn from")
        # MLlib averages the loss and scales by the sample deviation. Correcting the penalty for
        # both gives the model of standardised features while the rows stay sparse.
        penalty = (n_rows - 1) / n_rows**2 if self["standardise"] else 1 / n_rows
        return LogisticRegression(
            family="multinomial",
            regParam=penalty,
            standardization=self["standardise"],
            maxIter=self["maxIter"],
            tol=self["tol"],
            **_COLUMN_PARAMS,
        ).fit(rows.coalesce(light_partition_count(rows.sparkSession, n_rows)))


class Majority(Classifier):
    """The baseline that any model must beat: every row gets the training class shares."""

    def _fit(self, dataset: DataFrame) -> MajorityModel:
        shares = dataset.agg(
            *class_proportions(named(self["labelCol"]), self["classes"])
        ).first()
        if None in shares:
            raise ValueError("there are no rows to learn from")
        return MajorityModel(classes=self["classes"], shares=list(shares))


class MajorityModel(Stage, Transformer):
    classes = StageParam("all class names, in the order of the probabilities")
    shares = StageParam("each class's share of the training rows")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shares = lit(self["shares"])
        return dataset.withColumns(
            {PROBABILITIES: shares, PREDICTION: argmax_class(shares, self["classes"])}
        )


class Scorecard(Stage, Transformer):
    """A multinomial model that is stated rather than fitted: one SQL expression scores each class."""

    scores = StageParam("each class's score, in the order of the probabilities")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = list(self["scores"])
        scores = col("_scores")
        scored = dataset.withColumn(
            "_scores", array(*[expr(s).cast("double") for s in self["scores"].values()])
        )
        outputs = {
            PROBABILITIES: softmax(scores, len(classes)),
            PREDICTION: argmax_class(scores, classes),
        }
        return scored.withColumns(outputs).drop("_scores")
