"""One-hot encoding of low-cardinality columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    concat_ws,
    flatten,
    lit,
    transform,
)

from wellcast.functions.values import as_category, nested_literal, named
from wellcast.ml.stage import StageParam, Stage
from wellcast.operators.cardinality import low_cardinality_columns
from wellcast.operators.cells import aggregate_by_category


def count_categories(df: DataFrame, columns: Sequence[str], key_col: str) -> DataFrame:
    """Return the minimum key and row count per ``column_name`` and ``category``, including null."""
    return aggregate_by_category(df, columns, F.min(named(key_col)).alias("first_id"))


def build_vocabularies(
    df: DataFrame, columns: Sequence[str], key_col: str, max_categories: int
) -> dict[str, dict[str | None, int]]:
    """Return category counts, ordered by minimum key, for columns with up to ``max_categories`` non-null categories."""
    eligible_columns = low_cardinality_columns(df, columns, max_categories)
    if not eligible_columns:
        return {}
    vocabularies: dict[str, dict] = {name: {} for name in eligible_columns}
    for row in sorted(
        count_categories(df, eligible_columns, key_col).collect(),
        key=lambda r: r.first_id,
    ):
        vocabularies[row.column_name][row.category] = row.n_rows
    return {name: counts for name, counts in vocabularies.items() if counts}


def lookup_by_category(
    categories: Mapping[str, Sequence[str | None]],
    outputs: Sequence[Sequence],
    output_type: str,
) -> Column:
    """Map each low-cardinality column's value to an output, returning an array with one element per column.

    Each column's ``outputs`` are ordered as: unseen value, one entry per category, unseen null.
    All columns share one loop. With a separate expression per column, the generated method grows too
    large for the JVM to JIT-compile and runs about ten times slower.
    """
    vocabularies = [list(vocabulary) for vocabulary in categories.values()]
    values = nested_literal(vocabularies, "array<array<string>>")
    table = nested_literal(outputs, f"array<array<{output_type}>>")
    null_positions = nested_literal(
        [[*vocabulary, None].index(None) + 1 for vocabulary in vocabularies],
        "array<int>",
    )
    return transform(
        array(*map(as_category, categories)).cast("array<string>"),
        lambda value, i: table[i][
            coalesce(array_position(values[i], value), null_positions[i])
        ],
    )


def indicator_patterns(
    on_values: Sequence[float], off_values: Sequence[float]
) -> list[list[float]]:
    """Build one-hot outputs for :func:`lookup_by_category` from each category's on (active) and off values."""
    indices = range(len(on_values))
    return [
        [on_values[i] if i == active else off_values[i] for i in indices]
        for active in (None, *indices, None)
    ]


def with_sparse_indicators(
    df: DataFrame, categories: Mapping[str, Sequence[str | None]], output_col: str
) -> DataFrame:
    """One-hot encode all columns into one sparse vector, at a cost independent of the number of categories.

    Each value becomes a token such as ``3=dry`` (just ``3`` for null), which MLlib looks up in the vocabulary.
    """
    vocabulary = [
        str(index) if value is None else f"{index}={value}"
        for index, values in enumerate(categories.values())
        for value in values
    ]
    tokens = array(
        *[
            concat_ws("=", lit(str(index)), as_category(name))
            for index, name in enumerate(categories)
        ]
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="_tokens", outputCol=output_col
    )
    return vectorizer.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


class IndicatorEncoder(Stage, Estimator):
    """Fits a one-hot encoding for each low-cardinality column, treating null as a category."""

    inputCols = StageParam("candidate columns; those with too many values are left out")
    keyCol = StageParam(
        "the row key; a column's indicators are ordered by the smallest key holding each value"
    )
    maxCategories = StageParam(
        "the most distinct non-null values an encoded column may have", 50
    )

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        vocabularies = build_vocabularies(
            dataset, self["inputCols"], self["keyCol"], self["maxCategories"]
        )
        return IndicatorModel(
            categories={name: list(counts) for name, counts in vocabularies.items()}
        )


class IndicatorModel(Stage, Model):
    """Adds the one-hot array ``indicators``, and ``n_unseen``, the number of columns with an unseen category."""

    categories = StageParam("the ordered categories of each encoded column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categories = self["categories"]
        patterns = [
            indicator_patterns([1] * len(values), [0] * len(values))
            for values in categories.values()
        ]
        encoded_df = dataset.withColumn(
            "_blocks", lookup_by_category(categories, patterns, "array<int>")
        )
        n_unseen = array_size(
            F.filter("_blocks", lambda block: ~array_contains(block, 1))
        )
        return encoded_df.withColumns(
            {"indicators": flatten("_blocks"), "n_unseen": n_unseen}
        ).drop("_blocks")
