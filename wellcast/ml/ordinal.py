"""Ordinal encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from wellcast.functions.values import as_category, quote_identifier
from wellcast.ml.indicators import count_categories, lookup_by_category
from wellcast.ml.stage import TableBackedModel, StageParam, Stage
from wellcast.operators.joins import salted_left_join
from wellcast.operators.ranking import add_row_numbers
from wellcast.sources.storage import checkpoint

# Sentinel codes for a category not seen in training, and for null in a column that had no nulls in training.
UNSEEN_VALUE = -1
UNSEEN_NULL = -2

_MAX_INLINE_VALUES = 64
_BYTES_PER_ENTRY = 64


def build_dictionary(df: DataFrame, columns: Sequence[str], key_col: str) -> DataFrame:
    """Assign each column's categories, including null, a 1-based ``code`` ordered by minimum row key."""
    numbered_df = add_row_numbers(
        count_categories(df, columns, key_col), ["first_id"], ["column_name"], "code"
    )
    return numbered_df.select("column_name", "code", "category", "first_id", "n_rows")


class OrdinalEncoder(Stage, Estimator):
    """Fits a category-to-code dictionary, stored as a distributed DataFrame."""

    inputCols = StageParam("columns to replace by their codes")
    keyCol = StageParam("the unique row key that decides the order of codes")
    broadcastBytes = StageParam(
        "the largest dictionary of one column that is sent to every executor", 32 << 20
    )

    def _fit(self, dataset: DataFrame) -> OrdinalModel:
        return self.from_dictionary(
            checkpoint(build_dictionary(dataset, self["inputCols"], self["keyCol"]))
        )

    def from_dictionary(self, dictionary: DataFrame) -> OrdinalModel:
        """Create a model from an existing dictionary, such as one read from a table."""
        code = col("code")
        stats_df = dictionary.groupBy("column_name").agg(
            count("*").alias("n_codes"),
            (
                count("*") * _BYTES_PER_ENTRY
                + coalesce(F.sum(octet_length("category")), lit(0))
            ).alias("size"),
            F.max(when(col("category").isNull(), code)).alias("null_code"),
            array_sort(
                collect_list(
                    when(code <= _MAX_INLINE_VALUES, struct("code", "category"))
                )
            ).alias("head"),
        )
        columns = {
            name: {"size": 0, "null_code": UNSEEN_NULL, "listed": []}
            for name in self["inputCols"]
        }
        for row in stats_df.filter(col("column_name").isin(*columns)).collect():
            values = (
                [entry.category for entry in row.head]
                if row.n_codes <= _MAX_INLINE_VALUES
                else None
            )
            columns[row.column_name] = {
                "size": row.size,
                "null_code": row.null_code or UNSEEN_NULL,
                "listed": values,
            }
        return OrdinalModel(
            dictionary,
            columns=columns,
            keyCol=self["keyCol"],
            broadcastBytes=self["broadcastBytes"],
        )


class OrdinalModel(TableBackedModel):
    """Replaces categories with bigint codes, choosing each column's lookup strategy by its dictionary size.

    Small dictionaries are inlined as literals, and those up to ``broadcastBytes`` use a broadcast join.
    Larger ones use a salted join, so a skewed value (say, on a third of the rows) does not become a hot key.
    """

    columns = StageParam(
        "per column: its dictionary's size in bytes, the code of null, and its values if they are few"
    )
    keyCol = StageParam("the column whose hash scatters rows for a salted join")
    broadcastBytes = StageParam(
        "the largest dictionary of one column that is sent to every executor"
    )

    table_name = "dictionary"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self["columns"]
        inline_categories = {
            name: meta["listed"]
            for name, meta in columns.items()
            if meta["listed"] is not None
        }
        join_columns = [name for name in columns if name not in inline_categories]
        code_exprs = {
            name: f"_codes[{index}]" for index, name in enumerate(inline_categories)
        }

        joined_df = source_df = dataset.withColumns(
            {name: as_category(name) for name in join_columns}
        )
        for index, name in enumerate(join_columns):
            joined_df = self._join_codes(joined_df, source_df, name, f"_code_{index}")
            fallback_expr = f"IF({quote_identifier(name)} IS NULL, {columns[name]['null_code']}, {UNSEEN_VALUE})"
            code_exprs[name] = f"coalesce(_code_{index}, {fallback_expr})"

        inline_codes = [
            [UNSEEN_VALUE, *range(1, len(values) + 1), UNSEEN_NULL]
            for values in inline_categories.values()
        ]
        encoded_df = joined_df.withColumn(
            "_codes", lookup_by_category(inline_categories, inline_codes, "bigint")
        )
        return encoded_df.selectExpr(
            *[
                f"{code_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
                for name in dataset.columns
            ]
        )

    def _join_codes(
        self, df: DataFrame, source_df: DataFrame, name: str, output_col: str
    ) -> DataFrame:
        lookup_df = (
            self.table.filter(col("column_name") == name)
            .select("category", "code")
            .toDF(name, output_col)
        )
        if self["columns"][name]["size"] <= self["broadcastBytes"]:
            return df.join(broadcast(lookup_df), name, "left")
        return salted_left_join(df, source_df, lookup_df, name, self["keyCol"])
