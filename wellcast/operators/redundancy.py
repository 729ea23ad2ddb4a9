"""Detect duplicate and functionally dependent categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
)

from wellcast.functions.values import as_category, nested_literal
from wellcast.operators.cardinality import collect_small_vocabularies


def column_dependencies(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> DataFrame:
    """Return one row per ordered pair of columns with 2 to ``max_cardinality`` distinct values, including null.

    ``n_exceptions`` is the number of rows to remove for ``column_a`` to functionally determine ``column_b``.
    """
    vocabularies = {
        name: values
        for name, values in collect_small_vocabularies(
            df, columns, max_cardinality
        ).items()
        if len(values) > 1
    }
    ordered_pairs_df = _contingency_tables(df, vocabularies).selectExpr(
        "stack(2, first, second, first_value, second_value, second, first, second_value, first_value)"
        " AS (column_a, column_b, value_a, value_b)",
        "n_rows",
    )
    value_stats_df = ordered_pairs_df.groupBy("column_a", "column_b", "value_a").agg(
        count("*").alias("partners"),
        (F.sum("n_rows") - F.max("n_rows")).alias("exceptions"),
        bool_and(col("value_a").eqNullSafe(col("value_b"))).alias("equal"),
    )
    return value_stats_df.groupBy("column_a", "column_b").agg(
        F.sum("partners").alias("n_combinations"),
        F.sum("exceptions").alias("n_exceptions"),
        (F.sum("exceptions") == 0).alias("determines"),
        bool_and("equal").alias("identical"),
    )


def _contingency_tables(df: DataFrame, vocabularies: dict[str, list[str]]) -> DataFrame:
    """Compute ``n_rows`` for each unordered pair of columns and each pair of their values.

    Values are encoded as small integers, with 0 for null, and decoded after counting. Rows with equal codes are
    pre-aggregated before being exploded into column pairs, and each cell's key is packed into a single integer.
    """
    codes = [
        coalesce(
            array_position(nested_literal(values, "array<string>"), as_category(name)),
            lit(0),
        )
        for name, values in vocabularies.items()
    ]
    n_columns = max(len(codes), 1)
    n_codes = max(map(len, vocabularies.values()), default=0) + 1
    column_pairs = [{"a": a, "b": b} for a, b in combinations(range(n_columns), 2)]
    aggregated_df = df.groupBy(
        array(*codes).cast("array<smallint>").alias("codes")
    ).count()
    # The aggregated rows are small but expensive to process, and would otherwise run in only one or two tasks.
    aggregated_df = aggregated_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    exploded_df = aggregated_df.select(
        "*", inline(nested_literal(column_pairs, "array<struct<a: bigint, b: bigint>>"))
    )
    cell_key = expr(
        f"((a * {n_columns} + b) * {n_codes} + codes[a]) * {n_codes} + codes[b]"
    ).alias("cell")
    counts_df = exploded_df.groupBy(cell_key).agg(F.sum("count").alias("n_rows"))

    index_a, index_b = (
        expr(f"cell div {n_codes**2} {op} {n_columns}") for op in ("div", "%")
    )
    code_a, code_b = (
        expr(f"cell % {n_codes**2} {op} {n_codes}") for op in ("div", "%")
    )
    column_names = nested_literal(list(vocabularies), "array<string>")
    value_lookup = nested_literal(
        [[None, *values] for values in vocabularies.values()], "array<array<string>>"
    )
    return counts_df.select(
        column_names[index_a].alias("first"),
        column_names[index_b].alias("second"),
        value_lookup[index_a][code_a].alias("first_value"),
        value_lookup[index_b][code_b].alias("second_value"),
        "n_rows",
    )
