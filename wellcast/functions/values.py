"""Helpers for column references, small literals and null handling."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, lit, nanvl, transform, when


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling any dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return expr(quote_identifier(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that stays a single node in the query plan regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates and ``isNull`` treat it as missing."""
    return nanvl(value, lit(None))


def as_number(name: str) -> Column:
    """Cast the column to double, replacing NaN with null."""
    return expr(f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)")


def as_category(name: str) -> Column:
    """Cast the column to string without normalizing it; booleans become ``true`` and ``false``."""
    return expr(f"CAST({quote_identifier(name)} AS STRING)")


def null_if_in(value: Column, sentinels: Sequence) -> Column:
    """Replace values that exactly match one of ``sentinels`` with null."""
    return when(~value.isin(*sentinels), value)


def apply_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and excluding ``func`` from codegen.

    Parsing dozens of columns inline generates a method too large to JIT-compile, which runs several times slower.
    """
    return transform(array(value), lambda x: func(x))[0]
