"""Select columns by name and data type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from wellcast.functions.values import named


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks columns: {', '.join(missing)}")


def select_features(
    df: DataFrame, key: str, features: Sequence[str], label: str | None = None
) -> DataFrame:
    """Select the key, features and optional label. To prevent leakage, neither key nor label may be a feature."""
    if key in features or label in features:
        raise ValueError("the key and the label cannot be features")
    columns = [key, *features, *([label] if label else [])]
    require_columns(df, columns)
    return df.select(*map(named, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises an error if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def columns_by_type(
    df: DataFrame, subset: Sequence[str] | None = None
) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names. Booleans are non-numeric."""
    columns = df.columns if subset is None else subset
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric_cols, [name for name in columns if name not in numeric_cols]
