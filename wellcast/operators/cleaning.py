"""Clean and derive columns. No transformation drops rows, and all except :func:`add_null_count` are row-wise."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, dayofmonth, month, try_subtract, year
from pyspark.sql.types import DoubleType, FloatType

from wellcast.functions.dates import ISO_DATE, parse_date
from wellcast.functions.values import named, nan_to_null, null_if_in


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values have a single representation."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def placeholders_to_null(
    df: DataFrame, placeholders: Mapping[str, Sequence]
) -> DataFrame:
    """Replace each column's missing-value placeholders with null, independently per column and by exact match."""
    return df.withColumns(
        {name: null_if_in(named(name), values) for name, values in placeholders.items()}
    )


def add_missing_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_missing`` indicators, so a model can still identify missing values after imputation."""
    return df.withColumns({f"{name}_missing": named(name).isNull() for name in columns})


def booleans_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast boolean columns to 1 (true) or 0 (false), preserving nulls."""
    return df.withColumns({name: named(name).cast("int") for name in columns})


def add_date_parts(df: DataFrame, date: str, suffix: str) -> DataFrame:
    """Add ``year_<suffix>``, ``month_<suffix>`` and ``day_<suffix>`` from a date column."""
    extractors = {"year": year, "month": month, "day": dayofmonth}
    return df.withColumns(
        {
            f"{name}_{suffix}": extract(named(date))
            for name, extract in extractors.items()
        }
    )


def split_date_text(
    df: DataFrame, text: str, suffix: str, pattern: str = ISO_DATE
) -> DataFrame:
    """Replace a date string column with year, month and day columns, which are null if parsing fails."""
    return add_date_parts(
        df.withColumn(text, parse_date(named(text), pattern)), text, suffix
    ).drop(text)


def add_age(df: DataFrame, name: str, start_year: str, end_year: str) -> DataFrame:
    """Add ``end_year - start_year`` as ``name``. Negative ages are kept as a signal about the record."""
    return df.withColumn(name, try_subtract(named(end_year), named(start_year)))


def add_null_count(df: DataFrame, name: str, column: str) -> DataFrame:
    """Add the total null count of ``column`` to every row."""
    return df.withColumn(name, df.select(count_if(named(column).isNull())).scalar())
