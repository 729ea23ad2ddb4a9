"""Strict CSV field parsing and type casting.

Spark's CSV reader silently repairs malformed quoting, and its casts accept padding, ``1d`` and
``Infinity``. Deciding which lines to reject and return to a supplier requires the stricter rules below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from wellcast.functions.values import null_if_in

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_WELL_QUOTED_LINE = rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z"
_LINE_WITH_OPEN_QUOTE = rf'\A(?:(?:{_FIELD}),)*+"[^"]*+(?:""[^"]*+)*+\z'
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), transform(raw_fields, _unquote)
    )


def ends_with_open_quote(line: Column) -> Column:
    """Check whether a record's first line is well-formed except for an unclosed quote in its last field."""
    return line.contains('"') & line.rlike(_LINE_WITH_OPEN_QUOTE)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def field_values(line: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Split a line with :func:`split_fields` and replace null tokens with null."""
    return transform(split_fields(line), lambda field: null_if_in(field, null_tokens))


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    # Signs, the decimal point and digits sort between "+" and ":", so most non-numeric strings skip the regex.
    may_be_number = text.between("+", ":")
    if isinstance(data_type, IntegralType):
        return when(may_be_number & text.rlike(_INTEGER), value)
    if isinstance(data_type, FractionalType):
        return when(
            may_be_number & text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value
        )
    if isinstance(data_type, BooleanType):
        return when(
            octet_length(text).isin(len("true"), len("false")) & text.rlike(_BOOLEAN),
            value,
        )
    return value
