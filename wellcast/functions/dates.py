"""Strict date parsing that returns null for invalid input and is independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, substring, try_to_date, when

ISO_DATE = "yyyy-MM-dd"

# Spark's cast alone also accepts "2022", "2022-1-1", padding, a trailing time and the year 0.
_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a string column as a date, returning null for invalid values.

    For patterns made of ``yyyy``, ``MM``, ``dd`` and punctuation, the entire string must match, use zero-padded
    ASCII digits and be a valid calendar date. Other patterns, such as those with month names, follow Spark's rules.
    """
    tokens = re.split("(yyyy|MM|dd)", pattern)
    if sorted(tokens[1::2]) != sorted(_DATE_PART_PATTERNS) or re.search(
        r"[\w']", "".join(tokens[::2])
    ):
        return try_to_date(text, pattern)
    regex = "".join(
        _DATE_PART_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    date_parts = [
        substring(text, pattern.index(field) + 1, len(field))
        for field in _DATE_PART_PATTERNS
    ]
    iso_text = text if pattern == ISO_DATE else concat_ws("-", *date_parts)
    return when(text.rlike(rf"\A{regex}\z"), iso_text.try_cast("date"))


def date_parse_status(text: Column, parsed_date: Column) -> Column:
    """Return ``missing`` for null or empty text, ``ok`` if ``parsed_date`` is non-null, otherwise ``invalid``."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parsed_date.isNotNull(), "ok")
        .otherwise("invalid")
    )


def month_of(moment: Column) -> Column:
    """Format a date or a timestamp without time zone as ``yyyy-MM``."""
    return date_format(moment.cast("date"), "yyyy-MM")
