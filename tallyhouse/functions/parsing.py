"""Strict parsing of raw input text. Malformed values become null instead of raising.

Spark's built-in casts and CSV reader accept stray quotes, padding and partial dates. Loaders need
to report these as bad records, so each value is validated against a pattern before it is cast.
"""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

# An RFC 4180 field: either quoted with inner quotes doubled, or containing no quotes or commas.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_UNPADDED_DATE = _YEAR + r"-\d{1,2}-\d{1,2}"

# Accepted format for each data type.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_DECIMAL}|NaN",
    "date": _YEAR + r"-\d{2}-\d{2}",
    "timestamp_ntz": _YEAR + r"-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d++)?",
}

# Missing-value markers written by statistics tools, in addition to empty fields.
MISSING_MARKERS = ("NA", "NaN")


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed.

    A single trailing carriage return is stripped as part of the line ending.
    """
    line = as_column(line)
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    comma_terminated = concat(record, lit(","))
    return when(~line.contains('"'), split(record, ",")).when(
        is_well_quoted(line), regexp_extract_all(comma_terminated, lit(f"({_FIELD}),"))
    )


def record_values_sql(record: str) -> str:
    """Build SQL that splits a CSV record and unquotes its fields as `field_text` does.

    The record must have valid quoting and no line ending. Empty fields remain empty strings.
    """
    fields_sql = rf"regexp_extract_all({record} || ',', r'\G({_FIELD}),')"
    unquote_sql = (
        """IF(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    values_sql = f"transform({fields_sql}, f -> {unquote_sql})"
    return f"""IF(contains({record}, '"'), {values_sql}, split({record}, ','))"""


def is_well_quoted(line: Column) -> Column:
    """Check whether the line's quoting is valid for `split_csv_line`."""
    return _matches(line, rf"(?:(?:{_FIELD}),)*+(?:{_FIELD})\r?")


def field_text(field: Column) -> Column:
    """Unquote a field from `split_csv_line` without trimming it. Empty fields become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Strictly parse text as a string, number, date or timestamp. Return null if it is invalid."""
    text = as_column(text)
    if data_type == "string":
        return text
    return when(_matches(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def matches_type_sql(text: str, data_type: str, is_padded: bool = True) -> str:
    """Build SQL for the format check in `parse_as`, or in `parse_date` if `is_padded` is false."""
    pattern = _TYPE_PATTERNS[data_type] if is_padded else _UNPADDED_DATE
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date, allowing an unpadded month and day. Return null if invalid."""
    text = as_column(text)
    return when(_matches(text, _UNPADDED_DATE), text.try_cast("date"))


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings and `MISSING_MARKERS` with null."""
    text = as_column(text)
    return when(~text.isin("", *MISSING_MARKERS), text)


def parse_observation(text: ColumnOrName, data_type: str) -> Column:
    """Parse measurements like `parse_as`, but allow unpadded dates and require finite numbers."""
    if data_type == "date":
        return parse_date(text)
    value = parse_as(text, data_type)
    return when(F.abs(value) < inf, value) if data_type == "double" else value


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
