"""Parse CSV lines into typed values.

Spark's casts are lenient (``1.5d`` is a double, ``2020`` a timestamp), so each value is first
validated against the pattern that the package format requires for its type. Invalid text yields
null, regardless of the ANSI setting.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_seconds,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DOUBLE_PATTERN = (
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?: {_TIME_PATTERN})?"
_PRECISE_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DOUBLE_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}

# The content of a quoted field. These patterns are possessive, so long fields never backtrack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# A quoted or unquoted field and its trailing comma.
_FIELD_PATTERN = rf'("{_QUOTED_TEXT_PATTERN}"|[^,]*+),'
# Complete fields followed by an unclosed quote. A quote inside an unquoted field is literal text.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def split_fields(line: str, unquote: bool = True) -> Column:
    """Split the CSV record in a column into fields. A trailing comma adds an empty field."""
    fields_sql = f"regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}')"
    if unquote:
        fields_sql = f"transform({fields_sql}, field -> {unquote_sql('field')})"
    return expr(f"""if(contains({line}, '"'), {fields_sql}, split({line}, ','))""")


def unquote_sql(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def parse_value(column: str, type_name: str, microseconds: bool = False) -> Column:
    """Parse a string column as the given type, ignoring outer spaces. Times are read as UTC."""
    return expr(parse_value_sql(column, type_name, microseconds))


def parse_value_sql(column: str, type_name: str, microseconds: bool = False) -> str:
    """Return :func:`parse_value` as SQL, for use in expressions that cover a whole schema."""
    if type_name == "string":
        return column
    trimmed = cast_input = f"trim({column})"
    if type_name == "timestamp":
        cast_input = f"{trimmed} || if(contains({trimmed}, ' '), 'Z', ' 00:00:00Z')"
    pattern = (
        _PRECISE_TIMESTAMP_PATTERN if microseconds else _PATTERNS_BY_TYPE[type_name]
    )
    return rf"if({trimmed} RLIKE r'\A(?:{pattern})\z', try_cast({cast_input} AS {type_name}), null)"


def format_value(column: str, type_name: str) -> Column:
    """Serialize a value in package format. Times are UTC, with fractional seconds if nonzero."""
    utc_sql = (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return (
        expr(utc_sql if type_name == "timestamp" else column)
        .cast("string")
        .alias(column)
    )


def format_count(column: str) -> Column:
    """Format a double, using integer notation if it is a whole number that fits in a bigint."""
    value = col(column)
    as_bigint = col(column).try_cast("bigint")
    integer_text = when(
        (as_bigint == value) & (value < 2.0**63), as_bigint.cast("string")
    )
    return integer_text.otherwise(value.cast("string"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. A naive datetime is treated as UTC rather than local time."""
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
