"""Expressions for cleaning strings and building identifiers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sort_array,
    substring,
    translate,
    trim,
    when,
    xxhash64,
)

# The only field values that represent null in a package. ``NA`` is a country code.
NULL_MARKERS = ("", "null")


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def marker_to_null(text: Column) -> Column:
    """Replace null markers with null. Matching is case-sensitive and does not trim."""
    return when(~text.isin(*NULL_MARKERS), text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Spark's ``lower`` spends seconds per JVM loading Unicode tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column) -> Column:
    """Trim a name and lowercase A-Z, leaving accented letters and other scripts unchanged."""
    return ascii_lower(trim(name))


def namespaced_id(*parts: Column | str) -> Column:
    """Build an identifier such as ``publisher:dataset``."""
    return concat_ws(":", *parts)


def safe_folder_name(identifier: Column) -> Column:
    """Build a readable, filesystem-safe name with a hash suffix to keep identifiers distinct."""
    slug = substring(regexp_replace(identifier, "[^A-Za-z0-9]+", "-"), 1, 60)
    digest = F.hex(xxhash64(identifier))
    return coalesce(concat(slug, lit("-"), digest), lit("none"))


def to_sorted_csv(values: Column) -> Column:
    """Sort an array of strings by code point and join them with commas."""
    return array_join(sort_array(values), ",")


def sql_string_literals(names: Iterable[str]) -> str:
    """Format names as a list of SQL literals. They come from the schema and need no escaping."""
    return ", ".join(f"'{name}'" for name in names)


def string_array_literal(names: Iterable[str]) -> Column:
    """Build an array literal of names from the schema."""
    return expr(f"array({sql_string_literals(names)})")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )
