"""Derive an actor's id, type and parent from the fields of the raw place lists.

Blank fields must already be null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    struct,
    substring,
    when,
)

from carbonframe.functions.text import ascii_lower

_COORDINATES_PATTERN = r"\A[0-9]{2}[0-5][0-9][NS] [0-9]{3}[0-5][0-9][EW]\z"


def country_type(is_independent: Column | str) -> Column:
    """Return ``country`` if the flag is "true" (case-insensitive), otherwise ``territory``."""
    return when(ascii_lower(is_independent) == "true", "country").otherwise("territory")


def admin_level(parent_subdivision: Column | str) -> Column:
    """Return ``adm1`` for a country's top-level subdivisions and ``adm2`` for all lower levels."""
    return when(isnull(parent_subdivision), "adm1").otherwise("adm2")


def subdivision_parent(
    parent_subdivision: Column | str, country: Column | str
) -> Column:
    return coalesce(parent_subdivision, country)


def city_id(country: Column | str, location: Column | str) -> Column:
    """Concatenate both codes; null if either is missing, as in a country's header row."""
    return concat(country, location)


def city_parent(country: Column | str, subdivision: Column | str) -> Column:
    """Return the full subdivision code ``CC-X``, or the country if the subdivision is null."""
    return concat_ws("-", country, subdivision)


def parse_coordinates(coordinates: Column) -> Column:
    """Parse text like ``5231N 01324E`` into arcminutes ``north`` and ``east``; null if invalid."""

    def parse_arcminutes(
        start: int, degree_digits: int, negative_hemisphere: str
    ) -> Column:
        degrees = substring(coordinates, start, degree_digits).try_cast("int")
        angle = 60 * degrees + substring(
            coordinates, start + degree_digits, 2
        ).try_cast("int")
        return when(coordinates.contains(negative_hemisphere), -angle).otherwise(angle)

    north = parse_arcminutes(1, 2, "S")
    east = parse_arcminutes(7, 3, "W")
    is_in_range = (F.abs(north) <= 90 * 60) & (F.abs(east) <= 180 * 60)
    point = struct(north.alias("north"), east.alias("east"))
    return when(coordinates.rlike(_COORDINATES_PATTERN) & is_in_range, point)
