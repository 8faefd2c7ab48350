"""Parse and convert free-text units of the form ``<mass> <gas>``, such as ``kt CH4``.

Matching is deliberately exact: ``Mt`` and ``mt`` differ by a factor of a million or more, so an
unrecognized spelling is reported rather than guessed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from carbonframe.functions.text import ascii_lower

CO2E = "CO2e"

# Conversion factors from each mass unit to tonnes.
TONNES_PER_UNIT = {
    "kg": 0.001,
    "t": 1.0,
    "kt": 1_000.0,
    "Gg": 1_000.0,
    "Mt": 1_000_000.0,
}


def parse_unit_gas(units: Column) -> Column:
    """Extract the gas; null unless ``units`` is a known mass unit, one space and a single word."""
    mass = substring_index(units, " ", 1)
    gas = substring_index(units, " ", -1)
    return when(
        mass.isin(*TONNES_PER_UNIT)
        & (gas != "")
        & (units == concat_ws(" ", mass, gas)),
        gas,
    )


def tonnes_per_unit(units: Column) -> Column:
    """Return tonnes per unit based on the first word, or null if it is not a known mass unit."""
    return _lookup(substring_index(units, " ", 1), TONNES_PER_UNIT)


def to_tonnes_co2e(amount: Column, units: Column) -> Column:
    """Convert an amount already in CO2 equivalent to tonnes; null for any other units."""
    return amount * _lookup(
        units, {f"{mass} {CO2E}": factor for mass, factor in TONNES_PER_UNIT.items()}
    )


def normalize_units(units: Column) -> Column:
    """Normalize publisher differences in spacing, case, subscripts and per-year suffixes."""
    normalized = ascii_lower(translate(units, "₀₁₂₃₄₅₆₇₈₉ ", "0123456789"))
    return regexp_replace(normalized, "/(yr|year)$", "")


def _lookup(key: Column, table: Mapping[str, float]) -> Column:
    return coalesce(*(when(key == name, value) for name, value in table.items()))
