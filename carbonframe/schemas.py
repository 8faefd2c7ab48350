"""Schemas for the eleven stored tables: columns, types, keys and load order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

ACTOR_TYPES = ("planet", "country", "territory", "adm1", "adm2", "city")
NATIONAL_TYPES = ("country", "territory")
SUBDIVISION_TYPES = ("adm1", "adm2")
LOCAL_TYPES = (*SUBDIVISION_TYPES, "city")
PLANET_ID = "EARTH"

AUDIT_COLUMNS = ("created_at", "updated_at")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str = "string"
    required: bool = True
    # Foreign key: the table whose ``id`` every non-null value must match.
    references: str | None = None
    # Allowed values; empty if unrestricted.
    listed: tuple[str, ...] = ()
    # (alternative spelling, canonical value) pairs used to normalize input.
    respellings: tuple[tuple[str, str], ...] = ()
    # Alternative column names accepted in a file header.
    aliases: tuple[str, ...] = ()
    # Whether timestamps may have fractional seconds.
    microseconds: bool = False


@dataclass(frozen=True)
class Table:
    """The schema of a stored table. The primary key is always ``id``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        """The columns supplied by a source, i.e. all except the audit timestamps."""
        return [name for name in self.columns if name not in AUDIT_COLUMNS]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_microseconds(self) -> Table:
        """Return a copy whose timestamps accept fractional seconds, as found in exported files."""
        fields = (
            replace(f, microseconds=f.type.startswith("timestamp")) for f in self.fields
        )
        return Table(self.name, tuple(fields))


def _define_table(name: str, *fields: Field) -> Table:
    audit_fields = (Field(column, "timestamp") for column in AUDIT_COLUMNS)
    return Table(name, (Field("id"), *fields, *audit_fields))


_NAME_FIELD = Field("name")
_YEAR_FIELD = Field("year", "int")
_ACTOR_FIELD = Field("actor_id", references="actor")
_SOURCE_FIELD = Field("datasource_id", references="datasource")
_OPTIONAL_SOURCE_FIELD = Field("datasource_id", required=False, references="datasource")

DATASOURCE = _define_table(
    "datasource",
    _NAME_FIELD,
    Field("publisher", required=False),
    Field("published_date", "timestamp_ntz", required=False),
    Field("version", required=False),
    Field("url", required=False),
)
GAS = _define_table("gas", _NAME_FIELD)
ACTOR = _define_table(
    "actor",
    _NAME_FIELD,
    Field("is_part_of", required=False, references="actor"),
    Field("type", listed=ACTOR_TYPES),
    Field("sovereign_code", required=False, references="actor"),
    _OPTIONAL_SOURCE_FIELD,
)
GWP = _define_table(
    "gwp",
    _NAME_FIELD,
    Field("gwp100", "double"),
    Field("gas_id", references="gas"),
    _OPTIONAL_SOURCE_FIELD,
)
TOTALS = _define_table(
    "emissionstotalexlulucf",
    _ACTOR_FIELD,
    _YEAR_FIELD,
    Field("emissions", "double"),
    Field("units"),
    _SOURCE_FIELD,
)
ENERGY = _define_table(
    "energyconsumption",
    _YEAR_FIELD,
    _ACTOR_FIELD,
    Field("consumption", "double"),
    _SOURCE_FIELD,
)
GDP = _define_table(
    "gdp", _YEAR_FIELD, _ACTOR_FIELD, Field("gdp", "double"), _SOURCE_FIELD
)
POPULATION = _define_table(
    "population",
    _YEAR_FIELD,
    _ACTOR_FIELD,
    Field("population", "bigint"),
    _SOURCE_FIELD,
)
SECTOR = _define_table(
    "sector",
    _NAME_FIELD,
    Field("parent_id", required=False, references="sector", aliases=("parend_id",)),
    Field("level"),
    Field("description", required=False),
    _OPTIONAL_SOURCE_FIELD,
)
TARGETS = _define_table(
    "targets",
    _ACTOR_FIELD,
    Field(
        "target_type",
        listed=("absolute_reduction",),
        respellings=(("absolute reduction", "absolute_reduction"),),
    ),
    Field("target_value", "double"),
    Field("baseline_year", "int"),
    Field("target_year", "int"),
    Field("url"),
    _SOURCE_FIELD,
)
EMISSIONS = _define_table(
    "emissions",
    _ACTOR_FIELD,
    _YEAR_FIELD,
    Field("sector", references="sector"),
    Field("emissions", "double"),
    Field("units"),
    _SOURCE_FIELD,
)

# In load order: foreign keys only reference the same table or an earlier one.
ALL_TABLES = (
    DATASOURCE,
    GAS,
    ACTOR,
    GWP,
    TOTALS,
    ENERGY,
    GDP,
    POPULATION,
    SECTOR,
    TARGETS,
    EMISSIONS,
)
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}

# Maps each annual table that is unioned into ``annual_series`` to the source column for its
# ``amount``.
SERIES_AMOUNT_COLUMNS = {
    TOTALS.name: "emissions",
    ENERGY.name: "consumption",
    GDP.name: "gdp",
    POPULATION.name: "population",
}


def column_names(tables: Iterable[Table]) -> list[str]:
    """Return the distinct column names across ``tables``, in first-seen order."""
    return list(dict.fromkeys(name for table in tables for name in table.columns))
