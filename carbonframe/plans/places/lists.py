"""Directory layout, source metadata and readers for the raw place lists.

::

    <data_dir>/sources.json                                  optional, see read_sources
    <data_dir>/countries/raw/countries.csv
    <data_dir>/countries/raw/countries-sovereignty.csv
    <data_dir>/subdivisions/raw/subdivisions.csv
    <data_dir>/locations/raw/*.csv                           headerless, Latin-1
"""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carbonframe.functions.parsing import parse_value
from carbonframe.functions.text import namespaced_id
from carbonframe.plans.places.harmonize import get_parent_codes
from carbonframe.session import run_concurrently
from carbonframe.sources import files
from carbonframe.sources.delimited import LATIN_1, read_csv, read_headerless_csv
from carbonframe.sources.parts import DataSets
from carbonframe.sources.tables import (
    LOCATION_FIELDS,
    create_local_df,
    read_tables,
    build_string_schema,
)

COUNTRIES_FILE = "countries.csv"
SOVEREIGNTY_FILE = "countries-sovereignty.csv"
SUBDIVISIONS_FILE = "subdivisions.csv"
SOURCES_FILE = "sources.json"

# The published subdivision list names its code column after the ISO 3166-2 standard.
SUBDIVISION_ALIASES = {"subdivision_code_iso3166-2": "subdivision_code"}


@dataclass(frozen=True)
class Source:
    """Metadata for a published dataset. ``dataset`` is also its package's directory name."""

    publisher: str
    dataset: str
    name: str
    published_date: str
    version: str
    url: str

    @property
    def id(self) -> str:
        return f"{self.publisher}:{self.dataset}"

    def raw_path(self, data_dir: str, *path_parts: str) -> str:
        return files.join(data_dir, self.dataset, "raw", *path_parts)

    def record(self, spark: SparkSession) -> DataFrame:
        """Return this source's row for the ``datasource`` table."""
        schema = build_string_schema(field.name for field in fields(self))
        return build_datasource_records(create_local_df(spark, [astuple(self)], schema))


def _placeholder_source(dataset: str, name: str) -> Source:
    url = f"https://codebook.example/{dataset}"
    return Source("codebook", dataset, name, "2025-01-01", "2025", url)


@dataclass(frozen=True)
class PlaceSources:
    """Provenance of the three lists. ``sources.json`` overrides the placeholder defaults."""

    countries: Source = _placeholder_source("countries", "Country codes")
    subdivisions: Source = _placeholder_source("subdivisions", "Subdivision codes")
    locations: Source = _placeholder_source("locations", "Location codes")


DEFAULT_SOURCES = PlaceSources()


def read_sources(spark: SparkSession, data_dir: str) -> PlaceSources:
    """Return the defaults with any JSON overrides, e.g. ``{"locations": {"version": "2025-2"}}``."""
    path = files.join(data_dir, SOURCES_FILE)
    overrides = (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
    )
    return PlaceSources(
        **{
            name: replace(getattr(DEFAULT_SOURCES, name), **values)
            for name, values in overrides.items()
        }
    )


def build_datasource_records(source_metadata: DataFrame) -> DataFrame:
    """Build ``datasource`` table rows from string columns named after the ``Source`` fields."""
    return source_metadata.select(
        namespaced_id("publisher", "dataset").alias("id"),
        "name",
        "publisher",
        parse_value("published_date", "timestamp_ntz").alias("published_date"),
        "version",
        "url",
    )


def read_countries(
    spark: SparkSession, data_dir: str, source: Source
) -> list[DataFrame]:
    """Read the country list and the sovereignty list."""
    paths = (
        source.raw_path(data_dir, name) for name in (COUNTRIES_FILE, SOVEREIGNTY_FILE)
    )
    return run_concurrently(
        spark, [partial(read_csv, spark, path, ordered=False) for path in paths]
    )


def read_subdivisions(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return read_csv(
        spark, source.raw_path(data_dir, SUBDIVISIONS_FILE), SUBDIVISION_ALIASES
    )


def read_locations(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read all location files, numbering the non-empty ones in filename order."""
    data_sets = DataSets([source.raw_path(data_dir)], suffix=".csv")
    return read_headerless_csv(spark, data_sets, LOCATION_FIELDS, LATIN_1)


def read_known_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all country and subdivision codes from the raw lists stored as Parquet tables."""
    table_names = ("countries_raw", "sovereignty_raw", "subdivisions_raw")
    return get_parent_codes(*read_tables(spark, tables_dir, *table_names))
