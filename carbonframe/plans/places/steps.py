"""Individual steps of the harmonization jobs, run on the raw lists in a directory of tables.

Use these to debug how a line of a new release is transformed. Most preserve ``line_id`` for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from carbonframe.operators import trees
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.operators.ordering import with_position
from carbonframe.plans.hierarchy.structure import build_actor_tree
from carbonframe.plans.places import harmonize
from carbonframe.plans.places.lists import DEFAULT_SOURCES, read_known_parents
from carbonframe.schemas import ACTOR, PLANET_ID
from carbonframe.sources.tables import read_table, read_tables
from carbonframe.workspace import materialize


def subdivision_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of the subdivision list that harmonization uses."""
    return read_table(spark, data_dir, "subdivisions_raw").drop(
        "language_code", "category"
    )


def subdivision_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subdivision line's code and name, using the actor table's column names."""
    return _read_subdivision_lines(spark, data_dir).select("line_id", "id", "name")


def subdivision_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each subdivision line as a first- or second-level actor."""
    return _read_subdivision_lines(spark, data_dir).select("line_id", "id", "type")


def subdivision_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subdivision line's parent subdivision, falling back to its country."""
    return _read_subdivision_lines(spark, data_dir).select(
        "line_id", "id", "is_part_of"
    )


def distinct_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct actors in the subdivision list, before deduplication by code."""
    return _read_subdivision_lines(spark, data_dir).drop("line_id").distinct()


def chosen_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the subdivision lines to one per code."""
    return harmonize.deduplicate_subdivisions(subdivision_fields(spark, data_dir))


def sourced_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated subdivisions with their data source id."""
    lines = subdivision_fields(spark, data_dir)
    return harmonize.build_subdivision_actors(lines, DEFAULT_SOURCES.subdivisions.id)


def sorted_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the deduplicated subdivisions by type and id. A child may precede its parent."""
    return with_position(chosen_subdivisions(spark, data_dir), ["type", "id"])


def subdivisions_parents_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the deduplicated subdivisions in topological order, as their package lists them."""
    return harmonize.with_topological_position(
        materialize(chosen_subdivisions(spark, data_dir))
    )


def subdivision_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each deduplicated subdivision with itself and all of its ancestor subdivisions."""
    return trees.build_ancestor_table(
        materialize(build_actor_tree(chosen_subdivisions(spark, data_dir)))
    )


def subdivision_sovereigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each subdivision line to every sovereignty record for its country."""
    status = harmonize.get_sovereignty_status(
        read_table(spark, data_dir, "sovereignty_raw")
    )
    same_country = col("country_code_alpha2") == col("id")
    return skew_join(subdivision_fields(spark, data_dir), status, same_country).select(
        "line_id",
        "subdivision_code",
        col("id").alias("country_id"),
        "type",
        "sovereign_code",
    )


def country_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code as a country or territory and count its subdivision lines."""
    status = harmonize.get_sovereignty_status(
        read_table(spark, data_dir, "sovereignty_raw")
    )
    codes = (
        status.dropna(subset="id")
        .select(col("id").alias("country_id"), "type")
        .distinct()
    )
    country_id = col("country_code_alpha2").alias("country_id")
    lines_by_country = subdivision_fields(spark, data_dir).groupBy(country_id)
    return codes.join(
        lines_by_country.agg(count("*").alias("line_count")), "country_id", "left"
    ).fillna(0)


def located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location lines that have both codes, which excludes the country headings."""
    return _read_city_lines(spark, data_dir).select("file_no", "line_id", "name")


def city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city id derived from each location line."""
    return _read_city_lines(spark, data_dir).select("line_id", "id")


def city_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent id derived from each location line."""
    return _read_city_lines(spark, data_dir).select("line_id", "id", "is_part_of")


def cities_with_known_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location lines whose parent is a known country or subdivision."""
    parents = read_known_parents(spark, data_dir)
    return harmonize.filter_by_known_parents(city_parents(spark, data_dir), parents)


def countries_and_subdivisions(
    spark: SparkSession, data_dir: str, root_id: str | None = None
) -> DataFrame:
    """Union the country and subdivision actors, which are the possible parents of a city."""
    raw_tables = read_tables(spark, data_dir, "countries_raw", "sovereignty_raw")
    countries = harmonize.build_country_actors(
        *raw_tables, DEFAULT_SOURCES.countries.id, root_id
    )
    return union_by_name([countries, sourced_subdivisions(spark, data_dir)])


def places_under_planet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy of countries and subdivisions, with the planet as its root."""
    descendants = countries_and_subdivisions(spark, data_dir, PLANET_ID)
    return union_by_name([harmonize.build_planet_actor(spark), descendants])


def package_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries and subdivisions in package file format, with empty strings for nulls."""
    return countries_and_subdivisions(spark, data_dir).fillna("", ACTOR.data_columns)


def _read_subdivision_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize.parse_subdivision_lines(subdivision_fields(spark, data_dir))


def _read_city_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize.parse_city_lines(read_table(spark, data_dir, "locations_raw"))
