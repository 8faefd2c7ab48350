"""Queries that audit and maintain place data in a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from carbonframe.operators.joins import union_by_name
from carbonframe.plans import defaults
from carbonframe.plans.places import audit, harmonize, matching, release, successors
from carbonframe.plans.places.lists import DEFAULT_SOURCES, read_known_parents
from carbonframe.session import run_concurrently
from carbonframe.sources.tables import read_table, read_tables, source_table_name
from carbonframe.workspace import broadcast_if_small, materialize, publish


def override_actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore diacritics in stored city names from the location list."""
    actors, locations = read_tables(spark, data_dir, "actor", "locations_raw")
    overrides = harmonize.build_diacritic_overrides(locations)
    return harmonize.override_names(actors.select("id", "name"), overrides)


def allow_list_locations(
    spark: SparkSession,
    data_dir: str,
    country_codes: Sequence[str] = defaults.CHOSEN_COUNTRIES,
) -> DataFrame:
    """Keep the location lines whose country is already stored or is in ``country_codes``."""
    actors, locations = read_tables(spark, data_dir, "actor", "locations_raw")
    fields = ("country_code", "location_code", "name", "name_wo_diacritics", "subdiv")
    lines = locations.select("line_id", "file_no", *fields)
    existing_countries = actors.filter(col("type") == "country")
    return harmonize.filter_allowed_countries(
        lines, "country_code", country_codes, existing_countries
    )


def location_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept and dropped location lines per country, broken down by drop reason."""
    locations = read_table(spark, data_dir, "locations_raw")
    return audit.count_location_outcomes(locations, read_known_parents(spark, data_dir))


def place_dropped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a parent for each location whose parent is unknown, using the nearest kept city."""
    locations = read_table(spark, data_dir, "locations_raw")
    return audit.propose_parents(locations, read_known_parents(spark, data_dir))


def conflicting_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes with conflicting lines that deduplication would mask."""
    raw_tables = read_tables(spark, data_dir, "subdivisions_raw", "locations_raw")
    return audit.find_conflicting_codes(*raw_tables)


def subdivision_chain_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subdivisions whose parent chain never reaches a known country, and the row to fix."""
    country_tables = read_tables(spark, data_dir, "countries_raw", "sovereignty_raw")
    subdivisions = read_table(spark, data_dir, "subdivisions_raw")
    return audit.find_broken_parent_chains(
        subdivisions, harmonize.get_country_codes(*country_tables)
    )


def merge_city_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merge_time: datetime = defaults.RELEASE_TIME,
) -> DataFrame:
    """Merge the location list into the stored cities and return the merge action for each city.

    Writes the merged ``actor`` table and the change log ``city_changes``.
    """
    actors = read_table(spark, data_dir, "actor")
    cities = _read_released_cities(spark, data_dir)
    merged = materialize(release.merge_release(actors, cities, merge_time))
    outcomes = merged.dropna(subset="action").select(*release.CHANGE_COLUMNS)
    publish(
        output_dir,
        actor=merged.select(*actors.columns),
        city_changes=outcomes.filter(col("action") != "unchanged"),
    )
    return outcomes


def duplicate_city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored cities that are likely duplicates under different codes."""
    return matching.find_duplicate_clusters(read_table(spark, data_dir, "actor"))


def match_recoded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new code for each stored city that is no longer in the location list."""
    return matching.propose_successors(
        *read_tables(spark, data_dir, "actor", "locations_raw")
    )


def reassign_recoded_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign the facts of retired cities to their confirmed successors without double counting.

    Writes the three updated fact tables, the dropped duplicates as ``dropped_<table>``, and
    ``cities_without_successor``. Returns the action taken for each fact row of a retired city.
    """
    successor_mappings, actors = read_tables(
        spark, data_dir, "city_successors", "actor"
    )
    merged = release.merge_release(
        actors, _read_released_cities(spark, data_dir), defaults.RELEASE_TIME
    )
    cities = merged.dropna(subset="action")
    retired = broadcast_if_small(
        successors.resolve_successors(successor_mappings, actors, cities)
    )

    def plan_reassignments(name: str) -> tuple[str, DataFrame, DataFrame]:
        facts = read_table(spark, data_dir, name)
        return (
            name,
            facts,
            materialize(successors.assign_row_actions(name, facts, retired)),
        )

    tables = run_concurrently(
        spark,
        [partial(plan_reassignments, name) for name in successors.FIGURE_KEYS_BY_TABLE],
    )
    is_dropped = col("action") == successors.DROPPED
    publish(
        output_dir,
        **{
            name: successors.apply_reassignments(facts, actions, retired)
            for name, facts, actions in tables
        },
        **{
            f"dropped_{name}": actions.filter(is_dropped) for name, _, actions in tables
        },
        cities_without_successor=retired.filter(isnull("new_id")).select("old_id"),
    )
    return union_by_name(
        actions.select(
            source_table_name(name), "id", "actor_id", "new_id", "action"
        ).toDF("table_name", "row_id", "old_id", "new_id", "action")
        for name, _, actions in tables
    )


def _read_released_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "locations_raw")
    source = DEFAULT_SOURCES.locations
    parents = read_known_parents(spark, data_dir)
    return harmonize.build_city_actors(locations, parents, source.id, across_files=True)
