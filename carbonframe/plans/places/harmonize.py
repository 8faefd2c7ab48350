"""Transform the three raw place lists into actors.

The lists contain unprocessed strings. Blank fields are treated as null; all other values,
including the country code ``NA``, are left untrimmed and compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from carbonframe.functions import places
from carbonframe.functions.text import blank_to_null
from carbonframe.operators import trees
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join
from carbonframe.operators.ordering import with_position
from carbonframe.schemas import ACTOR, ACTOR_TYPES, PLANET_ID
from carbonframe.sources.tables import create_local_df, build_string_schema


def blanks_to_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: blank_to_null(col(f"`{name}`")) for name in columns})


def build_planet_actor(spark: SparkSession) -> DataFrame:
    """Build the root actor of the place hierarchy, which has no parent or data source."""
    row = (PLANET_ID, "Earth", None, "planet", None, None)
    return create_local_df(spark, [row], build_string_schema(ACTOR.data_columns))


def get_sovereignty_status(sovereignty: DataFrame) -> DataFrame:
    """Return the sovereignty list's distinct ``id``, ``type`` and ``sovereign_code`` rows."""
    return sovereignty.select(
        blank_to_null(col("country_code")).alias("id"),
        places.country_type("is_independent").alias("type"),
        blank_to_null(col("sovereign_country_code")).alias("sovereign_code"),
    ).distinct()


def build_country_actors(
    countries: DataFrame,
    sovereignty: DataFrame,
    datasource_id: str,
    root_id: str | None = None,
) -> DataFrame:
    """Build country and territory actors for the codes in both lists, under ``root_id`` if given.

    A code with conflicting rows yields one row per combination, so that the conflict surfaces at
    load time instead of being resolved silently.
    """
    distinct_countries = blanks_to_null(countries, *countries.columns).distinct()
    status = get_sovereignty_status(sovereignty)
    return distinct_countries.join(
        status, distinct_countries["country_code_alpha2"] == status["id"]
    ).select(
        status["id"],
        col("name_short").alias("name"),
        lit(root_id).cast("string").alias("is_part_of"),
        status["type"],
        status["sovereign_code"],
        lit(datasource_id).alias("datasource_id"),
    )


def parse_subdivision_lines(subdivisions: DataFrame) -> DataFrame:
    """Parse each line that has a code into a candidate actor, keeping its ``line_id``."""
    fields = ("country_code_alpha2", "subdivision_name", "parent_subdivision")
    return blanks_to_null(
        subdivisions.filter(col("subdivision_code") != ""), *fields
    ).select(
        "line_id",
        col("subdivision_code").alias("id"),
        col("subdivision_name").alias("name"),
        places.subdivision_parent("parent_subdivision", "country_code_alpha2").alias(
            "is_part_of"
        ),
        places.admin_level("parent_subdivision").alias("type"),
    )


def deduplicate_subdivisions(subdivisions: DataFrame) -> DataFrame:
    """Deduplicate the per-language lines by code, preferring top-level lines, then the earliest."""
    deduplicated = keep_first(
        parse_subdivision_lines(subdivisions), ["id"], ["type", "line_id"]
    )
    return deduplicated.select("id", "name", "is_part_of", "type")


def build_subdivision_actors(subdivisions: DataFrame, datasource_id: str) -> DataFrame:
    """Build one first- or second-level actor per code. Parents are validated at load time."""
    return deduplicate_subdivisions(subdivisions).withColumn(
        "datasource_id", lit(datasource_id)
    )


def with_topological_position(actors: DataFrame) -> DataFrame:
    """Add ``position``, ordering by type and id but with ancestors before their descendants.

    Each actor's sort key (``due``) is the minimum (type, id) in its subtree, with ties broken by
    depth. This gives a topological order without a sequential traversal. Actors on or below a
    parent cycle cannot be ordered and get null.
    """
    nodes = actors.withColumns(
        {"parent": col("is_part_of"), "due": struct("type", "id")}
    )
    with_sort_keys = trees.aggregate_subtrees(nodes, {"due": F.min}).select(
        *actors.columns, col("depth").isNull().alias("looped"), "due", "depth"
    )
    return with_position(with_sort_keys, ["looped", "due", "depth", "id"]).select(
        *actors.columns, when(~col("looped"), col("position")).alias("position")
    )


def parse_location_lines(locations: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each line into a candidate city. ``id`` is null if either code is missing."""
    fields = ("country_code", "location_code", "subdiv", "name", "name_wo_diacritics")
    return blanks_to_null(locations, *fields).select(
        "file_no",
        "line_id",
        "country_code",
        places.city_id("country_code", "location_code").alias("id"),
        col("name_wo_diacritics").alias("name"),
        col("name").alias("local_name"),
        "subdiv",
        places.city_parent("country_code", "subdiv").alias("is_part_of"),
        *extra_columns,
    )


def parse_city_lines(locations: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the lines that have both a country and a location code, skipping country headings."""
    has_codes = (col("country_code") != "") & (col("location_code") != "")
    return parse_location_lines(locations.filter(has_codes), *extra_columns)


def filter_by_known_parents(lines: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep lines whose parent is an ``id`` in ``parents``, with no fallback to the country."""
    parent_ids = parents.select(col("id").alias("is_part_of")).distinct()
    return skew_join(lines, parent_ids, "is_part_of", "semi").select(*lines.columns)


def build_city_actors(
    locations: DataFrame,
    parents: DataFrame,
    datasource_id: str,
    across_files: bool = False,
) -> DataFrame:
    """Build city actors with ``file_no`` from the first line with a known parent per file and code.

    With ``across_files``, codes are also deduplicated across files, preferring the first file.
    """
    lines = parse_city_lines(locations).select(
        "file_no", "line_id", "id", "name", "is_part_of"
    )
    valid_lines = filter_by_known_parents(lines, parents)
    if across_files:
        deduplicated = keep_first(valid_lines, ["id"], ["file_no", "line_id"])
    else:
        deduplicated = keep_first(valid_lines, ["id", "file_no"], ["line_id"])
    return deduplicated.select("file_no", "id", "name", "is_part_of").withColumns(
        {"type": lit("city"), "datasource_id": lit(datasource_id)}
    )


def get_country_codes(countries: DataFrame, sovereignty: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of each country or territory present in both lists."""
    country_ids = countries.select(col("country_code_alpha2").alias("id")).filter(
        col("id") != ""
    )
    return country_ids.intersect(sovereignty.select("country_code"))


def get_parent_codes(
    countries: DataFrame, sovereignty: DataFrame, subdivisions: DataFrame
) -> DataFrame:
    """Return every ``id`` in the raw lists that can be a city's parent. May contain duplicates."""
    return get_country_codes(countries, sovereignty).union(
        parse_subdivision_lines(subdivisions).select("id")
    )


def override_names(actors: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply name overrides (``id``, ``name``, ``new_name``) and add a ``changed`` flag.

    The old name is part of the join key, so an override stops applying once the source renames
    the place. ``overrides`` must be unique on id and name.
    """
    resolved_name = coalesce("new_name", "name")
    return (
        actors.join(overrides.select("id", "name", "new_name"), ["id", "name"], "left")
        .withColumns({"changed": resolved_name != col("name"), "name": resolved_name})
        .select(*actors.columns, "changed")
    )


def build_diacritic_overrides(locations: DataFrame) -> DataFrame:
    """Build overrides that restore cities' local spelling, using the first line per id and name."""
    overrides = parse_city_lines(locations).select(
        "id", "name", "file_no", "line_id", col("local_name").alias("new_name")
    )
    return keep_first(overrides.dropna(), ["id", "name"], ["file_no", "line_id"])


def filter_allowed_countries(
    df: DataFrame,
    column: str,
    country_codes: Sequence[str],
    known_countries: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``column`` is in ``country_codes`` or is an ``id`` in ``known_countries``."""
    allowlist = create_local_df(
        df.sparkSession, [(code,) for code in country_codes], f"{column} string"
    )
    if known_countries is not None:
        allowlist = allowlist.union(known_countries.select("id"))
    return df.join(allowlist, column, "semi").select(*df.columns)


def require_known_types(actors: DataFrame) -> DataFrame:
    """Add a lazy check that raises an error on evaluation if an actor has an unknown type."""
    error_message = format_string("Actor %s has the unknown type '%s'.", "id", "type")
    is_known = col("type").isin(*ACTOR_TYPES)
    validated_type = when(is_known, col("type")).otherwise(raise_error(error_message))
    return actors.withColumn("type", validated_type)
