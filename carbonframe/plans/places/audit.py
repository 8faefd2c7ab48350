"""Data quality reports on rows dropped and conflicts masked when harmonizing raw place lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lag,
    lit,
    stack,
    struct,
    when,
)

from carbonframe.functions.places import parse_coordinates
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.operators.nearest import find_nearest_sites
from carbonframe.operators.trees import walk_to_root, assign_cycle_ids, topmost
from carbonframe.plans.places import harmonize
from carbonframe.workspace import materialize


def count_location_outcomes(locations: DataFrame, parents: DataFrame) -> DataFrame:
    """Count the kept and dropped location lines per country, broken down by drop reason."""
    parent_ids = parents.select(
        col("id").alias("is_part_of"), lit(True).alias("known")
    ).distinct()
    drop_reason = when(col("id").isNull(), "no_code").when(
        col("known").isNull(), "unknown_parent"
    )
    # Pre-aggregate duplicates so the windows process one row per code, file and drop reason.
    line_counts = (
        skew_join(
            harmonize.parse_location_lines(locations), parent_ids, "is_part_of", "left"
        )
        .withColumn("dropped", drop_reason)
        .groupBy("id", "dropped", "file_no", "country_code")
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_line"))
    )
    code_window = Window.partitionBy(coalesce("id", "country_code"), "dropped")
    previous_file = lag("file_no").over(code_window.orderBy("file_no", "first_line"))
    first_outcome = coalesce(
        "dropped",
        when(previous_file.isNull(), "kept")
        .when(previous_file < col("file_no"), "repeat_across_files")
        .otherwise("repeat_in_file"),
    )
    duplicate_outcome = coalesce("dropped", lit("repeat_in_file"))
    outcome_counts = stack(
        lit(2), "first_fate", lit(1).cast("bigint"), duplicate_outcome, col("lines") - 1
    )
    country_total = F.sum("line_count").over(Window.partitionBy("country_code"))
    return (
        line_counts.withColumn("first_fate", first_outcome)
        .select("country_code", outcome_counts.alias("fate", "lines"))
        .filter(col("lines") > 0)
        .groupBy("country_code", "fate")
        .agg(F.sum("lines").alias("line_count"))
        .withColumn("share", col("line_count") / country_total)
    )


def propose_parents(locations: DataFrame, parents: DataFrame) -> DataFrame:
    """Propose the nearest kept city's parent for each line of a city dropped for an unknown parent.

    Candidates are cities in the same country that have coordinates and a subdivision, with no
    distance limit. The proposal is null if there is no candidate or the line has no coordinates.
    """
    parent_ids = parents.select(
        col("id").alias("is_part_of"), lit(True).alias("known")
    ).distinct()
    lines = materialize(
        skew_join(
            harmonize.parse_city_lines(locations, "coordinates"),
            parent_ids,
            "is_part_of",
            "left",
        )
        .withColumn("position", parse_coordinates(col("coordinates")))
        .drop("name", "local_name", "coordinates")
    )
    valid_lines = lines.filter("known")
    candidates = (
        keep_first(valid_lines, ["id"], ["file_no", "line_id"])
        .dropna(subset=["subdiv", "position"])
        .select("country_code", "position.*", struct("id", "is_part_of").alias("site"))
    )
    orphans = materialize(
        skew_join(
            lines.filter(isnull("known")),
            valid_lines.select("id").distinct(),
            "id",
            "anti",
        )
    ).select("line_id", "id", "country_code", "position.*")
    geocoded_orphans = orphans.dropna(subset="north")
    nearest = find_nearest_sites(geocoded_orphans, candidates, "country_code")
    proposals = skew_join(
        geocoded_orphans, nearest, ["country_code", "north", "east"], "left"
    )
    return union_by_name([proposals, orphans.filter(isnull("north"))]).select(
        "line_id",
        "id",
        col("site.id").alias("neighbour_id"),
        col("site.is_part_of").alias("proposed_parent"),
        "metres",
    )


def find_conflicting_codes(subdivisions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the codes that have conflicting names or parents, or appear in multiple files."""
    subdivision_lines = harmonize.parse_subdivision_lines(subdivisions).selectExpr(
        "'subdivision' AS list_name",
        "id",
        "name",
        "is_part_of AS parent",
        "1 AS file_no",
    )
    city_lines = harmonize.parse_city_lines(locations).selectExpr(
        "'city' AS list_name", "id", "name", "subdiv AS parent", "file_no"
    )
    return (
        union_by_name([subdivision_lines, city_lines])
        .fillna("", ["name", "parent"])
        .groupBy("list_name", "id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("name").alias("names"),
            count_distinct("parent").alias("parents"),
            count_distinct("file_no").alias("files"),
        )
        .filter(greatest("names", "parents", "files") > 1)
    )


def find_broken_parent_chains(
    subdivisions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return subdivisions whose parent chain has a cycle or reaches no ``id`` in ``countries``.

    ``culprit_id`` is the row to fix: the smallest id in the cycle, or the top of the chain.
    """
    country_ids = countries.select(
        col("id").alias("parent"), lit(True).alias("in_country")
    )
    lines = harmonize.deduplicate_subdivisions(subdivisions)
    nodes = materialize(
        skew_join(
            lines.select("id", col("is_part_of").alias("parent")),
            country_ids,
            "parent",
            "left",
        )
    )
    chains = walk_to_root(
        nodes.withColumn("own_parent", col("parent")), {"in_country": topmost}
    )
    broken_chains = materialize(chains.filter(col("in_country").isNull()))
    orphans = broken_chains.filter(~col("looped")).select(
        "id", lit("no_country").alias("fault"), col("top").alias("culprit_id")
    )
    cyclic = assign_cycle_ids(
        broken_chains.filter("looped").select("id", col("own_parent").alias("parent"))
    )
    fault = when(col("on_loop"), "on_cycle").otherwise("below_cycle")
    return orphans.union(cyclic.select("id", fault, "loop_id"))
