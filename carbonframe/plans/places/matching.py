"""Entity resolution for cities listed under multiple codes, matching on name and parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from carbonframe.functions.text import normalize_name
from carbonframe.operators.components import connected_components
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join
from carbonframe.operators.similarity import fuzzy_join_names, build_one_edit_edges
from carbonframe.plans.places.harmonize import parse_city_lines
from carbonframe.workspace import materialize

_BLOCK_NAME_KEY = ["block", "name"]


def find_duplicate_clusters(actors: DataFrame) -> DataFrame:
    """Cluster cities that share a parent and are connected by names within edit distance 1.

    Cities with identical names are first aggregated into one node, so that thousands of
    duplicates cost no more to match than a single name.
    """
    cities = _select_match_keys(actors.filter(col("type") == "city")).dropna(
        subset="block"
    )
    name_nodes = materialize(
        cities.groupBy(*_BLOCK_NAME_KEY).agg(
            F.min("id").alias("id"), count("*").alias("cities")
        )
    )
    clustered = name_nodes.join(
        connected_components(build_one_edit_edges(name_nodes)), "id", "left"
    ).select(
        *_BLOCK_NAME_KEY, "cities", coalesce("component", "id").alias("cluster_id")
    )
    cluster_sizes = (
        clustered.groupBy("cluster_id")
        .agg(F.sum("cities").alias("cluster_size"))
        .filter(col("cluster_size") > 1)
    )
    return cities.join(
        skew_join(clustered, cluster_sizes, "cluster_id"), _BLOCK_NAME_KEY
    ).select("id", col("block").alias("is_part_of"), "cluster_id", "cluster_size")


def propose_successors(actors: DataFrame, locations: DataFrame) -> DataFrame:
    """Match each stored city missing from the location list to the most similarly named new city.

    Candidates must have the same parent and a name within edit distance 2.
    """
    lines = parse_city_lines(locations).select(
        "id", "file_no", "line_id", "name", "is_part_of"
    )
    incoming = _select_match_keys(
        keep_first(lines, ["id"], ["file_no", "line_id"]).fillna("", "name")
    )
    existing = _select_match_keys(actors, "type")
    unmatched = materialize(
        existing.join(incoming.toDF("id", "new_block", "new_name"), "id", "full")
        .filter(
            col("type").isNull() | ((col("type") == "city") & col("new_block").isNull())
        )
        .select(
            "id",
            coalesce("block", "new_block").alias("block"),
            coalesce("name", "new_name").alias("name"),
            col("type").isNull().alias("is_new"),
        )
    )
    removed_cities = unmatched.filter(~col("is_new"))
    new_names = (
        unmatched.filter("is_new")
        .groupBy(*_BLOCK_NAME_KEY)
        .agg(F.min("id").alias("new_id"), count("*").alias("codes"))
    )
    matches = (
        fuzzy_join_names(removed_cities, new_names)
        .join(
            new_names.withColumnRenamed("name", "right_name"), ["block", "right_name"]
        )
        .select("block", col("left_name").alias("name"), "edits", "new_id", "codes")
    )
    best_matches = keep_first(
        matches, _BLOCK_NAME_KEY, ["edits", "new_id"], candidates=F.sum("codes")
    )
    return skew_join(removed_cities, best_matches, _BLOCK_NAME_KEY, "left").select(
        col("id").alias("old_id"),
        "new_id",
        "edits",
        coalesce("candidates", lit(0)).alias("candidates"),
    )


def _select_match_keys(places: DataFrame, *extra_columns: str) -> DataFrame:
    blocking_key = col("is_part_of").alias("block")
    name = normalize_name(col("name")).alias("name")
    return places.select("id", blocking_key, name, *extra_columns)
