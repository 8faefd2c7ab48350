"""Transformations on the place hierarchy defined by ``is_part_of``.

The stored table is edited by hand, so every function here handles cycles and missing parents.
Containment is never inferred from id prefixes or from sovereignty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    substring,
    when,
    zeroifnull,
)

from carbonframe.functions.text import matching_labels, to_sorted_csv
from carbonframe.operators import trees
from carbonframe.operators.dependencies import resolve_dependencies
from carbonframe.operators.joins import union_by_name
from carbonframe.operators.ordering import MAX_WINDOW_ROWS, preceding_max
from carbonframe.schemas import (
    LOCAL_TYPES,
    NATIONAL_TYPES,
    PLANET_ID,
    SUBDIVISION_TYPES,
)
from carbonframe.workspace import materialize, materialize_with_metrics

PATH_SEPARATOR = " > "

# Valid parent types for each actor type. A planet has no parent.
ALLOWED_PARENTS = {
    "country": ("planet",),
    "territory": ("planet",),
    "adm1": NATIONAL_TYPES,
    "adm2": SUBDIVISION_TYPES,
    "city": (*NATIONAL_TYPES, *SUBDIVISION_TYPES),
}


def build_actor_tree(actors: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the actors as an adjacency list of ``id`` and ``parent``."""
    return actors.select("id", col("is_part_of").alias("parent"), *extra_cols)


def build_national_trees(actors: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like :func:`build_actor_tree`, but every country and territory is a root."""
    parent = when(~is_national(), col("is_part_of"))
    return actors.select("id", parent.alias("parent"), *extra_cols)


def is_national() -> Column:
    return col("type").isin(*NATIONAL_TYPES)


def actor_dependency_ids() -> Column:
    """Return the array of actor ids to insert before this actor, ignoring self-references."""
    return array_remove(array("is_part_of", "sovereign_code"), col("id"))


def resolve_countries(actors: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the nearest country or territory at or above each actor and the ``depth`` below it.

    ``country_id`` is null if the path hits a missing parent or a cycle first.
    """
    country = when(is_national(), col("id")).alias("country_id")
    walks = trees.walk_to_root(
        build_national_trees(actors, country, *extra_cols), {"country_id": coalesce}
    )
    return walks.select("id", "country_id", col("steps").alias("depth"), *extra_cols)


def paths(actors: DataFrame) -> DataFrame:
    """Return each actor's root, depth, country, first-level subdivision and readable path.

    Countries and territories without a parent are treated as children of the planet.
    """
    parent = coalesce("is_part_of", when(is_national(), PLANET_ID))
    nodes = actors.select(
        "id",
        parent.alias("parent"),
        when(is_national(), col("id")).alias("country_id"),
        when(col("type") == "adm1", col("id")).alias("adm1_id"),
        col("name").alias("path"),
    )
    folds = {
        "country_id": coalesce,
        "adm1_id": coalesce,
        "path": lambda lower, upper: concat_ws(PATH_SEPARATOR, upper, lower),
    }
    return trees.walk_to_root(nodes, folds).select(
        "id", col("top").alias("root_id"), col("steps").alias("depth"), *folds
    )


def get_descendants(actors: DataFrame, place_id: str) -> DataFrame:
    """Return the descendants of ``place_id``, with their distance and its child on their path."""
    is_place = col("id") == place_id
    # Excluding the place makes walks stop just below it; ``exit`` holds the last node's parent.
    nodes = build_actor_tree(
        actors.filter(~is_place), "name", "type", col("is_part_of").alias("exit")
    )
    return (
        trees.walk_to_root(nodes, {"exit": trees.topmost})
        .filter(col("exit") == place_id)
        .join(actors.filter(is_place).select(col("id").alias("exit")), "exit", "semi")
        .withColumns({"distance": col("steps") + 1, "branch_id": col("top")})
        .select("id", "name", "type", "distance", "branch_id")
    )


def count_descendants(
    actors: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return each actor's subtree height and counts of children, subdivisions and cities below it.

    Each cycle is first split into the trees rooted at its members. Every member is then assigned
    the totals of all those trees, since the actors on a cycle contain each other.
    ``max_window_rows`` limits the number of cycle members per window partition and does not affect
    the result.
    """
    categories = {"subdivisions": SUBDIVISION_TYPES, "cities": ("city",)}
    indicators = {
        name: col("type").isin(*types).cast("bigint")
        for name, types in categories.items()
    }
    nodes = build_actor_tree(actors, "type", "is_part_of")
    not_in_cycle = col("loop_id").isNull()
    forest = nodes.join(trees.find_cycle_members(nodes), "id", "left").withColumns(
        {**indicators, "parent": when(not_in_cycle, col("parent"))}
    )
    subtrees = trees.aggregate_subtrees(forest, dict.fromkeys(categories, F.sum))
    cycle_members = materialize(subtrees.filter(~not_in_cycle))
    child_counts = (
        nodes.filter(col("parent") != col("id"))
        .groupBy(col("parent").alias("id"))
        .agg(count("*").alias("children"))
    )
    descendant_counts = (
        (col(name) - indicators[name]).alias(name) for name in categories
    )
    return (
        union_by_name(
            [
                subtrees.filter(not_in_cycle),
                _aggregate_over_cycles(
                    cycle_members, list(categories), max_window_rows
                ),
            ]
        )
        .join(child_counts, "id", "left")
        .select(
            "id", zeroifnull("children").alias("children"), *descendant_counts, "height"
        )
    )


def assign_load_waves(actors: DataFrame) -> DataFrame:
    """Return the wave in which each actor can be inserted, or the reason it is blocked."""
    nodes = actors.select(
        "id", actor_dependency_ids().alias("needs"), lit(False).alias("blocked")
    )
    blocked_by = when(col("blocked"), "unknown").when(col("wave").isNull(), "loop")
    return resolve_dependencies(nodes).select(
        "id", "wave", blocked_by.alias("blocked_by")
    )


def count_territories_per_sovereign(actors: DataFrame) -> DataFrame:
    """Return each sovereign's territories and the number of local places inside them."""
    territories, is_nested = _build_territory_forest(actors)
    ownership = territories.select("id", "sovereign_id")
    if is_nested:
        ownership = trees.propagate_to_descendants(
            territories, ownership, ["sovereign_id"]
        )
    place_counts = (
        ownership.join(territories.select("id", "places"), "id")
        .groupBy("sovereign_id")
        .agg(F.sum("places").alias("places"))
    )
    territory_summary = territories.groupBy("sovereign_id").agg(
        count("*").alias("territories"),
        to_sorted_csv(collect_list("id")).alias("territory_ids"),
    )
    return (
        actors.select(
            col("id").alias("sovereign_id"), col("name").alias("sovereign_name")
        )
        .join(territory_summary, "sovereign_id")
        .join(place_counts, "sovereign_id")
    )


def find_level_violations(actors: DataFrame) -> DataFrame:
    """Return one row per actor and violated hierarchy rule, even where its keys are valid."""
    actor_type = col("type")
    parent = col("is_part_of")
    parent_type = col("parent_type")
    is_local = actor_type.isin(*LOCAL_TYPES)
    type_checks = (
        when(actor_type == child_type, parent_type.isin(*allowed))
        for child_type, allowed in ALLOWED_PARENTS.items()
    )
    rules = {
        "no_parent": is_local & parent.isNull(),
        "unknown_parent": parent.isNotNull() & parent_type.isNull(),
        "parent_type": parent_type.isNotNull() & ~coalesce(*type_checks, lit(False)),
        "other_country": is_local & (substring("id", 1, 2) != substring(parent, 1, 2)),
        "own_parent": parent == col("id"),
    }
    parents = actors.select(
        col("id").alias("is_part_of"), actor_type.alias("parent_type")
    )
    parent_violations = actors.join(parents, "is_part_of", "left").select(
        "id",
        "type",
        explode(matching_labels(rules)).alias("rule"),
        parent.alias("value"),
    )
    countries = actors.filter(actor_type == "country").select(
        col("id").alias("sovereign_code"), lit(True).alias("is_country")
    )
    sovereign_violations = (
        actors.filter(col("sovereign_code").isNotNull())
        .join(countries, "sovereign_code", "left")
        .filter((actor_type != "territory") | col("is_country").isNull())
        .select("id", "type", lit("sovereign"), "sovereign_code")
    )
    return parent_violations.union(sovereign_violations)


def _aggregate_over_cycles(
    members: DataFrame, count_cols: list[str], arc_length: int
) -> DataFrame:
    """Aggregate the ``count_cols`` and ``height`` of each member's subtree over its whole cycle.

    Each cycle is partitioned into arcs. A member's result combines a window over its own arc with
    a pre-aggregated summary of all other arcs.
    """
    acyclic_parent = when(col("id") != col("loop_id"), col("is_part_of"))
    steps = col("steps")
    arc_keys = ["loop_id", "arc"]
    sum_cols = [*count_cols, "length"]
    with_arcs = materialize(
        trees.walk_to_root(members.withColumn("parent", acyclic_parent)).withColumns(
            {
                "arc": floor(steps / arc_length),
                "reach": col("height") + steps,
                "length": lit(1),
            }
        )
    )
    reach = col("reach")
    cycle_window = Window.partitionBy("loop_id")
    arc_window = Window.partitionBy(*arc_keys)
    arc_summaries = (
        with_arcs.groupBy(*arc_keys)
        .agg(
            F.max(reach).alias("reach"), *(F.sum(name).alias(name) for name in sum_cols)
        )
        .select(
            *arc_keys,
            preceding_max(reach, cycle_window.orderBy(desc("arc"))).alias(
                "reach_below"
            ),
            preceding_max(reach, cycle_window.orderBy("arc")).alias("reach_above"),
            *(F.sum(name).over(cycle_window).alias(name) for name in sum_cols),
        )
    )
    # ``steps`` is the distance to the cycle's smallest id. Members with more steps reach the
    # current one directly, while those with fewer wrap around the cycle.
    direct_reach = greatest(
        F.max(reach).over(arc_window.orderBy(steps.desc())), "reach_below"
    )
    wrapped_reach = greatest(
        preceding_max(reach, arc_window.orderBy(steps)), "reach_above"
    )
    height = greatest(direct_reach, wrapped_reach + col("length")) - steps
    return (
        with_arcs.drop(*sum_cols)
        .join(arc_summaries, arc_keys)
        .withColumn("height", height.cast("int"))
    )


def _build_territory_forest(actors: DataFrame) -> tuple[DataFrame, bool]:
    """Return the territories and whether any is nested inside another (its ``parent``).

    Each row has a ``sovereign_id`` and the number of local ``places`` whose nearest territory it is.
    """
    is_territory = col("type") == "territory"
    nodes = actors.select(
        "id",
        "type",
        when(~is_territory, col("is_part_of")).alias("parent"),
        when(is_territory, col("id")).alias("territory_id"),
    )
    with_territory = trees.walk_to_root(nodes, {"territory_id": trees.topmost}).dropna(
        subset="territory_id"
    )
    place_counts = with_territory.groupBy(col("territory_id").alias("id")).agg(
        count_if(col("type").isin(*LOCAL_TYPES)).alias("places")
    )
    parent_territories = with_territory.select(
        col("id").alias("is_part_of"), col("territory_id").alias("parent")
    )
    territories, metrics = materialize_with_metrics(
        actors.filter(is_territory)
        .join(place_counts, "id")
        .join(parent_territories, "is_part_of", "left")
        .select("id", "parent", col("sovereign_code").alias("sovereign_id"), "places"),
        nested=count("parent"),
    )
    return territories, metrics["nested"] > 0
