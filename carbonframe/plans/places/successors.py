"""Reassign the facts of retired cities to the successor codes confirmed by editorial rulings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from carbonframe.operators import trees
from carbonframe.operators.dedupe import keep_last
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize

# Business key of each table, excluding the actor id. Used to detect conflicts after reassignment.
FIGURE_KEYS_BY_TABLE = {
    "emissions": ("year", "units", "datasource_id", "sector"),
    "annual_series": ("series", "year", "units", "datasource_id"),
    "targets": ("baseline_year", "target_year"),
}

MOVED, DROPPED, HELD = "moved", "dropped", "held"


def resolve_successors(
    rulings: DataFrame, actors: DataFrame, cities: DataFrame
) -> DataFrame:
    """Map each retired city's ``old_id`` to its successor ``new_id``, with ``links`` as hop count.

    A stored city is retired if its latest ruling is confirmed. Its successor is the first
    non-retired code in the chain of rulings, or null if that code is not an ``id`` in ``cities``.
    """
    stored_cities = actors.filter(col("type") == "city").select("id")
    edges = (
        keep_last(rulings, ["old_id"], ["decided_at", "ruling_id"])
        .filter(col("status") == "confirmed")
        .selectExpr("old_id AS id", "new_id AS parent", "new_id AS last_code")
        .join(stored_cities, "id", "semi")
    )
    paths = trees.walk_to_root(materialize(edges), {"last_code": trees.topmost})
    valid_ids = cities.select(col("id").alias("new_id"))
    return skew_join(
        paths, valid_ids, col("last_code") == col("new_id"), "left"
    ).select(col("id").alias("old_id"), "new_id", (col("steps") + 1).alias("links"))


def assign_row_actions(table_name: str, df: DataFrame, retired: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that belong to retired cities, with ``new_id`` and ``action``.

    If a successor and its predecessors share a business key, one actor keeps its rows, including
    all restatements. The successor has priority, then the nearest predecessor, then the lowest id.
    The other actors' rows are marked as dropped.
    """
    business_key = struct(*FIGURE_KEYS_BY_TABLE[table_name]).alias("figure")
    priority = struct("links", "actor_id")
    id_mapping = retired.withColumnRenamed("old_id", "actor_id")
    predecessors = id_mapping.dropna(subset="new_id")
    successors = predecessors.selectExpr(
        "new_id AS actor_id", "new_id", "0 AS links"
    ).distinct()
    candidates = df.join(predecessors.union(successors), "actor_id")
    winners = candidates.groupBy("new_id", business_key).agg(
        F.min(priority).alias("winner")
    )
    action = when(isnull("new_id"), HELD).when(priority == col("winner"), MOVED)
    affected = df.join(id_mapping, "actor_id").select("*", business_key)
    return skew_join(affected, winners, ["new_id", "figure"], "left").select(
        *df.columns, "new_id", action.otherwise(DROPPED).alias("action")
    )


def apply_reassignments(
    df: DataFrame, row_actions: DataFrame, retired: DataFrame
) -> DataFrame:
    """Reassign moved rows to their successor and remove dropped rows."""
    unaffected = df.join(retired, col("actor_id") == col("old_id"), "anti")
    retained = row_actions.filter(col("action") != DROPPED)
    reassigned = retained.withColumn("actor_id", coalesce("new_id", "actor_id"))
    return unaffected.union(reassigned.select(*df.columns))
