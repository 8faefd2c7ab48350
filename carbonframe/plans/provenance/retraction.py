"""Retract a source, cascading to every row that would otherwise be orphaned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from carbonframe.operators.dependencies import resolve_dependencies
from carbonframe.plans.hierarchy.structure import actor_dependency_ids
from carbonframe.workspace import broadcast_if_small


def mark_retracted(
    tables: Mapping[str, DataFrame], source: str
) -> dict[str, DataFrame]:
    """Add a ``cause`` column to the ``actor`` and fact tables, stating why each row is removed.

    The cause is ``source`` if the row references the source, ``actor`` if it depends directly or
    transitively on a removed actor, and null if the row is retained.
    """
    references_source = col("datasource_id").eqNullSafe(source)
    nodes = tables["actor"].select(
        "id", actor_dependency_ids().alias("needs"), references_source.alias("blocked")
    )
    removed_actors = broadcast_if_small(
        resolve_dependencies(nodes, unknown_blocks=False)
        .filter("blocked")
        .select(col("id").alias("removed_actor"))
    )
    cause = when(references_source, "source").when(
        col("removed_actor").isNotNull(), "actor"
    )

    def with_cause(name: str, df: DataFrame) -> DataFrame:
        join_key = col("id" if name == "actor" else "actor_id")
        joined = df.join(removed_actors, join_key == col("removed_actor"), "left")
        return joined.select(*df.columns, cause.alias("cause"))

    return {name: with_cause(name, df) for name, df in tables.items()}
