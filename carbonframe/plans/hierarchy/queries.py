"""Place hierarchy queries that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonframe.operators import trees
from carbonframe.plans import defaults
from carbonframe.plans.hierarchy import structure
from carbonframe.sources.tables import read_table
from carbonframe.workspace import publish


def actor_ancestors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair every actor with itself and each of its ancestors. Writes the ``ancestors`` table."""
    pairs = trees.build_ancestor_table(
        structure.build_actor_tree(read_table(spark, data_dir, "actor"))
    )
    return publish(output_dir, ancestors=pairs)["ancestors"]


def actor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy into each actor's root, country, first-level subdivision and path."""
    return structure.paths(read_table(spark, data_dir, "actor"))


def actors_under_place(
    spark: SparkSession, data_dir: str, place: str = defaults.PLACE_ID
) -> DataFrame:
    """List all subdivisions and cities inside one place, at any depth."""
    return structure.get_descendants(read_table(spark, data_dir, "actor"), place)


def descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendant subdivisions and cities of every actor."""
    return structure.count_descendants(read_table(spark, data_dir, "actor"))


def actor_load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actors into waves that can each be bulk inserted without violating a foreign key."""
    return structure.assign_load_waves(read_table(spark, data_dir, "actor"))


def territories_per_sovereign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sovereign's territories and the places inside them."""
    return structure.count_territories_per_sovereign(
        read_table(spark, data_dir, "actor")
    )


def hierarchy_level_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors that violate the hierarchy rules, such as a city inside a city."""
    return structure.find_level_violations(read_table(spark, data_dir, "actor"))
