"""Aggregate totals across the actor hierarchy. A parent's total already includes its children's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, try_divide, when

from carbonframe.operators import trees
from carbonframe.operators.joins import skew_join
from carbonframe.plans.hierarchy.structure import build_actor_tree, resolve_countries
from carbonframe.plans.series.timelines import (
    TOTAL_KEYS,
    current_context,
    current_totals,
)
from carbonframe.workspace import materialize

NUM_TOP_CITIES = 10

# Totals can only be summed or compared when they match on these columns.
_EDITION_KEY = ["year", "units", "datasource_id"]


def aggregate_bottom_up(totals: DataFrame, actors: DataFrame) -> DataFrame:
    """Return reported totals, filling missing ones with the sum of the nearest reporting descendants.

    Siblings are pre-aggregated, so only inner nodes take part in the rollup. An amount propagates
    up until it reaches an ancestor with its own total. Actors in or below a cycle are excluded.
    """
    edges = build_actor_tree(actors)
    acyclic_edges = edges.join(trees.walk_to_root(edges).filter("looped"), "id", "anti")
    reported = materialize(
        totals.join(acyclic_edges.withColumnRenamed("id", "actor_id"), "actor_id")
    )

    sibling_sums = reported.groupBy(
        trees.composite_node_key(_EDITION_KEY, "parent").alias("id")
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("reporters"))
    non_reporting = materialize(
        trees.build_ancestor_forest(edges, reported, _EDITION_KEY)
        .join(
            reported.select(
                trees.composite_node_key(_EDITION_KEY, "actor_id").alias("id")
            ),
            "id",
            "anti",
        )
        .join(sibling_sums, "id", "left")
    )
    summed = (
        trees.aggregate_subtrees(non_reporting, {"amount": F.sum, "reporters": F.sum})
        .dropna(subset="reporters")
        .select("id.*", "amount", "reporters")
        .withColumnRenamed("id", "actor_id")
        .select(*TOTAL_KEYS, "amount", lit("summed").alias("origin"), "reporters")
    )
    return summed.union(reported.select(*TOTAL_KEYS, "amount", lit("reported"), lit(1)))


def compute_child_coverage(totals: DataFrame, actors: DataFrame) -> DataFrame:
    """Compute the fraction of each actor's total covered by its direct children's totals."""
    edges = build_actor_tree(actors).filter(col("id") != col("parent"))
    parent = col("parent").alias("actor_id")
    child_counts = (
        edges.groupBy(parent)
        .agg(F.count("*").alias("children"))
        .join(actors.select(col("id").alias("actor_id")), "actor_id", "semi")
    )
    child_sums = (
        totals.join(edges.withColumnRenamed("id", "actor_id"), "actor_id")
        .groupBy(parent, *_EDITION_KEY)
        .agg(F.count("*").alias("reporting"), F.sum("amount").alias("children_amount"))
    )
    return (
        skew_join(
            totals.join(child_sums, list(TOTAL_KEYS), "left"), child_counts, "actor_id"
        )
        .select(*TOTAL_KEYS, "amount", "children", "reporting", "children_amount")
        .fillna(0, "reporting")
        .withColumn("coverage", try_divide("children_amount", "amount"))
    )


def with_territory_totals(totals: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each country's own total, the sum of its territories' totals, and the combined total."""
    is_country = col("type") == "country"
    is_territory = col("type") == "territory"
    sovereign_id = when(is_country, col("id")).otherwise(col("sovereign_code"))
    countries = actors.filter(is_country).select(col("id").alias("sovereign_id"))
    sovereign_lookup = (
        actors.filter(is_country | is_territory)
        .select(col("id").alias("actor_id"), "type", sovereign_id.alias("sovereign_id"))
        .join(countries, "sovereign_id", "semi")
    )
    return (
        totals.join(sovereign_lookup, "actor_id")
        .groupBy("sovereign_id", *_EDITION_KEY)
        .agg(
            F.sum(when(is_country, col("amount"))).alias("own_amount"),
            F.sum(when(is_territory, col("amount"))).alias("territory_amount"),
            count_if(is_territory).alias("territories"),
            F.sum("amount").alias("combined"),
        )
    )


def rank_top_cities(
    totals: DataFrame, actors: DataFrame, count: int = NUM_TOP_CITIES
) -> DataFrame:
    """Return the top-emitting cities per country and year, with their share of the all-city total.

    The sum is a separate aggregate so that the window only ranks, which lets Spark apply the
    top-N limit within each map task before the shuffle.
    """
    cities = (
        resolve_countries(actors, "name", "type")
        .filter((col("type") == "city") & col("country_id").isNotNull())
        .select(col("id").alias("actor_id"), "name", "country_id")
    )
    group_keys = ["country_id", *_EDITION_KEY]
    city_totals = materialize(totals.join(cities, "actor_id"))
    group_sums = city_totals.groupBy(*group_keys).agg(
        F.sum("amount").alias("all_cities")
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("amount"), "actor_id")
    )
    return (
        city_totals.withColumn("city_rank", rank)
        .filter(col("city_rank") <= count)
        .join(group_sums, group_keys)
        .withColumn("share", try_divide("amount", "all_cities"))
        .select(*group_keys, "city_rank", "actor_id", "name", "amount", "share")
    )


def downscale(annual_series: DataFrame, actors: DataFrame) -> DataFrame:
    """Estimate missing totals from the nearest reporting ancestor, in proportion to population."""
    actor_keys = ["id", "year"]
    donor_keys = ["ancestor_id", "year"]
    totals = current_totals(annual_series).withColumnRenamed("actor_id", "id")
    reporting = totals.select(*actor_keys, lit(True).alias("reports")).distinct()
    populations = materialize(
        current_context(annual_series, ["population"])
        .withColumnRenamed("actor_id", "id")
        .filter(col("population") > 0)
        .join(reporting, actor_keys, "left")
    )
    edges = build_actor_tree(actors)
    non_reporting = (
        populations.filter(col("reports").isNull()).drop("reports").join(edges, "id")
    )
    donors = populations.filter("reports").select(*actor_keys, "population")
    return (
        trees.find_nearest_marked_ancestor(edges, non_reporting, donors, ["year"])
        .join(donors.toDF(*donor_keys, "donor_population"), donor_keys)
        .join(totals.withColumnRenamed("id", "ancestor_id"), donor_keys)
        .select(
            col("id").alias("actor_id"),
            *_EDITION_KEY,
            col("ancestor_id").alias("donor_id"),
            "distance",
            (col("amount") * col("population") / col("donor_population")).alias(
                "estimate"
            ),
        )
    )
