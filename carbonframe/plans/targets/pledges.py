"""Validate reduction targets, resolve their inheritance and aggregate the pledged reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from carbonframe.functions.text import matching_labels
from carbonframe.operators import trees
from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS, keep_last
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.plans.hierarchy.structure import (
    build_actor_tree,
    resolve_countries,
    build_national_trees,
)
from carbonframe.plans.series.timelines import filter_finite_series
from carbonframe.plans.targets.tracking import (
    has_valid_span,
    is_valid_reduction,
    join_baselines,
)
from carbonframe.schemas import TOTALS
from carbonframe.workspace import materialize

_TARGET_KEYS = ("actor_id", "baseline_year", "target_year")


def get_latest_valid_targets(targets: DataFrame) -> DataFrame:
    """Return the most recently loaded valid reduction target per actor and target year."""
    valid_targets = targets.filter(is_valid_reduction()).select(
        *_TARGET_KEYS, *LOAD_ORDER_COLUMNS, "target_value"
    )
    return keep_last(valid_targets, ["actor_id", "target_year"])


def find_implausible_targets(targets: DataFrame, annual_series: DataFrame) -> DataFrame:
    """Return one row per target and violated rule: invalid, untrackable, superseded or backsliding."""
    latest = keep_last(
        targets.select(*_TARGET_KEYS, *LOAD_ORDER_COLUMNS, "target_value"), _TARGET_KEYS
    )
    valid_value = when(is_valid_reduction() & has_valid_span(), col("target_value"))
    # Targets are already deduplicated, so each window partition has one row per target year.
    cumulative_window = Window.partitionBy("actor_id", "baseline_year").orderBy(
        "target_year"
    )
    latest_flags = latest.select(
        "id",
        lit(True).alias("is_latest"),
        (valid_value < F.max(valid_value).over(cumulative_window)).alias("backslides"),
    )
    reported_years = (
        filter_finite_series(annual_series, TOTALS.name)
        .select(
            "actor_id",
            col("year").alias("baseline_year"),
            lit(True).alias("has_baseline"),
        )
        .distinct()
    )
    rules = {
        "value_range": ~is_valid_reduction(),
        "year_span": ~has_valid_span(),
        "no_baseline": col("has_baseline").isNull(),
        "superseded": col("is_latest").isNull(),
        "backslide": col("backslides"),
    }
    return (
        skew_join(targets, reported_years, ["actor_id", "baseline_year"], "left")
        .join(latest_flags, "id", "left")
        .withColumn("rule", explode(matching_labels(rules)))
        .select(col("id").alias("target_id"), "actor_id", "rule")
    )


def resolve_inherited_targets(targets: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each actor's own target per target year, falling back to its nearest ancestor's.

    Inheritance is resolved for inner nodes first, so each actor only needs a join to its parent.
    """
    edges = build_actor_tree(actors)
    latest_targets = get_latest_valid_targets(targets).select(
        col("actor_id").alias("holder_id"),
        "target_year",
        col("id").alias("target_id"),
        "baseline_year",
        "target_value",
    )
    own_targets = materialize(
        edges.select("id").join(latest_targets, col("id") == col("holder_id"))
    )
    parent_targets = (
        trees.propagate_to_descendants(
            trees.get_inner_nodes(edges), own_targets, ["target_year"]
        )
        .withColumn("distance", col("distance") + 1)
        .withColumnRenamed("id", "parent")
    )
    inherited = edges.join(parent_targets, "parent").join(
        own_targets, ["id", "target_year"], "anti"
    )
    return union_by_name(
        [own_targets.withColumn("distance", lit(0)), inherited]
    ).select(
        col("id").alias("actor_id"),
        "target_year",
        "holder_id",
        "distance",
        "target_id",
        "baseline_year",
        "target_value",
    )


def aggregate_reductions_by_country(
    targets: DataFrame, totals: DataFrame, actors: DataFrame
) -> DataFrame:
    """Sum the pledged subnational reductions per country, alongside the national reduction.

    An actor with a pledging subnational ancestor is ``nested`` and excluded from the sum to avoid
    double counting, as its emissions are part of that ancestor's.
    """
    group_keys = ["target_year", "units", "datasource_id"]
    edges = build_national_trees(actors)
    actor_countries = resolve_countries(actors, "is_part_of").dropna(
        subset="country_id"
    )
    reductions = materialize(
        join_baselines(get_latest_valid_targets(targets), totals)
        .select(
            col("actor_id").alias("id"),
            *group_keys,
            (col("baseline") * col("target_value") / 100).alias("cut"),
        )
        .join(actor_countries, "id")
    )
    is_country = col("depth") == 0
    subnational = reductions.filter(~is_country).withColumnRenamed(
        "is_part_of", "parent"
    )
    classified = union_by_name(
        [
            reductions.filter(is_country),
            trees.find_nearest_marked_ancestor(
                edges, subnational, subnational, group_keys
            ),
        ]
    )
    is_nested = col("ancestor_id").isNotNull()
    is_counted = ~is_country & ~is_nested
    return classified.groupBy("country_id", *group_keys).agg(
        F.sum(when(is_country, col("cut"))).alias("national_cut"),
        F.sum(when(is_counted, col("cut")).otherwise(0.0)).alias("subnational_cut"),
        count_if(is_counted).alias("counted"),
        count_if(is_nested).alias("nested"),
    )
