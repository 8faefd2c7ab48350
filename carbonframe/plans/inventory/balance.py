"""Reconcile a source's figures with the smallest possible adjustments.

For each year, unit and source, the result satisfies two constraints:

1. an actor's leaf sectors, excluding land use, sum to its total;
2. the totals of an actor's nearest descendants with figures, skipping levels without any, sum to
   at most its own total. This applies to totals only: within a single sector, the descendants may
   still exceed the actor.

The objective is the sum of ``(balanced - reported)**2 / abs(reported)``, the chi-square distance
of Deming and Stephan (1940). It adjusts figures in proportion to their magnitude, so a village
does not absorb a country's error, and no total is pushed below zero to fit its parent. If an actor
has sectors but no total, their sum is used as the total. A total of zero is treated as missing and
may take any value. A sector is clamped at zero rather than changing sign, unless removals alone
would have to sum to a positive total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from carbonframe.operators import trees
from carbonframe.operators.balancing import balance_forest
from carbonframe.plans.hierarchy.structure import build_actor_tree
from carbonframe.plans.inventory.figures import FIGURE_KEY, INVENTORY_KEY
from carbonframe.workspace import materialize

# Tolerance for a missing value, large enough that reported figures are fixed by comparison.
MISSING_VALUE_TOLERANCE = 1e30


def balance_figures(
    sector_figures: DataFrame, totals: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return every figure in the reconciliation with its ``reported`` and ``balanced`` value.

    ``sector_figures`` holds the current leaf-sector figures, excluding land use. Totals have a null
    ``sector`` in the result.
    """
    inventories = materialize(
        _collect_sector_figures(sector_figures), compression="zstd"
    )
    group_keys = ["year", "units", "datasource_id"]
    edges = materialize(_get_acyclic_edges(actors))
    nodes = materialize(
        _estimate_inventory_totals(inventories, totals).join(edges, "id", "left")
    )
    with_ancestors = trees.find_nearest_marked_ancestor(edges, nodes, nodes, group_keys)
    forests = with_ancestors.withColumn("parent", col("ancestor_id")).select(
        *nodes.columns
    )
    balanced = balance_forest(materialize(forests), group_keys).withColumnRenamed(
        "id", "actor_id"
    )

    total = struct(
        lit(None).cast("string").alias("sector"), col("total").alias("reported")
    )
    figures = concat(array(total), coalesce("figures", array()))
    balanced_value = when(col("place") == 0, col("balanced")).otherwise(
        _balanced_sector_value()
    )
    return (
        balanced.join(inventories, list(INVENTORY_KEY), "left")
        .select("*", posexplode(figures).alias("place", "figure"))
        .select("*", "figure.*")
        .select(*FIGURE_KEY, "reported", balanced_value.alias("balanced"))
        .withColumn("adjustment", col("balanced") - col("reported"))
    )


def _balanced_sector_value() -> Column:
    """Allocate the ``balanced`` total to a sector by proportional adjustment, clamped at zero."""
    total = col("balanced")
    reported = col("reported")
    net_sum = col("sector_sum")
    abs_sum = col("sector_size")
    emitted = col("emitted")
    removed = col("removed")
    scaled_emitted = greatest(
        emitted * (1 + try_divide(total - net_sum, abs_sum)), total, lit(0.0)
    )
    new_emitted = when(emitted > 0, scaled_emitted).otherwise(0.0)
    return (
        when(abs_sum == 0, total / col("sectors"))
        .when(reported > 0, reported * try_divide(new_emitted, emitted))
        .when(reported < 0, reported * try_divide(new_emitted - total, removed))
        .otherwise(0.0)
    )


def _collect_sector_figures(sector_figures: DataFrame) -> DataFrame:
    """Return one row per inventory with its sums and ``figures`` (at most one per leaf sector)."""
    figures = sector_figures.select(*FIGURE_KEY, col("emissions").alias("reported"))
    return figures.groupBy(*INVENTORY_KEY).agg(
        F.sum("reported").alias("sector_sum"),
        F.sum(F.abs("reported")).alias("sector_size"),
        F.sum(greatest("reported", lit(0.0))).alias("emitted"),
        F.sum(greatest(-col("reported"), lit(0.0))).alias("removed"),
        count("*").alias("sectors"),
        collect_list(struct("sector", "reported")).alias("figures"),
    )


def _estimate_inventory_totals(sector_sums: DataFrame, totals: DataFrame) -> DataFrame:
    """Estimate each inventory's optimal total in isolation and its tolerance (``leeway``)."""
    reported_total = when(col("total") != 0, col("total"))
    sector_sum = col("sector_sum")
    total_tolerance = F.abs(reported_total)
    sector_tolerance = when(col("sector_size") > 0, col("sector_size"))
    sector_weight = total_tolerance / (total_tolerance + sector_tolerance)
    estimate = coalesce(
        reported_total + sector_weight * (sector_sum - reported_total),
        reported_total,
        sector_sum,
        lit(0.0),
    )
    tolerance = coalesce(
        sector_weight * sector_tolerance,
        total_tolerance,
        sector_tolerance,
        lit(MISSING_VALUE_TOLERANCE),
    )
    return (
        totals.select(*INVENTORY_KEY, col("amount").alias("total"))
        .join(sector_sums, list(INVENTORY_KEY), "full")
        .select(
            *INVENTORY_KEY,
            "total",
            estimate.alias("estimate"),
            tolerance.alias("leeway"),
        )
        .withColumnRenamed("actor_id", "id")
    )


def _get_acyclic_edges(actors: DataFrame) -> DataFrame:
    """Remove the edges on cycles, since places that contain each other can't both be larger."""
    edges = build_actor_tree(actors)
    parent = when(col("loop_id").isNull(), col("parent")).alias("parent")
    return edges.join(trees.find_cycle_members(edges), "id", "left").select(
        "id", parent
    )
