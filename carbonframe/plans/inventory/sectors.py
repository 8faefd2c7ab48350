"""Aggregate emissions over the sector tree.

Sources report subtotals alongside their child sectors, so only leaf sectors are summed to avoid
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    md5,
    rank,
    row_number,
    struct,
    to_json,
    try_divide,
    when,
)

from carbonframe.operators import trees
from carbonframe.operators.joins import skew_join
from carbonframe.plans.inventory.figures import (
    INVENTORY_KEY,
    get_current_figures_by_inventory,
    get_current_figures,
)
from carbonframe.schemas import AUDIT_COLUMNS, TOTALS
from carbonframe.workspace import broadcast_if_small

# Root sector for land use, land-use change and forestry (LULUCF).
LAND_SECTOR = "LAND"

# Maximum difference between a reported total and its sector sum, as a fraction of the total.
RECONCILIATION_TOLERANCE = 0.01


def build_sector_tree(sectors: DataFrame) -> DataFrame:
    return sectors.select("id", col("parent_id").alias("parent"))


def get_leaf_sectors(sectors: DataFrame) -> DataFrame:
    """Return the ids of sectors with no children, in a ``sector`` column."""
    return trees.get_leaf_nodes(build_sector_tree(sectors)).select(
        col("id").alias("sector")
    )


def get_current_leaf_figures(emissions: DataFrame, sectors: DataFrame) -> DataFrame:
    leaves = broadcast_if_small(get_leaf_sectors(sectors))
    return get_current_figures(skew_join(emissions, leaves, "sector", "semi"))


def roll_up_sectors(emissions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sum the leaf figures under each sector, alongside that sector's ``reported`` figure."""
    leaves = get_leaf_sectors(sectors).withColumn("is_leaf", lit(True))
    is_self = col("distance") == 0
    # Map each leaf to itself and all of its ancestors, and each non-leaf only to itself.
    rollup_mapping = broadcast_if_small(
        trees.build_ancestor_table(build_sector_tree(sectors))
        .withColumnRenamed("id", "sector")
        .join(leaves, "sector", "left")
        .filter(col("is_leaf") | is_self)
    )
    max_depth = rollup_mapping.agg(F.max("distance")).first()[0] or 0
    return (
        # Shuffle the figures before the join fans them out to one row per ancestor.
        get_current_figures_by_inventory(emissions, copies=max_depth + 1)
        .join(rollup_mapping, "sector")
        .groupBy(*INVENTORY_KEY, col("ancestor_id").alias("sector"))
        .agg(
            F.sum(when(col("is_leaf"), col("emissions"))).alias("emissions"),
            count("is_leaf").alias("leaves"),
            F.max(when(is_self, col("emissions"))).alias("reported"),
        )
        .filter(col("leaves") > 0)
    )


def flag_land_use_sectors(sectors: DataFrame) -> DataFrame:
    """Return each leaf ``sector``, with ``is_land`` true at or below the land-use sector."""
    # Stop the traversal at the land-use sector so a cycle above it cannot affect the flag.
    parent = when(col("id") != LAND_SECTOR, col("parent"))
    return (
        trees.walk_to_root(build_sector_tree(sectors).withColumn("parent", parent))
        .select(
            col("id").alias("sector"),
            col("top").eqNullSafe(LAND_SECTOR).alias("is_land"),
        )
        .join(get_leaf_sectors(sectors), "sector", "semi")
    )


def classify_land_use(emissions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return the current leaf figures with an ``is_land`` flag for land-use sectors."""
    leaves = broadcast_if_small(flag_land_use_sectors(sectors))
    return get_current_figures_by_inventory(emissions).join(leaves, "sector")


def split_land_use(classified_figures: DataFrame) -> DataFrame:
    """Compute each inventory's non-land, land-use and overall sums, and its ``as_of`` timestamp."""
    return classified_figures.groupBy(*INVENTORY_KEY).agg(
        F.sum(when(~col("is_land"), col("emissions"))).alias("excluding_land"),
        F.sum(when(col("is_land"), col("emissions"))).alias("land_use"),
        F.sum("emissions").alias("including_land"),
        count("*").alias("leaves"),
        F.max("created_at").alias("as_of"),
    )


def to_totals_table(land_use_split: DataFrame) -> DataFrame:
    """Convert :func:`split_land_use` output to the schema for totals excluding land use.

    Ids and audit timestamps are derived from the figures, so they are stable across reruns.
    """
    return (
        land_use_split.dropna(subset="excluding_land")
        .withColumns(
            {
                "id": md5(to_json(struct(*INVENTORY_KEY))),
                "emissions": col("excluding_land"),
                **dict.fromkeys(AUDIT_COLUMNS, col("as_of")),
            }
        )
        .select(*TOTALS.columns)
    )


def reconcile_totals(totals: DataFrame, land_use_split: DataFrame) -> DataFrame:
    """Compare current totals with each inventory's sector sum and add a reconciliation status."""
    reported = col("reported")
    computed = col("computed")
    status = (
        when(reported.isNull(), "no_total")
        .when(computed.isNull(), "no_sectors")
        .when(
            F.abs(reported - computed) <= RECONCILIATION_TOLERANCE * F.abs(reported),
            "agrees",
        )
        .otherwise("differs")
    )
    sector_sums = land_use_split.select(
        *INVENTORY_KEY, col("excluding_land").alias("computed")
    )
    return (
        totals.select(*INVENTORY_KEY, col("amount").alias("reported"))
        .join(sector_sums.filter(computed.isNotNull()), list(INVENTORY_KEY), "full")
        .withColumn("status", status)
    )


def rank_sectors(leaf_figures: DataFrame) -> DataFrame:
    """Rank the sectors of each actor's latest inventory by magnitude, with their cumulative share.

    Removals are ranked by absolute value too. Each window partition holds one row per year and
    leaf sector.
    """
    partition_columns = ("actor_id", "units", "datasource_id")
    magnitude = F.abs("emissions")
    window = Window.partitionBy(*partition_columns)
    rank_window = window.orderBy(magnitude.desc(), "sector")
    running_total, total = (
        F.sum(magnitude).over(
            rank_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return (
        leaf_figures.withColumn("recency", rank().over(window.orderBy(desc("year"))))
        .filter(col("recency") == 1)
        .select(
            *partition_columns,
            "sector",
            "year",
            "emissions",
            row_number().over(rank_window).alias("sector_rank"),
            try_divide(magnitude, total).alias("share"),
            try_divide(running_total, total).alias("cumulative_share"),
        )
    )
