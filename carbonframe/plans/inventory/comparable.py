"""Consolidate sector figures across gases, units and sources into one inventory per actor-year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from carbonframe.functions.units import CO2E
from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS
from carbonframe.operators.joins import skew_join
from carbonframe.plans.inventory.figures import FIGURE_KEY, get_current_figures
from carbonframe.plans.inventory.gases import CONVERTED, with_co2e
from carbonframe.plans.inventory.sectors import flag_land_use_sectors
from carbonframe.plans.series.competing import get_source_ages
from carbonframe.plans.series.timelines import ACTOR_YEAR_KEYS
from carbonframe.workspace import broadcast_if_small, materialize

_REPORT_KEY = (*ACTOR_YEAR_KEYS, "datasource_id")
_CLASSIFIED_COLUMNS = (
    "id",
    *FIGURE_KEY,
    "emissions",
    "tonnes_co2e",
    "is_land",
    "reason",
)


def classify_figures(
    emissions: DataFrame,
    gwp: DataFrame,
    sectors: DataFrame,
    actors: DataFrame,
    sources: DataFrame,
    gwp_set: str,
) -> DataFrame:
    """Return every current figure with its ``tonnes_co2e`` and exclusion ``reason``.

    ``reason`` is null for included figures. Otherwise it is the first of these that applies:

    - ``unknown_actor``, or ``no_leaf_sector`` for subtotals and unknown sectors;
    - ``bad_units`` or ``no_factor``, if the figure cannot be converted;
    - ``restated``, if a later row reports the same gas in another mass unit;
    - ``given_as_co2e``, if the source also reports the sector's total across all gases;
    - ``other_source``, if another source covers more sectors that year or, on a tie, is newer.
    """
    known_actors = actors.select(
        col("id").alias("actor_id"), lit(True).alias("is_known")
    )
    converted = with_co2e(get_current_figures(emissions), gwp, gwp_set)
    invalid_reason = (
        when(col("is_known").isNull(), "unknown_actor")
        .when(col("is_land").isNull(), "no_leaf_sector")
        .when(col("status") != CONVERTED, col("status"))
    )
    figures = (
        skew_join(converted, known_actors, "actor_id", "left")
        .join(broadcast_if_small(flag_land_use_sectors(sectors)), "sector", "left")
        .withColumn("reason", invalid_reason)
    )
    resolved = materialize(
        _resolve_sector_conflicts(figures).select(*_CLASSIFIED_COLUMNS)
    )

    is_included = col("reason").isNull()
    best_sources = _select_best_sources(resolved.filter(is_included), sources)
    source_reason = when(col("datasource_id") != col("winner"), "other_source")
    with_best_source = skew_join(resolved, best_sources, ACTOR_YEAR_KEYS, "left")
    return materialize(
        with_best_source.withColumn("reason", coalesce("reason", source_reason)).select(
            *_CLASSIFIED_COLUMNS
        )
    )


def build_inventory(classified: DataFrame) -> DataFrame:
    """Sum the ``tonnes_co2e`` and count the included ``figures`` per actor, year and sector."""
    return (
        classified.filter(col("reason").isNull())
        .groupBy(*ACTOR_YEAR_KEYS, "sector", "datasource_id")
        .agg(
            F.sum("tonnes_co2e").alias("tonnes_co2e"),
            count("*").alias("figures"),
            bool_or("is_land").alias("land_use"),
        )
    )


def get_excluded_figures(classified: DataFrame) -> DataFrame:
    """Return the current figures excluded from the inventory, each with its ``reason``."""
    return classified.filter(col("reason").isNotNull()).drop("is_land")


def _resolve_sector_conflicts(figures: DataFrame) -> DataFrame:
    """Set ``reason`` on valid figures superseded by another from the same source and sector."""
    # Each invalid figure gets its own window partition, so a partition holds at most one row per
    # known gas and mass unit.
    invalid_id = when(col("reason").isNotNull(), col("id"))
    partition_cols = [*_REPORT_KEY, "sector", "alone"]
    load_order = struct(*LOAD_ORDER_COLUMNS)
    is_co2e = col("gas") == CO2E
    superseded_reason = when(load_order < col("last_loaded"), "restated").when(
        col("has_co2e") & ~is_co2e, "given_as_co2e"
    )
    return (
        figures.withColumn("alone", invalid_id)
        .withColumn(
            "has_co2e", bool_or(is_co2e).over(Window.partitionBy(*partition_cols))
        )
        .withColumn(
            "last_loaded",
            F.max(load_order).over(Window.partitionBy(*partition_cols, "gas")),
        )
        .withColumn("reason", coalesce("reason", superseded_reason))
    )


def _select_best_sources(valid_figures: DataFrame, sources: DataFrame) -> DataFrame:
    reports = valid_figures.groupBy(*_REPORT_KEY).agg(
        count_distinct("sector").alias("sectors")
    )
    sort_key = struct(-col("sectors"), col("age").isNull(), "age", "datasource_id")
    return (
        skew_join(reports, get_source_ages(sources), "datasource_id", "left")
        .groupBy(*ACTOR_YEAR_KEYS)
        .agg(F.min(sort_key)["datasource_id"].alias("winner"))
    )
