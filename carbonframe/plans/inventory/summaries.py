"""Aggregate sector figures across actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    percentile_approx,
)

from carbonframe.functions.text import string_array_literal
from carbonframe.functions.units import to_tonnes_co2e
from carbonframe.plans.hierarchy.structure import resolve_countries
from carbonframe.plans.inventory.figures import get_current_figures

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of observations divided by this value.
QUANTILE_ACCURACY = 2_000


def with_actor_type(facts: DataFrame, actors: DataFrame) -> DataFrame:
    """Add ``actor_type`` to each fact row, dropping rows with no matching actor."""
    actor_types = actors.select(
        col("id").alias("actor_id"), col("type").alias("actor_type")
    )
    return facts.join(actor_types, "actor_id")


def compute_summary_levels(leaf_figures: DataFrame, actors: DataFrame) -> DataFrame:
    """Sum emissions per source, unit and actor type: by year and sector, by either, and overall.

    Flagging each actor's first figure per level makes distinct counts additive. Coarser levels can
    then be rolled up from the small finest-grained aggregate instead of expanding the input 4x.
    """
    group_columns = ["datasource_id", "units", "actor_type"]
    # Ordered by grouping id.
    levels = {
        "year_sector": ["year", "sector"],
        "year": ["year"],
        "sector": ["sector"],
        "all": [],
    }
    window = Window.partitionBy("actor_id", "units", "datasource_id")
    prev_year, prev_sector = (
        lag(name).over(window.orderBy(name)) for name in ("year", "sector")
    )
    first_flags = {
        "first_in_year_sector": lit(True),
        "first_in_year": ~prev_year.eqNullSafe(col("year")),
        "first_in_sector": ~prev_sector.eqNullSafe(col("sector")),
        "first_in_all": prev_year.isNull(),
    }
    level_index = grouping_id().cast("int")
    return (
        with_actor_type(leaf_figures.withColumns(first_flags), actors)
        .groupBy(*group_columns, "year", "sector")
        .agg(
            F.sum("emissions").alias("sum"),
            *(count_if(name).alias(name) for name in first_flags),
        )
        .groupingSets(
            [group_columns + columns for columns in levels.values()],
            *group_columns,
            "year",
            "sector",
        )
        .agg(
            get(string_array_literal(levels), level_index).alias("detail"),
            F.sum("first_in_year_sector").alias("figures"),
            get(array(*map(F.sum, first_flags)), level_index).alias("actors"),
            F.sum("sum").alias("emissions"),
        )
        .select(
            *group_columns, "detail", "year", "sector", "figures", "actors", "emissions"
        )
    )


def sum_by_country(figures: DataFrame, actors: DataFrame) -> DataFrame:
    """Sum figures per country and depth. Depths stay separate as parents include their children."""
    countries = resolve_countries(actors).dropna(subset="country_id")
    return (
        figures.join(countries.withColumnRenamed("id", "actor_id"), "actor_id")
        .groupBy("country_id", "depth", "year", "sector", "units", "datasource_id")
        .agg(F.sum("emissions").alias("emissions"), count("*").alias("actors"))
    )


def compute_peer_quantiles(emissions: DataFrame, actors: DataFrame) -> DataFrame:
    """Compute approximate quantiles of tonnes of CO2e per actor type, sector and year."""
    tonnes = to_tonnes_co2e(col("emissions"), col("units"))
    quantiles = percentile_approx(tonnes, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_actor_type(
            get_current_figures(emissions.filter(tonnes.isNotNull())), actors
        )
        .groupBy("actor_type", "sector", "year")
        .agg(
            count("*").alias("figures"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
