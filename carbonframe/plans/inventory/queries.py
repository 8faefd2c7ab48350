"""Queries for emissions by sector and gas over a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from carbonframe.functions.parsing import timestamp_literal
from carbonframe.plans import defaults
from carbonframe.plans.inventory import (
    balance,
    comparable,
    figures,
    gases,
    revisions,
    sectors,
    summaries,
    wide,
)
from carbonframe.plans.series.timelines import current_totals
from carbonframe.sources.tables import read_table, read_tables, table_path, write_table
from carbonframe.workspace import materialize, new_scratch_path, publish


def current_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the emissions table to the latest version of each figure, with a version count.

    Writes the table ``current_emissions``, partitioned by year.
    """
    emissions = read_table(spark, data_dir, "emissions")
    path = table_path(
        output_dir or new_scratch_path(spark, "current_emissions"), "current_emissions"
    )
    current_figures = figures.get_current_figures(emissions, versions=count("*"))
    return write_table(current_figures, path, partition_by=["year"])


def emissions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of restated figures for point-in-time queries."""
    return figures.build_figure_history(read_table(spark, data_dir, "emissions"))


def emissions_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.EARLIER_RELEASE_TIME
) -> DataFrame:
    """Return the figures as of a given timestamp, to reproduce an earlier report."""
    emissions = read_table(spark, data_dir, "emissions")
    return figures.get_current_figures(
        emissions.filter(col("created_at") <= timestamp_literal(as_of))
    )


def restatements_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and direction of restatements per source and year."""
    return revisions.summarize_restatements(read_table(spark, data_dir, "emissions"))


def propose_unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List misspelled units that prevent conversion, each with a suggested correction."""
    return gases.suggest_unit_repairs(*read_tables(spark, data_dir, "emissions", "gwp"))


def figure_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each emissions row to the id that its figure gets when harmonized from a wide file."""
    emissions = read_table(spark, data_dir, "emissions")
    return emissions.select("id", figures.figure_id().alias("figure_id"))


def convert_to_co2e(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gwp_set: str = defaults.GWP_SET,
) -> DataFrame:
    """Convert every emissions row to tonnes of CO2 equivalent using the given GWP set.

    Writes ``emissions_co2e`` in one pass. The ``outcome=converted`` partition holds the converted
    rows, and ``outcome=quarantined`` holds the remaining rows with their status.
    """
    co2e_df = gases.with_co2e(
        *read_tables(spark, data_dir, "emissions", "gwp"), gwp_set
    )
    outcome = when(col("status") == gases.CONVERTED, "converted").otherwise(
        "quarantined"
    )
    path = table_path(
        output_dir or new_scratch_path(spark, "emissions_co2e"), "emissions_co2e"
    )
    written_df = write_table(
        co2e_df.withColumn("outcome", outcome), path, ["outcome"], rebalance=False
    )
    return written_df.select("id", "gas", "factor", "status", "tonnes_co2e")


def build_co2e_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gwp_set: str = defaults.GWP_SET,
) -> DataFrame:
    """Build one single-source inventory per place and year, by sector in tonnes of CO2e.

    Writes the tables ``co2e_inventory`` and ``figures_left_out``.
    """
    tables = read_tables(
        spark, data_dir, "emissions", "gwp", "sector", "actor", "datasource"
    )
    classified = comparable.classify_figures(*tables, gwp_set)
    inventory = comparable.build_inventory(classified)
    excluded = comparable.get_excluded_figures(classified)
    published = publish(output_dir, co2e_inventory=inventory, figures_left_out=excluded)
    return published["co2e_inventory"]


def gas_mix_by_gwp_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas's share of an actor's emissions and how it varies between GWP sets."""
    return gases.compute_gas_mix(
        *read_tables(spark, data_dir, "emissions", "gwp", "sector")
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll leaf figures up the sector tree, alongside any subtotal reported by the source."""
    return sectors.roll_up_sectors(*read_tables(spark, data_dir, "emissions", "sector"))


def totals_excluding_land_use(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive annual totals from sector figures. Writes the table ``emissionstotalexlulucf``."""
    land_use_split = materialize(
        sectors.split_land_use(_read_classified_leaves(spark, data_dir))
    )
    publish(output_dir, emissionstotalexlulucf=sectors.to_totals_table(land_use_split))
    return land_use_split.drop("as_of")


def reconcile_reported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported totals excluding land use with the sum of the same source's sectors."""
    totals = current_totals(read_table(spark, data_dir, "annual_series"))
    return sectors.reconcile_totals(
        totals, sectors.split_land_use(_read_classified_leaves(spark, data_dir))
    )


def key_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sectors of each actor's latest inventory to identify the largest contributors."""
    return sectors.rank_sectors(_read_leaf_figures(spark, data_dir))


def emissions_summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize emissions per source and actor type at four aggregation levels."""
    actors = read_table(spark, data_dir, "actor")
    return summaries.compute_summary_levels(_read_leaf_figures(spark, data_dir), actors)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll subnational sector figures up to countries, separately for each hierarchy depth."""
    emissions, actors = read_tables(spark, data_dir, "emissions", "actor")
    return summaries.sum_by_country(figures.get_current_figures(emissions), actors)


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate emission quantiles per sector, year and actor type as peer benchmarks."""
    return summaries.compute_peer_quantiles(
        *read_tables(spark, data_dir, "emissions", "actor")
    )


def export_wide_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = defaults.FIRST_INVENTORY_YEAR,
    last_year: int = defaults.LAST_INVENTORY_YEAR,
) -> DataFrame:
    """Export current figures as CSV with one column per year, partitioned by source."""
    current_figures = figures.get_current_figures(
        read_table(spark, data_dir, "emissions")
    )
    wide_df = wide.pivot_years(current_figures, range(first_year, last_year + 1))
    return wide.export_wide(
        wide_df, output_dir or new_scratch_path(spark, "wide_inventory")
    )


def balance_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimally adjust figures so sectors sum to their total and child totals fit the parent's."""
    series, actors = read_tables(spark, data_dir, "annual_series", "actor")
    non_land_figures = _read_classified_leaves(spark, data_dir).filter(~col("is_land"))
    return balance.balance_figures(non_land_figures, current_totals(series), actors)


def _read_leaf_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.get_current_leaf_figures(
        *read_tables(spark, data_dir, "emissions", "sector")
    )


def _read_classified_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.classify_land_use(
        *read_tables(spark, data_dir, "emissions", "sector")
    )
