"""Convert emissions to CO2 equivalent using sets of global warming potentials (GWP)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit, try_divide, when

from carbonframe.functions.numbers import is_finite
from carbonframe.functions.units import (
    CO2E,
    TONNES_PER_UNIT,
    normalize_units,
    parse_unit_gas,
    tonnes_per_unit,
)
from carbonframe.operators.dedupe import keep_last
from carbonframe.plans.inventory.sectors import get_current_leaf_figures
from carbonframe.sources.tables import create_local_df

CONVERTED = "converted"


def get_gwp_factors(gwp: DataFrame) -> DataFrame:
    """Return one finite ``factor`` per ``gwp_set`` and ``gas``, deduplicated by highest id."""
    valid_factors = gwp.filter(
        is_finite("gwp100") & col("datasource_id").isNotNull()
    ).select(
        col("datasource_id").alias("gwp_set"),
        col("gas_id").alias("gas"),
        "id",
        col("gwp100").alias("factor"),
    )
    return keep_last(valid_factors, ["gwp_set", "gas"], ["id"]).drop("id")


def with_co2e(emissions: DataFrame, gwp: DataFrame, gwp_set: str) -> DataFrame:
    """Add ``gas``, ``factor``, ``tonnes_co2e`` and a ``status`` explaining failed conversions."""
    factors = get_gwp_factors(gwp).filter(col("gwp_set") == gwp_set).drop("gwp_set")
    units = col("units")
    status = (
        when(col("gas").isNull(), "bad_units")
        .when(col("factor").isNull(), "no_factor")
        .when(~is_finite("emissions"), "bad_value")
        .otherwise(CONVERTED)
    )
    tonnes = col("emissions") * tonnes_per_unit(units) * col("factor")
    return (
        emissions.withColumn("gas", parse_unit_gas(units))
        .join(factors, "gas", "left")
        .withColumn("factor", when(col("gas") == CO2E, 1.0).otherwise(col("factor")))
        .select(*emissions.columns, "gas", "factor", status.alias("status"))
        .withColumn("tonnes_co2e", when(col("status") == CONVERTED, tonnes))
    )


def compute_gas_mix(
    emissions: DataFrame, gwp: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute each gas's tonnes of CO2e and share per actor, year, source and GWP set."""
    factors = get_gwp_factors(gwp)
    report_keys = ["actor_id", "year", "datasource_id"]
    units = col("units")
    convertible = emissions.join(factors, parse_unit_gas(units) == col("gas"), "semi")
    weight = F.abs("tonnes_co2e")
    share = try_divide(
        weight, F.sum(weight).over(Window.partitionBy(*report_keys, "gwp_set"))
    )
    return (
        get_current_leaf_figures(convertible, sectors)
        # A report is bounded at one figure per leaf sector, mass unit and gas, and both the
        # aggregation and the window below group within a report.
        .repartition(*report_keys)
        .groupBy(*report_keys, parse_unit_gas(units).alias("gas"))
        .agg(F.sum(col("emissions") * tonnes_per_unit(units)).alias("tonnes"))
        .join(factors, "gas")
        .select(
            *report_keys,
            "gwp_set",
            "gas",
            (col("tonnes") * col("factor")).alias("tonnes_co2e"),
        )
        .withColumn("share", share)
    )


def suggest_unit_repairs(emissions: DataFrame, gwp: DataFrame) -> DataFrame:
    """List each source's units that match no known mass unit and gas, with a suggested correction.

    ``proposal`` is null unless exactly one canonical spelling matches. Corrections are not applied:
    a wrong mass unit would be off by orders of magnitude, so they need manual review.
    """
    gases = gwp.select("gas_id").union(
        create_local_df(gwp.sparkSession, [(CO2E,)], "gas_id string")
    )
    canonical_units = (
        gases.distinct()
        .withColumn("mass", explode(lit(list(TONNES_PER_UNIT))))
        .select(concat_ws(" ", "mass", "gas_id").alias("units"))
    )
    normalized_units = normalize_units(col("units"))
    proposals = canonical_units.groupBy(normalized_units.alias("loose")).agg(
        when(count("*") == 1, F.min("units")).alias("proposal")
    )
    return (
        emissions.groupBy("datasource_id", "units")
        .agg(count("*").alias("row_count"))
        .join(canonical_units, "units", "anti")
        .join(proposals, normalized_units == col("loose"), "left")
        .select("datasource_id", "units", "proposal", "row_count")
    )
