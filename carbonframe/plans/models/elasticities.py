"""Elasticities of emissions with respect to population, GDP per capita and energy intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from carbonframe.operators.regression import fit_least_squares
from carbonframe.plans.inventory.summaries import with_actor_type

MIN_OBSERVATIONS = 30


def fit_elasticities(factors: DataFrame, actors: DataFrame) -> DataFrame:
    """Fit a log-log regression on the Kaya factors for each actor type and unit.

    Each coefficient is the percentage change in emissions for a 1% increase in its factor.
    """
    group_columns = ["actor_type", "units"]
    log_factors = with_actor_type(factors, actors).select(
        *group_columns,
        log("amount").alias("total"),
        log("population").alias("population"),
        log("gdp_per_person").alias("wealth"),
        log("energy_per_gdp").alias("energy"),
    )
    fits = fit_least_squares(
        log_factors, group_columns, "total", ["population", "wealth", "energy"]
    )
    return fits.filter(col("observations") >= MIN_OBSERVATIONS)
