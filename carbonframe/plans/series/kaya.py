"""Analyze emission totals relative to population, GDP and energy use.

The Kaya identity expresses emissions as population x GDP per capita x energy per unit of GDP x
emissions per unit of energy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from carbonframe.functions.numbers import all_positive
from carbonframe.operators.joins import skew_join
from carbonframe.plans.series.timelines import (
    ACTOR_YEAR_KEYS,
    CONTEXT_SERIES,
    SERIES_KEYS,
    TOTAL_KEYS,
    current_context,
    current_totals,
)

# Maps each effect column to the Kaya factor whose change it measures.
FACTOR_BY_EFFECT = {
    "population_effect": "population",
    "wealth_effect": "gdp_per_person",
    "energy_effect": "energy_per_gdp",
    "carbon_effect": "emissions_per_energy",
}


def join_context_series(
    annual_series: DataFrame, series_names: Sequence[str] = CONTEXT_SERIES
) -> DataFrame:
    """Join totals to the named series by actor and year, keeping rows where all are positive."""
    totals = current_totals(annual_series).filter(col("amount") > 0)
    context = current_context(annual_series, series_names).filter(
        all_positive(*series_names)
    )
    return skew_join(totals, context, ACTOR_YEAR_KEYS)


def compute_per_capita(annual_series: DataFrame) -> DataFrame:
    """Divide each total by the most recent population as of its year.

    Each population record is valid until the actor's next one, which turns the as-of lookup into
    an equi-join with at most one match.
    """
    year = col("year")
    next_population_year = col("next_census")
    population_intervals = (
        current_context(annual_series, ["population"])
        .filter(col("population") > 0)
        .select(
            col("actor_id").alias("counted_actor"),
            year.alias("population_year"),
            lead(year)
            .over(Window.partitionBy("actor_id").orderBy(year))
            .alias("next_census"),
            "population",
        )
    )
    join_condition = (
        (col("actor_id") == col("counted_actor"))
        & (col("population_year") <= year)
        & (next_population_year.isNull() | (year < next_population_year))
    )
    return (
        skew_join(
            current_totals(annual_series), population_intervals, join_condition, "left"
        )
        .select(*TOTAL_KEYS, "amount", "population_year", "population")
        .withColumn("per_capita", col("amount") / col("population"))
    )


def compute_kaya_factors(annual_series: DataFrame) -> DataFrame:
    """Return each total with its four Kaya factors, whose product equals the total."""
    return join_context_series(annual_series).select(
        *TOTAL_KEYS,
        "amount",
        "population",
        try_divide("gdp", "population").alias("gdp_per_person"),
        try_divide("energyconsumption", "gdp").alias("energy_per_gdp"),
        try_divide("amount", "energyconsumption").alias("emissions_per_energy"),
    )


def decompose_changes(kaya_factors: DataFrame) -> DataFrame:
    """Decompose each change between consecutive rows of a series into four additive effects.

    Takes the output of :func:`compute_kaya_factors` and applies the logarithmic mean Divisia index
    (Ang, 2005), which leaves no residual.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    previous_row = lag(struct("year", "amount", *FACTOR_BY_EFFECT.values())).over(
        series_window
    )
    amount = col("amount")
    previous_amount = col("earlier.amount")
    change = amount - previous_amount
    # Use log1p to preserve precision when the two totals are nearly equal.
    is_close = F.abs(change) < previous_amount / 2
    log_ratio = when(is_close, log1p(change / previous_amount)).otherwise(
        log(amount / previous_amount)
    )
    weight = coalesce(try_divide(change, log_ratio), previous_amount)
    return (
        kaya_factors.withColumn("earlier", previous_row)
        .filter(col("earlier").isNotNull())
        .select(
            *TOTAL_KEYS,
            col("earlier.year").alias("from_year"),
            change.alias("total_change"),
            *(
                (weight * log(col(factor) / col(f"earlier.{factor}"))).alias(effect)
                for effect, factor in FACTOR_BY_EFFECT.items()
            ),
        )
    )


def compute_decoupling(annual_series: DataFrame) -> DataFrame:
    """Compare emissions and GDP growth per series, between the first and last year with both."""
    observation = struct("year", "amount", "gdp")
    first, last = col("first"), col("last")
    elapsed_years = last["year"].cast("bigint") - first["year"]
    emissions_ratio, gdp_ratio = (
        last[name] / first[name] for name in ("amount", "gdp")
    )
    status = (
        when(last["gdp"] <= first["gdp"], "no_growth")
        .when(last["amount"] < first["amount"], "absolute")
        .when(emissions_ratio < gdp_ratio, "relative")
        .otherwise("coupled")
    )
    return (
        join_context_series(annual_series, ["gdp"])
        .groupBy(*SERIES_KEYS)
        .agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
        .filter(elapsed_years > 0)
        .select(
            *SERIES_KEYS,
            first["year"].alias("first_year"),
            last["year"].alias("last_year"),
            (F.pow(emissions_ratio, 1 / elapsed_years) - 1).alias("emissions_rate"),
            (F.pow(gdp_ratio, 1 / elapsed_years) - 1).alias("gdp_rate"),
            status.alias("status"),
        )
    )
