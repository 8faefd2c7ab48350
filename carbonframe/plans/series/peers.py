"""Benchmark each place's per capita emissions against its most similar peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, struct

from carbonframe.functions.numbers import all_positive
from carbonframe.operators.neighbours import find_nearest_neighbours
from carbonframe.plans.series.timelines import ACTOR_YEAR_KEYS, CONTEXT_SERIES


def find_nearest_peers(
    preferred_totals: DataFrame, context: DataFrame, actors: DataFrame, num_peers: int
) -> DataFrame:
    """Find each actor's nearest neighbours among actors of the same type, per year.

    The features are population, GDP per capita and energy intensity. All three are log-scaled, so
    a factor of two has the same weight in each. Only years in which the total and every series in
    ``context`` are positive are included.
    """
    log_population, log_gdp, log_energy = map(log, CONTEXT_SERIES)
    # Subtract logarithms instead of dividing the raw values, which could overflow.
    features = {
        "size_axis": log_population,
        "wealth_axis": log_gdp - log_population,
        "intensity_axis": log_energy - log_gdp,
    }
    per_capita = (col("tonnes_co2e") / col("population")).alias("per_person")
    observations = (
        preferred_totals.join(context, list(ACTOR_YEAR_KEYS))
        .filter(all_positive("tonnes_co2e", *CONTEXT_SERIES))
        .join(actors.select(col("id").alias("actor_id"), "type"), "actor_id")
        .withColumns({"id": struct("actor_id", per_capita), **features})
    )
    return find_nearest_neighbours(
        observations, ["year", "type"], list(features), num_peers
    ).selectExpr(
        "id.actor_id",
        "year",
        "rank AS peer_rank",
        "neighbour.actor_id AS peer_id",
        "distance",
        "id.per_person",
        "neighbour.per_person AS peer_per_person",
    )
