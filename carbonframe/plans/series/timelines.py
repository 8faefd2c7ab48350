"""Select the latest values from ``annual_series``.

Revisions are appended as new rows, so deduplication keeps the most recently loaded finite value.
Totals are keyed by unit and source. Population, GDP and energy use have no units, and the latest
value across all sources is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from carbonframe.functions.numbers import is_finite
from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS, keep_last
from carbonframe.schemas import ENERGY, GDP, POPULATION, TOTALS

TOTAL_KEYS = ("actor_id", "year", "units", "datasource_id")
# Identifies one time series of totals. With one row per year, its window partition stays small.
SERIES_KEYS = ("actor_id", "units", "datasource_id")
ACTOR_YEAR_KEYS = ("actor_id", "year")

CONTEXT_SERIES = (POPULATION.name, GDP.name, ENERGY.name)


def filter_finite_series(annual_series: DataFrame, *series_names: str) -> DataFrame:
    return annual_series.filter(col("series").isin(*series_names) & is_finite("amount"))


def filter_total_emissions(annual_series: DataFrame) -> DataFrame:
    """Return all valid rows of total emissions excluding land use, including superseded revisions."""
    valid_rows = filter_finite_series(annual_series, TOTALS.name).filter(
        col("units").isNotNull()
    )
    return valid_rows.select(*TOTAL_KEYS, *LOAD_ORDER_COLUMNS, "amount")


def current_totals(annual_series: DataFrame) -> DataFrame:
    """Return the latest ``amount`` per actor, year, unit and source."""
    return keep_last(filter_total_emissions(annual_series), TOTAL_KEYS).select(
        *TOTAL_KEYS, "amount"
    )


def current_context(
    annual_series: DataFrame, series_names: Sequence[str] = CONTEXT_SERIES
) -> DataFrame:
    """Pivot the latest values to one row per actor and year and one column per series, in one shuffle."""
    revision = struct(*LOAD_ORDER_COLUMNS, "amount")
    return (
        filter_finite_series(annual_series, *series_names)
        .groupBy(*ACTOR_YEAR_KEYS)
        .agg(
            *(
                F.max(when(col("series") == name, revision))["amount"].alias(name)
                for name in series_names
            )
        )
    )


def get_latest_points(annual_series: DataFrame) -> DataFrame:
    """Return the latest ``id`` and ``amount`` per series, actor, year, unit and source."""
    valid_rows = annual_series.filter(is_finite("amount"))
    return keep_last(
        valid_rows.select(*TOTAL_KEYS, "series", *LOAD_ORDER_COLUMNS, "amount"),
        [*TOTAL_KEYS, "series"],
    )
