"""Short-term forecasts that extrapolate the recent growth of each time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log,
    map_entries,
    map_filter,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from carbonframe.functions.numbers import array_median, safe_exp, median_log_error
from carbonframe.plans.series.timelines import SERIES_KEYS, TOTAL_KEYS

FORECAST_HORIZON_YEARS = 3
MIN_HISTORY_YEARS = 6
GROWTH_POINTS = 10
LEVEL_POINTS = 3


def collect_timelines(totals: DataFrame) -> DataFrame:
    """Return one row per time series, with its ``amounts`` as a map keyed by year."""
    entries = collect_list(struct("year", "amount"))
    return totals.groupBy(*SERIES_KEYS).agg(map_from_entries(entries).alias("amounts"))


def with_robust_trend(timelines: DataFrame, origin: Column) -> DataFrame:
    """Add a log-scale trend fitted to the positive totals up to the year ``origin``.

    ``history`` is the number of observations, ``growth`` the annual rate (null for fewer than
    two) and ``level`` the trend value at ``origin``. Both estimates are medians, so they are robust
    to a single unit error: ``growth`` is the median slope between points half a window apart
    (Theil, 1950), and ``level`` the median of the last few points extrapolated at that rate.
    """
    recent = col("recent")
    half_size = (size("recent") / 2).cast("int")

    def take_last(points: Column, count: Column) -> Column:
        return F.slice(points, greatest(size(points) - count, lit(0)) + 1, count)

    def log_slope(start: Column, end: Column) -> Column:
        years = end["key"].cast("bigint") - start["key"]
        return (log(end["value"]) - log(start["value"])) / years

    def extrapolate(point: Column) -> Column:
        years = origin - point["key"].cast("bigint")
        return log(point["value"]) + coalesce("growth", lit(0.0)) * years

    observed = map_filter(
        "amounts", lambda year, amount: (year <= origin) & (amount > 0)
    )
    return (
        timelines.withColumn("known", sort_array(map_entries(observed)))
        .withColumn("recent", take_last(col("known"), lit(GROWTH_POINTS)))
        .withColumn(
            "slopes",
            zip_with(
                F.slice(recent, 1, half_size), take_last(recent, half_size), log_slope
            ),
        )
        .withColumn("growth", array_median(col("slopes")))
        .withColumn(
            "levels", transform(take_last(recent, lit(LEVEL_POINTS)), extrapolate)
        )
        .withColumn("level", array_median(col("levels")))
        .select(*timelines.columns, size("known").alias("history"), "growth", "level")
    )


def forecast(totals: DataFrame, origin: int) -> DataFrame:
    """Forecast the years after ``origin`` from the history up to it, with any ``actual`` totals."""
    last_known = try_element_at("amounts", lit(origin))
    years_ahead = col("year") - origin
    return (
        with_robust_trend(collect_timelines(totals).filter(last_known > 0), lit(origin))
        .filter(col("history") >= MIN_HISTORY_YEARS)
        .withColumn(
            "year",
            explode(sequence(lit(origin + 1), lit(origin + FORECAST_HORIZON_YEARS))),
        )
        .select(
            *TOTAL_KEYS,
            try_element_at("amounts", "year").alias("actual"),
            safe_exp(col("level") + col("growth") * years_ahead).alias("forecast"),
            years_ahead.alias("years_ahead"),
            last_known.alias("last_known"),
        )
    )


def error_report(forecasts: DataFrame) -> DataFrame:
    """Compare the median log error per forecast horizon with a naive last-value baseline."""
    actual = col("actual")
    return (
        forecasts.filter(actual > 0)
        .groupBy("years_ahead")
        .agg(
            F.count("*").alias("test_rows"),
            median_log_error(col("forecast"), actual).alias("model_error"),
            median_log_error(col("last_known"), actual).alias("repetition_error"),
        )
    )
