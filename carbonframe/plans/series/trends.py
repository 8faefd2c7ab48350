"""Trend analysis for individual time series. Missing years are never treated as zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    median,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from carbonframe.plans.series.timelines import SERIES_KEYS, TOTAL_KEYS

ROLLING_MEAN_YEARS = 5
MAX_INTERPOLATION_GAP_YEARS = 10
MIN_OUTLIER_YEARS = 5
OUTLIER_MAD_THRESHOLD = 10


def compute_yearly_change(totals: DataFrame) -> DataFrame:
    """Add year-over-year growth, a five-year rolling mean and a cumulative sum to each total."""
    rolling_window = _series_window().rangeBetween(
        1 - ROLLING_MEAN_YEARS, Window.currentRow
    )
    previous_amount = _previous_year_amount()
    return totals.select(
        *TOTAL_KEYS,
        "amount",
        try_divide(col("amount") - previous_amount, previous_amount).alias("growth"),
        avg("amount").over(rolling_window).alias("mean_5y"),
        count("*").over(rolling_window).cast("int").alias("years_5y"),
        F.sum("amount").over(_series_window()).alias("cumulative"),
    )


def find_peaks(totals: DataFrame) -> DataFrame:
    """Return each time series' peak, the decline since then and its current streak of declining years."""
    year = col("year")
    amount = col("amount")
    peak = col("peak")
    last_year_not_declining = F.max(when(col("before") > amount, None).otherwise(year))
    return (
        totals.withColumn("before", _previous_year_amount())
        .groupBy(*SERIES_KEYS)
        .agg(
            min_by(year, struct(-amount, year)).alias("peak_year"),
            F.max(amount).alias("peak"),
            F.max(year).alias("latest_year"),
            max_by(amount, year).alias("latest"),
            (F.max(year) - last_year_not_declining).alias("declining_years"),
        )
        .withColumn("fall", when(peak > 0, (peak - col("latest")) / peak))
        .select(
            *SERIES_KEYS,
            "peak_year",
            "peak",
            "latest_year",
            "latest",
            "fall",
            "declining_years",
        )
    )


def interpolate(points: DataFrame) -> DataFrame:
    """Linearly interpolate between points up to ten years apart, flagging added rows as ``filled``."""
    window = _series_window("series")
    span = col("span")
    step = col("step")
    amount = col("amount")
    last_step = (
        when(span <= MAX_INTERPOLATION_GAP_YEARS, span - 1).otherwise(0).cast("int")
    )
    interpolated = amount + (col("next_amount") - amount) * step / span
    return (
        points.withColumns(
            {
                "span": lead("year").over(window).cast("bigint") - col("year"),
                "next_amount": lead(amount).over(window),
            }
        )
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "series",
            *SERIES_KEYS,
            (col("year") + step).alias("year"),
            when(step > 0, interpolated).otherwise(amount).alias("amount"),
            (step > 0).alias("filled"),
        )
    )


def find_outliers(points: DataFrame) -> DataFrame:
    """Return points more than ten median absolute deviations (MAD) from their time series' median.

    MAD is used because a 1000x unit error would inflate the standard deviation enough to mask
    the outlier.
    """
    window = Window.partitionBy(*SERIES_KEYS, "series")
    deviation = col("amount") - col("median")
    return (
        points.withColumns(
            {"years": count("*").over(window), "median": median("amount").over(window)}
        )
        .filter(col("years") >= MIN_OUTLIER_YEARS)
        .withColumn(
            "score", try_divide(deviation, median(F.abs(deviation)).over(window))
        )
        .filter(F.abs("score") > OUTLIER_MAD_THRESHOLD)
        .select("series", "id", "actor_id", "year", "amount", "median", "score")
    )


def _series_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS, *extra_keys).orderBy("year")


def _previous_year_amount() -> Column:
    is_consecutive = lag("year").over(_series_window()) + 1 == col("year")
    return when(is_consecutive, lag("amount").over(_series_window()))
