"""Track reduction targets against reported totals.

A target is a percentage reduction from its baseline year. It specifies no unit or inventory, so it
is tracked separately in each of its actor's time series that has a total for the baseline year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from carbonframe.functions.numbers import is_finite
from carbonframe.operators.joins import skew_join
from carbonframe.plans.series.timelines import SERIES_KEYS, TOTAL_KEYS

MAX_SPAN_YEARS = 100
TREND_YEARS = 10
MIN_TREND_POINTS = 3


def is_valid_reduction() -> Column:
    """Return whether ``target_value`` is in the range (0, 100]. NaN is invalid."""
    return (col("target_value") > 0) & (col("target_value") <= 100)


def span_years() -> Column:
    return col("target_year").cast("bigint") - col("baseline_year")


def has_valid_span() -> Column:
    return span_years().between(1, MAX_SPAN_YEARS)


def compute_goal(baseline: Column) -> Column:
    """Apply the target's percentage reduction to a baseline total."""
    return baseline * (1 - col("target_value") / 100)


def join_baselines(
    targets: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each ``target_id`` to its baseline-year totals, adding ``baseline`` and ``goal``.

    Extra columns in ``totals`` are passed through, so per-series metrics need no second join.
    """
    selected_targets = targets.select(
        col("id").alias("target_id"),
        "actor_id",
        "baseline_year",
        "target_year",
        "target_value",
    )
    baselines = totals.withColumnsRenamed(
        {"year": "baseline_year", "amount": "baseline"}
    )
    joined = selected_targets.join(baselines, ["actor_id", "baseline_year"], how)
    return joined.withColumn("goal", compute_goal(col("baseline")))


def compute_progress(targets: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the fraction of each target's reduction achieved as of the latest total."""
    latest_point = F.max(struct("year", "amount")).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    joined = join_baselines(
        targets.filter(is_finite("target_value")),
        totals.withColumn("newest", latest_point),
        "left",
    )
    baseline = col("baseline")
    latest_amount = col("newest.amount")
    return joined.select(
        "target_id",
        *SERIES_KEYS,
        "baseline",
        "goal",
        col("newest.year").alias("latest_year"),
        latest_amount.alias("latest"),
        try_divide(baseline - latest_amount, baseline - col("goal")).alias("progress"),
    )


def build_pathways(targets: DataFrame, totals: DataFrame) -> DataFrame:
    """Expand each target into a linear annual pathway with a cumulative budget and actual totals."""
    step, baseline = col("step"), col("baseline")
    allowed = baseline * (1 - step / span_years() * col("target_value") / 100)
    pathways = (
        join_baselines(targets.filter(is_valid_reduction() & has_valid_span()), totals)
        .withColumn("step", explode(sequence(lit(0), span_years().cast("int"))))
        .select(
            "target_id",
            *SERIES_KEYS,
            (col("baseline_year") + step).alias("year"),
            allowed.alias("allowed"),
            # Closed-form sum of an arithmetic sequence, so no window is needed.
            ((step + 1) * (baseline + allowed) / 2).alias("budget"),
        )
    )
    return skew_join(
        pathways, totals.withColumnRenamed("amount", "actual"), TOTAL_KEYS, "left"
    ).select(
        "target_id", "units", "datasource_id", "year", "allowed", "budget", "actual"
    )


def project_outlook(targets: DataFrame, totals: DataFrame) -> DataFrame:
    """Extrapolate a least-squares fit of the last ten years to the target year."""
    window = Window.partitionBy(*SERIES_KEYS)
    offset = col("year").cast("bigint") - col("last_year")
    recent_offset = when(offset > -TREND_YEARS, offset)
    trends = totals.withColumn("last_year", F.max("year").over(window)).withColumns(
        {
            "points": count(recent_offset).over(window).cast("int"),
            "slope": regr_slope("amount", recent_offset).over(window),
            "level": regr_intercept("amount", recent_offset).over(window),
        }
    )
    years_left = col("target_year").cast("bigint") - col("last_year")
    extrapolated = col("level") + col("slope") * years_left
    return (
        join_baselines(targets.filter(is_valid_reduction()), trends)
        .filter((years_left > 0) & (col("points") >= MIN_TREND_POINTS))
        .withColumn("projected", greatest(extrapolated, lit(0.0)))
        .select("target_id", "units", "datasource_id", "points", "projected", "goal")
        .withColumn("on_track", col("projected") <= col("goal"))
    )
