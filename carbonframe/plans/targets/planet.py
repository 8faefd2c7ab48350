"""Project global emissions assuming every national target is met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    sequence,
    zeroifnull,
)

from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS, keep_last
from carbonframe.operators.joins import skew_join
from carbonframe.plans.targets.tracking import is_valid_reduction
from carbonframe.workspace import materialize


def project_global_emissions(
    series: DataFrame, targets: DataFrame, current_year: int, horizon_year: int
) -> DataFrame:
    """Sum all actors' pathways per year after ``current_year``, alongside a constant-emissions scenario.

    ``series`` has one ``tonnes_co2e`` per actor and year. A pathway starts at the actor's latest
    total, is linearly interpolated between goals and stays constant after the last one. Targets
    without a baseline-year total are ignored; the most recently loaded one per target year is used.
    """
    historical = materialize(
        series.filter(col("year") <= current_year).select(
            "actor_id", "year", col("tonnes_co2e").alias("tonnes")
        )
    )
    baselines = historical.withColumnRenamed("year", "baseline_year")
    goals = skew_join(
        targets.filter(is_valid_reduction() & (col("target_year") > current_year)),
        baselines,
        ["actor_id", "baseline_year"],
    ).select(
        "actor_id",
        col("target_year").alias("year"),
        *LOAD_ORDER_COLUMNS,
        (col("tonnes") * (1 - col("target_value") / 100)).alias("tonnes"),
    )
    anchor_points = keep_last(historical, ["actor_id"], ["year"]).union(
        keep_last(goals, ["actor_id", "year"]).select(*historical.columns)
    )

    # Goals are already deduplicated, so each window partition has one row per target year.
    actor_window = Window.partitionBy("actor_id").orderBy("year")
    segments = anchor_points.select(
        col("year").cast("bigint").alias("from_year"),
        "tonnes",
        lead("year").over(actor_window).alias("to_year"),
        lead("tonnes").over(actor_window).alias("to_tonnes"),
        first("tonnes").over(actor_window).alias("start"),
    )
    from_year = col("from_year")
    to_year = col("to_year")
    first_year = greatest(from_year, lit(current_year + 1))
    last_year = least(to_year - 1, lit(horizon_year))
    elapsed_fraction = (col("year") - from_year) / (to_year - from_year)
    interpolated = col("tonnes") + zeroifnull(
        elapsed_fraction * (col("to_tonnes") - col("tonnes"))
    )
    yearly_totals = (
        segments.filter(first_year <= last_year)
        .withColumn("year", explode(sequence(first_year.cast("int"), last_year)))
        .groupBy("year")
        .agg(
            count("*").alias("actors"),
            count_if(to_year.isNotNull() | (from_year > current_year)).alias(
                "pledging"
            ),
            F.sum("start").alias("unchanged"),
            F.sum(interpolated).alias("pledged"),
        )
    )
    # Every year has the same actor count, so this is a single partition of a few dozen rows.
    cumulative_window = Window.partitionBy("actors").orderBy("year")
    return yearly_totals.withColumn(
        "cumulative", F.sum("pledged").over(cumulative_window)
    )
