"""Streaming evaluation of targets as met or missed, updated when totals are restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, when

from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS
from carbonframe.plans.series.timelines import (
    ACTOR_YEAR_KEYS,
    SERIES_KEYS,
    filter_total_emissions,
)
from carbonframe.plans.targets.tracking import (
    compute_goal,
    is_valid_reduction,
    span_years,
)
from carbonframe.streaming.runner import ResultTable, StreamJob, join_streams

VERDICTS = ResultTable("verdicts", ["target_id", "units", "datasource_id"])


def start_target_outcomes(
    targets: DataFrame, annual_series: DataFrame, job: StreamJob
) -> StreamJob:
    """Maintain :data:`VERDICTS` from streams of targets and annual series.

    A stream-stream join matches each target to every version of its baseline and target-year
    totals, regardless of arrival order. An aggregation then keeps the latest version of each, so
    a restatement updates the verdict.
    """
    target_years = targets.filter(is_valid_reduction() & (span_years() > 0)).select(
        col("id").alias("target_id"),
        "actor_id",
        "target_value",
        posexplode(array("baseline_year", "target_year")).alias("end", "year"),
    )
    readings = job.relay(
        join_streams(
            filter_total_emissions(annual_series), target_years, ACTOR_YEAR_KEYS
        ),
        "readings",
    )

    def get_latest_value(year_index: int, value: Column) -> Column:
        versioned_value = struct(*LOAD_ORDER_COLUMNS, value.alias("value"))
        return F.max(when(col("end") == year_index, versioned_value))["value"]

    amount = col("amount")
    verdicts = (
        readings.groupBy("target_id", *SERIES_KEYS)
        .agg(
            get_latest_value(0, compute_goal(amount)).alias("goal"),
            get_latest_value(1, amount).alias("actual"),
        )
        .withColumn("met", col("actual") <= col("goal"))
    )
    job.publish(verdicts.filter(col("met").isNotNull()), VERDICTS)
    return job
