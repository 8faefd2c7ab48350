"""Monitor row counts and data quality metrics for loaded emissions, per data source and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from carbonframe.functions.numbers import is_finite
from carbonframe.functions.parsing import to_utc_date
from carbonframe.operators.joins import union_by_name
from carbonframe.streaming.runner import ResultTable, StreamJob

_DAILY_KEYS = ["datasource_id", "load_day"]

DAILY_ACTIVITY = ResultTable("daily_activity", _DAILY_KEYS)


def start_load_activity(emissions: DataFrame, job: StreamJob) -> StreamJob:
    """Start updating :data:`DAILY_ACTIVITY` from a stream of emissions rows.

    Streaming aggregations do not support distinct counts, so actors are deduplicated per data
    source and day, then unioned with the input rows and counted in the same aggregation.
    """
    has_finite_emissions = is_finite("emissions")
    rows = emissions.withColumn("load_day", to_utc_date(col("created_at")))
    distinct_actors = rows.select(*_DAILY_KEYS, "actor_id").dropDuplicates()
    daily_metrics = (
        union_by_name(
            [
                rows.select(
                    *_DAILY_KEYS, "year", "emissions", lit(True).alias("is_row")
                ),
                distinct_actors,
            ]
        )
        .groupBy(*_DAILY_KEYS)
        .agg(
            count("is_row").alias("row_count"),
            count_if(~has_finite_emissions).alias("not_finite"),
            count_if(has_finite_emissions & (col("emissions") <= 0)).alias(
                "not_positive"
            ),
            count("actor_id").alias("actors"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    job.publish(daily_metrics, DAILY_ACTIVITY)
    return job
