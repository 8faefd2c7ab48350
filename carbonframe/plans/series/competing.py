"""Reconcile and compare totals that multiple sources report for the same actor and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    try_divide,
)

from carbonframe.functions.units import to_tonnes_co2e
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join
from carbonframe.operators.ordering import compute_group_medians, with_position
from carbonframe.plans.series.timelines import ACTOR_YEAR_KEYS


def get_source_ages(sources: DataFrame) -> DataFrame:
    """Return each ``datasource_id`` with an ``age`` sort key: newest is lowest, undated is null."""
    age = lit("1970-01-01").cast("timestamp_ntz") - col("published_date")
    return sources.select(col("id").alias("datasource_id"), age.alias("age"))


def select_preferred_series(totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Select one total in tonnes CO2e per actor and year, from the most recently published source.

    ``switched`` flags years where the source changes, since a jump there may only reflect a
    difference in methodology.
    """
    order_by = ["undated", "age", "datasource_id", "units"]
    candidates = (
        skew_join(totals, get_source_ages(sources), "datasource_id", "left")
        .withColumn("tonnes_co2e", to_tonnes_co2e(col("amount"), col("units")))
        .filter(col("tonnes_co2e").isNotNull())
        .withColumn("undated", col("age").isNull())
        .select(*ACTOR_YEAR_KEYS, *order_by, "tonnes_co2e")
    )
    preferred = keep_first(
        candidates, ACTOR_YEAR_KEYS, order_by, sources=count_distinct("datasource_id")
    )
    previous_source = lag("datasource_id").over(
        Window.partitionBy("actor_id").orderBy("year")
    )
    source_changed = coalesce(previous_source != col("datasource_id"), lit(False))
    return preferred.select(
        *ACTOR_YEAR_KEYS,
        "datasource_id",
        "tonnes_co2e",
        "sources",
        source_changed.alias("switched"),
    )


def compute_source_disagreement(totals: DataFrame) -> DataFrame:
    """Summarize, per pair of sources, the relative differences between totals that both report.

    Restatements must already be deduplicated, so each total joins to at most one row per other
    source. A pair can have very many comparisons, so the exact median uses a distributed sort.
    """
    join_keys = [*ACTOR_YEAR_KEYS, "units"]
    pair_keys = ["source_a", "source_b"]
    reported_totals = totals.select(*join_keys, "datasource_id", "amount")
    relative_diff = try_divide(
        F.abs(col("a") - col("b")), (F.abs("a") + F.abs("b")) / 2
    )
    comparisons = (
        reported_totals.toDF(*join_keys, "source_a", "a")
        .join(reported_totals.toDF(*join_keys, "source_b", "b"), join_keys)
        .filter(col("source_a") < col("source_b"))
        .select(*pair_keys, coalesce(relative_diff, lit(0.0)).alias("gap"), *join_keys)
    )
    ranked = with_position(comparisons, comparisons.columns)
    return (
        ranked.groupBy(*pair_keys)
        .agg(
            count("*").alias("comparisons"),
            count_distinct("actor_id").alias("actors"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
        .join(
            compute_group_medians(ranked, pair_keys, "gap").withColumnRenamed(
                "median", "median_gap"
            ),
            pair_keys,
        )
        .select(
            *pair_keys, "comparisons", "actors", "mean_gap", "median_gap", "max_gap"
        )
    )
