"""Cluster emissions time series by their shape over a decade, independent of scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
)

from carbonframe.operators.kmeans import refine_clusters
from carbonframe.operators.ordering import with_position
from carbonframe.plans.series.timelines import SERIES_KEYS

NUM_CLUSTERS = 4
WINDOW_YEARS = 10
# A max/min ratio above this indicates a unit error rather than a trend.
MAX_SPREAD = 10


def build_shape_vectors(totals: DataFrame, last_year: int) -> DataFrame:
    """Return each complete decade's mean-normalized ``vector`` and ``rise`` (last/first ratio)."""
    amounts = col("amounts")
    return (
        totals.filter(col("year").between(last_year - WINDOW_YEARS + 1, last_year))
        .filter(col("amount") > 0)
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct("year", "amount")))["amount"].alias(
                "amounts"
            )
        )
        .filter(size(amounts) == WINDOW_YEARS)
        .filter(array_max(amounts) <= MAX_SPREAD * array_min(amounts))
        .withColumn(
            "mean", sum(amounts[index] for index in range(WINDOW_YEARS)) / WINDOW_YEARS
        )
        .select(
            *SERIES_KEYS,
            array(
                *(amounts[index] / col("mean") for index in range(WINDOW_YEARS))
            ).alias("vector"),
            (amounts[WINDOW_YEARS - 1] / amounts[0]).alias("rise"),
        )
    )


def cluster_shapes(shape_vectors: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``distance`` using k-means, initialized from the quartiles of ``rise``.

    Low cluster ids therefore tend to contain falling series and high ids rising ones.
    """
    ranked = with_position(shape_vectors, ["rise", *SERIES_KEYS])
    bucket_size, remainder = divmod(ranked.count(), NUM_CLUSTERS)
    boundaries = (
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, NUM_CLUSTERS)
    )
    quartile = sum((col("position") > boundary).cast("int") for boundary in boundaries)
    return refine_clusters(ranked.withColumn("cluster", quartile), WINDOW_YEARS)


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and centroid (``mean_shape``)."""
    centroid = array(*(avg(col("vector")[index]) for index in range(WINDOW_YEARS)))
    return clustered.groupBy("cluster").agg(
        count("*").alias("size"), centroid.alias("mean_shape")
    )
