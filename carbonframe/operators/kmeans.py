"""Lloyd's k-means, initialized from a given cluster assignment.

Spark ML's ``KMeans`` initializes its centroids randomly, so its result depends on how the data is
partitioned. Initializing from an assignment makes runs deterministic, and the result never fits
worse than that assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

Centroids = dict[int, list[float]]

# Stop iterating once at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
# Centroids are rounded so that floating-point summation order cannot change a point's cluster.
CENTROID_DIGITS = 12


def refine_clusters(points: DataFrame, dimensions: int) -> DataFrame:
    """Refine the ``cluster`` of each ``vector`` and add its ``distance`` to the cluster centroid.

    ``points`` is scanned once per iteration, so it should be materialized. Only the centroids are
    collected to the driver.
    """
    assignment = col("cluster")
    centroids, _ = _update_centroids(points, dimensions, assignment, assignment)
    if not centroids:
        return points.withColumn("distance", lit(None).cast("double"))
    while True:
        new_assignment = _nearest_centroid(centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            points, dimensions, assignment, new_assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        assignment, centroids = new_assignment, new_centroids
    assigned_centroid = coalesce(
        *(
            when(col("cluster") == label, _centroid_literal(centroid))
            for label, centroid in centroids.items()
        )
    )
    return points.withColumn("cluster", assignment).withColumn(
        "distance", sqrt(_squared_distance(assigned_centroid))
    )


def _update_centroids(
    points: DataFrame, dimensions: int, old: Column, new: Column
) -> tuple[Centroids, float]:
    """Return the centroids for the ``new`` assignment and the fraction of points it reassigns."""
    means = (
        F.round(avg(col("vector")[index]), CENTROID_DIGITS)
        for index in range(dimensions)
    )
    clusters = (
        points.select("vector", old.alias("old"), new.alias("new"))
        .groupBy("new")
        .agg(
            array(*means).alias("centre"),
            count("*").alias("members"),
            count_if(col("old") != col("new")).alias("moved"),
        )
        .collect()
    )
    point_count = sum(cluster.members for cluster in clusters)
    reassigned_count = sum(cluster.moved for cluster in clusters)
    return {
        cluster.new: cluster.centre for cluster in sorted(clusters)
    }, reassigned_count / max(point_count, 1)


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        struct(
            _squared_distance(_centroid_literal(centroid)).alias("gap"),
            lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    )
    return array_min(array(*candidates))["label"]


def _squared_distance(centroid: Column) -> Column:
    deltas = zip_with("vector", centroid, lambda x, mean: x - mean)
    return aggregate(deltas, lit(0.0), lambda acc, delta: acc + delta * delta)


def _centroid_literal(centroid: list[float]) -> Column:
    return expr("array(" + ", ".join(f"{value!r}D" for value in centroid) + ")")
