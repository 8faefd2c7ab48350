"""Low-cost profiling of very large sources with coverage sketches and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_estimate,
    xxhash64,
)

from carbonframe.functions.sketches import hll_sketch, theta_sketch
from carbonframe.operators.ordering import with_position

SAMPLE_ROWS = 50


def build_actor_summaries(emissions: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of the actor ids for each source and year."""
    return (
        # Pre-aggregate by actor with a plain hash aggregate, so far fewer rows reach the sketches.
        emissions.groupBy("datasource_id", "year", "actor_id")
        .count()
        .groupBy("datasource_id", "year")
        .agg(
            F.sum("count").alias("row_count"),
            hll_sketch(col("actor_id")).alias("actors"),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct actor counts over a cube of source and year.

    Summaries of later loads can be appended to ``summaries`` without rescanning the source rows.
    """
    return summaries.cube("datasource_id", "year").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("actors")).alias("approx_actors"),
    )


def estimate_source_overlap(emissions: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the actor-years covered by each pair of sources.

    Each source is reduced to one theta sketch of bounded size, so the cost of the pairwise
    comparison depends only on the number of sources.
    """
    coverage = (
        emissions.select("datasource_id", "actor_id", "year")
        .distinct()
        .groupBy(col("datasource_id").alias("source"))
        .agg(theta_sketch("actor_id", "year").alias("sketch"))
        .withColumn("size", theta_sketch_estimate("sketch"))
    )
    ranked = with_position(coverage, ["source"])
    sketches_a, sketches_b = (
        ranked.toDF(*(f"{name}_{side}" for name in ranked.columns)) for side in "ab"
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = col("size_a") + col("size_b") - col("both")
    return (
        sketches_b.filter(col("position_b") > 1)
        # The input is small but each row is expensive, so repartition explicitly for parallelism.
        .repartition(
            emissions.sparkSession.sparkContext.defaultParallelism, "position_b"
        )
        .withColumn("position_a", explode(sequence(lit(1), col("position_b") - 1)))
        .join(sketches_a, "position_a")
        .withColumn("both", least(intersection_size, "size_a", "size_b"))
        .withColumn("overlap", col("both") / union_size)
        .select("source_a", "source_b", "size_a", "size_b", "overlap")
    )


def sample_per_source(
    emissions: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample each source uniformly. ``weight`` is the number of rows each sampled row represents.

    Rows are ranked by a hash of their id, so the sample is independent of partitioning.
    Spark keeps only the top-ranked rows of each map task, so no source is shuffled in full.
    """
    sample_window = Window.partitionBy("datasource_id").orderBy(
        xxhash64("id", lit(seed)), "id"
    )
    weight = count("*") / least(count("*"), lit(sample_size))
    return (
        emissions.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= sample_size)
        .join(
            emissions.groupBy("datasource_id").agg(weight.alias("weight")),
            "datasource_id",
        )
        .select("id", "datasource_id", "actor_id", "year", "sector", "units", "weight")
    )
