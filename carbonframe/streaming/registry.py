"""Streaming city registry, in which a city stays pending until its parent record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carbonframe.operators.dedupe import keep_first
from carbonframe.plans.places.harmonize import parse_city_lines, parse_subdivision_lines
from carbonframe.streaming.runner import ResultTable, StreamJob, join_streams
from carbonframe.workspace import broadcast_if_small

REGISTRY = ResultTable("city_registry", ["id"])

_CANDIDATE_COLUMNS = ("id", "name", "is_part_of", "file_no", "line_id")


def start_city_registry(
    locations: DataFrame, subdivisions: DataFrame, countries: DataFrame, job: StreamJob
) -> StreamJob:
    """Maintain :data:`REGISTRY` from raw location and subdivision streams and static country ids.

    Every city line is emitted as a candidate immediately. A ``waiting`` candidate is emitted again
    as ``registered`` once the join with the subdivision stream matches its parent.
    """

    def build_parent_lookup(places: DataFrame) -> DataFrame:
        parents = places.select(col("id").alias("is_part_of")).dropDuplicates()
        return parents.withColumn("status", lit("registered"))

    cities = (
        parse_city_lines(locations)
        .select(*_CANDIDATE_COLUMNS)
        .join(broadcast_if_small(build_parent_lookup(countries)), "is_part_of", "left")
    )
    pending_df = cities.filter(col("status").isNull()).drop("status")
    resolved_df = join_streams(
        pending_df,
        build_parent_lookup(parse_subdivision_lines(subdivisions)),
        ["is_part_of"],
    )
    candidates = job.relay(
        cities.fillna("waiting", "status").unionByName(resolved_df), "candidates"
    )
    # "registered" sorts before "waiting", so registered candidates take precedence.
    deduplicated_df = keep_first(candidates, ["id"], ["status", "file_no", "line_id"])
    job.publish(deduplicated_df.select(*_CANDIDATE_COLUMNS, "status"), REGISTRY)
    return job
