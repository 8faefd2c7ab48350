"""Upsert a new release of the location list into the stored cities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from carbonframe.functions.parsing import timestamp_literal
from carbonframe.functions.text import marker_to_null

CHANGE_COLUMNS = (
    "id",
    "name",
    "is_part_of",
    "old_name",
    "old_parent",
    "action",
    "updated_at",
)


def merge_release(
    actors: DataFrame, cities: DataFrame, merge_time: datetime
) -> DataFrame:
    """Upsert ``cities`` into ``actors``, adding ``old_name``, ``old_parent`` and ``action``.

    ``cities`` must be unique by id; rows without a name are ignored. Non-city actors are never
    modified and get a null ``action``. Retired cities are retained because facts reference them.
    """
    release = cities.filter(marker_to_null(col("name")).isNotNull()).select(
        "id",
        col("name").alias("new_name"),
        col("is_part_of").alias("new_parent"),
        col("datasource_id").alias("new_source"),
    )
    is_renamed = col("name") != col("new_name")
    is_moved = ~col("is_part_of").eqNullSafe(col("new_parent"))
    action = (
        when(col("type").isNull(), "added")
        .when(col("type") != "city", None)
        .when(col("new_name").isNull(), "retired")
        .when(is_renamed & is_moved, "renamed_moved")
        .when(is_renamed, "renamed")
        .when(is_moved, "moved")
        .otherwise("unchanged")
    )
    merge_timestamp = timestamp_literal(merge_time)
    is_added = col("action") == "added"
    is_changed = ~col("action").isin("retired", "unchanged")
    updates = {
        "name": (is_changed, col("new_name")),
        "is_part_of": (is_changed, col("new_parent")),
        "updated_at": (is_changed, merge_timestamp),
        "type": (is_added, lit("city")),
        "datasource_id": (is_added, col("new_source")),
        "created_at": (is_added, merge_timestamp),
    }
    merged_columns = {
        name: when(condition, value).otherwise(col(name))
        for name, (condition, value) in updates.items()
    }
    changelog_columns = {
        "old_name": col("name"),
        "old_parent": col("is_part_of"),
        "action": action,
    }
    joined = actors.join(release, "id", "full")
    return (
        joined.withColumns(changelog_columns)
        .withColumns(merged_columns)
        .select(*actors.columns, *changelog_columns)
    )
