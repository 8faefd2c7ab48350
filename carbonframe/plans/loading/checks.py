"""Data quality reports on delivered packages, for review before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    get,
    hll_sketch_estimate,
    length,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from carbonframe.functions.sketches import hll_sketch
from carbonframe.functions.text import marker_to_null, to_sorted_csv
from carbonframe.operators import constraints
from carbonframe.operators.constraints import KEY_COLUMNS
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.operators.ordering import with_position
from carbonframe.schemas import ALL_TABLES
from carbonframe.sources import packages
from carbonframe.sources.tables import source_table_name
from carbonframe.workspace import materialize

_TABLE_FILE_KEY = ["folder", "table_name"]


def build_load_plan(lines: DataFrame) -> DataFrame:
    """List every delivered file and missing folder with its load rank or the reason it is skipped."""
    file_key = ["folder", "file_name"]
    is_manifest = (col("folder") == "") & (col("file_name") == packages.MANIFEST)
    line_counts = (
        lines.filter(~is_manifest)
        .groupBy(*file_key)
        .agg(count("*").alias("line_count"))
    )
    entries = materialize(
        line_counts.join(packages.parse_manifest_folders(lines), "folder", "full")
    )
    status = (
        when(col("file_name").isNull(), "missing_folder")
        .when(col("folder_order").isNull(), "unlisted_folder")
        .when(col("load_order").isNull(), "not_a_table")
        .otherwise("load")
    )
    plan_df = packages.with_load_order(entries).select(
        *file_key, status.alias("status"), "line_count", "load_order"
    )
    load_rank = when(col("status") == "load", col("position")).cast("int")
    return (
        with_position(plan_df, [asc_nulls_last("load_order"), *file_key])
        .select(*file_key, "status", "line_count", load_rank.alias("load_rank"))
        .fillna(0, "line_count")
    )


def compare_file_layouts(lines: DataFrame) -> DataFrame:
    """Report each table file's schema mismatches and its counts of short, long and empty lines."""
    is_record = col("is_record")
    field_count_diff = size("fields") - size("header")
    count_conditions = {
        "records": is_record,
        "short_records": is_record & (field_count_diff < 0),
        "long_records": is_record & (field_count_diff > 0),
        "empty_lines": ~is_record & (col("line_id") != col("header_id")),
    }
    mismatch_columns = ("unknown_columns", "missing_required")
    return (
        _split_lines(lines)
        .groupBy(
            *_TABLE_FILE_KEY,
            *(to_sorted_csv(col(name)).alias(name) for name in mismatch_columns),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute null count, max length and approximate distinct count per table file and column."""
    is_record = col("is_record")
    value = col("value")
    return (
        _split_lines(lines)
        .select("*", posexplode("header").alias("slot", "column_name"))
        .withColumn("value", when(is_record, marker_to_null(get("fields", "slot"))))
        .groupBy(*_TABLE_FILE_KEY, "column_name")
        .agg(
            count_if(is_record).alias("records"),
            count_if(is_record & value.isNull()).alias("null_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(hll_sketch(value)).alias("approx_distinct"),
        )
    )


def find_duplicate_ids(records: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Find ids that appear in multiple records or already exist in the store."""
    return (
        constraints.record_keys(records, "load_order", "folder")
        .groupBy(*KEY_COLUMNS, "load_order", "folder")
        .count()
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            min_by("folder", "load_order").alias("first_folder"),
        )
        .join(
            stored_keys.withColumn("already_stored", lit(True)),
            list(KEY_COLUMNS),
            "left",
        )
        .filter((col("records") > 1) | col("already_stored"))
        .fillna(False, "already_stored")
        .withColumnsRenamed({"target": "table_name", "value": "row_id"})
        .select(
            "table_name", "row_id", "records", "files", "first_folder", "already_stored"
        )
    )


def find_dangling_references(records: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Find cross-table foreign key values that match neither a delivered nor a stored id.

    Ids and references are aggregated by value in one pass, so a hot key, such as a heavily
    referenced actor, collapses to a single row.
    """
    foreign_keys = constraints.foreign_key_columns(ALL_TABLES, within_table=False)
    is_referenced_table = col("target").isin(*foreign_keys.values())
    is_delivered = bool_or(col("column_name") == "id").over(
        Window.partitionBy(*KEY_COLUMNS)
    )
    return (
        constraints.extract_key_references(records, foreign_keys, with_ids=True)
        .filter(is_referenced_table)
        .groupBy("table_name", "column_name", *KEY_COLUMNS)
        .agg(count("*").alias("records"), F.min("line_id").alias("first_line_id"))
        .withColumn("is_delivered", is_delivered)
        .filter(~col("is_delivered"))
        .join(stored_keys.filter(is_referenced_table), list(KEY_COLUMNS), "anti")
        .select("table_name", "column_name", "value", "records", "first_line_id")
    )


def find_self_reference_violations(records: DataFrame) -> DataFrame:
    """Find same-table foreign keys that match the record itself, no record, or only later ones."""
    position = struct("load_order", "line_id")
    first_positions = (
        constraints.record_keys(records, position.alias("position"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("position").alias("first"))
    )
    foreign_keys = constraints.foreign_key_columns(ALL_TABLES, within_table=True)
    violation = (
        when(constraints.is_self_reference(), "self")
        .when(col("first").isNull(), "missing")
        .when(col("first") > position, "later")
    )
    return (
        skew_join(
            constraints.extract_key_references(records, foreign_keys),
            first_positions,
            KEY_COLUMNS,
            "left",
        )
        .select(
            "line_id",
            "table_name",
            "row_id",
            "column_name",
            "value",
            violation.alias("fault"),
        )
        .dropna(subset="fault")
    )


def find_stored_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys among the stored ``tables``, such as those left by manual edits."""
    all_foreign_keys = constraints.foreign_key_columns(ALL_TABLES)
    foreign_keys = {
        column: name for column, name in all_foreign_keys.items() if name in tables
    }
    primary_keys = union_by_name(
        constraints.table_keys(tables[name], name)
        for name in set(foreign_keys.values())
    )
    target_by_column = create_map(
        *(lit(name) for pair in foreign_keys.items() for name in pair)
    )
    return (
        union_by_name(
            df.withColumn("table_name", source_table_name(name))
            for name, df in tables.items()
        )
        .unpivot("table_name", list(foreign_keys), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("target", target_by_column[col("column_name")])
        .join(primary_keys, list(KEY_COLUMNS), "anti")
        .select("table_name", "column_name", "value", "row_count")
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split lines into fields, keeping headers so that files with no records still form a group."""
    return packages.with_fields(
        packages.join_file_metadata(lines, packages.describe_files(lines))
    )
