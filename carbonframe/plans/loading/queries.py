"""Queries that validate and load the packages stored in the ``package_lines`` Parquet table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carbonframe.operators import constraints
from carbonframe.plans import defaults
from carbonframe.plans.loading import checks, quarantine, restore
from carbonframe.plans.loading.keys import REFERENCED_TABLES, STORED_TABLES, read_keys
from carbonframe.schemas import ACTOR, ALL_TABLES, EMISSIONS, SECTOR
from carbonframe.sources import files
from carbonframe.sources.packages import parse_records
from carbonframe.sources.store import Store
from carbonframe.sources.tables import read_table, read_tables
from carbonframe.workspace import materialize, new_scratch_path, publish


def manifest_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a load would read, their load order, and those it would silently skip."""
    return checks.build_load_plan(_read_package_lines(spark, data_dir))


def check_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header and row structure with its table's schema."""
    return checks.compare_file_layouts(_read_package_lines(spark, data_dir))


def profile_package_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every incoming column: nulls, lengths and approximate distinct count."""
    return checks.profile_columns(_read_package_lines(spark, data_dir))


def check_field_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every field that violates a column constraint. Writes the table ``field_violations``."""
    records = parse_records(_read_package_lines(spark, data_dir))
    violations = constraints.find_value_violations(records, ALL_TABLES).select(
        "line_id", "table_name", "row_id", "column_name", "rule", "value"
    )
    return publish(output_dir, field_violations=violations)["field_violations"]


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming ids that are duplicated or already stored."""
    stored_keys = read_keys(spark, data_dir, STORED_TABLES)
    return checks.find_duplicate_ids(
        parse_records(_read_package_lines(spark, data_dir)), stored_keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the referenced actors, sectors, gases and data sources that do not exist."""
    stored_keys = read_keys(spark, data_dir, REFERENCED_TABLES)
    return checks.find_dangling_references(
        parse_records(_read_package_lines(spark, data_dir)), stored_keys
    )


def check_self_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors and sectors whose parent or sovereign is missing, loaded later or themselves."""
    return checks.find_self_reference_violations(
        parse_records(_read_package_lines(spark, data_dir), [ACTOR, SECTOR])
    )


def check_stored_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dangling foreign keys in the stored tables. Parquet does not enforce key constraints."""
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    return checks.find_stored_orphans(tables)


def read_processed_emissions(
    spark: SparkSession, data_dir: str, load_time: datetime = defaults.RELEASE_TIME
) -> DataFrame:
    """Read all emissions files as one typed table, with null for each invalid value."""
    records = parse_records(_read_package_lines(spark, data_dir), [EMISSIONS])
    return records.filter(~constraints.has_invalid_layout()).select(
        "line_id",
        "folder",
        *constraints.typed_columns(EMISSIONS, load_time),
        constraints.count_type_errors(EMISSIONS).alias("invalid_fields"),
    )


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = defaults.RELEASE_TIME,
) -> DataFrame:
    """Load all valid records into the store at ``output_dir`` and quarantine the rest."""
    store = Store(spark, output_dir or new_scratch_path(spark, "store"))
    records = parse_records(_read_package_lines(spark, data_dir))
    return quarantine.load_with_quarantine(records, store, load_time).select(
        "line_id", "table_name", col("id").alias("row_id"), "outcome"
    )


def restore_store_from_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    gas_time: datetime = defaults.RELEASE_TIME,
) -> DataFrame:
    """Export all stored tables as packages, load them into an empty store and return its rows.

    Writes ``packages`` and the table ``held_back``. Fails unless the new store, at ``store_dir``,
    matches the exported rows in every column.
    """
    export_dir = output_dir or new_scratch_path(spark, "export")
    packages_dir = files.join(export_dir, "packages")
    validated = restore.validate_tables(
        restore.read_tables_as_strings(spark, data_dir, gas_time)
    )
    publish(export_dir, held_back=restore.held_back(validated))
    restore.write_packages(validated, packages_dir)
    store = restore.load_store(
        spark, packages_dir, store_dir or new_scratch_path(spark, "store")
    )
    if mismatches := restore.diff_against_store(validated, store).take(3):
        raise ValueError(
            f"The restored store differs from the export, as in {mismatches}."
        )
    return restore.build_overview(store)


def _read_package_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_lines")
