"""Load reports built from the store's load log and reconciled with its row counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from carbonframe.operators.joins import union_by_name
from carbonframe.plans.loading.loader import (
    LOADED,
    NOT_REACHED,
    PACKAGE,
    VIOLATIONS,
    LoadLogEntry,
    read_log,
)
from carbonframe.schemas import ALL_TABLES, Table
from carbonframe.sources import packages
from carbonframe.sources.store import Store
from carbonframe.sources.tables import create_local_df

_LOG_SCHEMA = "folder string, table_name string, records bigint, status string"


def build_load_report(
    spark: SparkSession, packages_dir: str, store_dir: str, multi_line: bool = False
) -> DataFrame:
    """Report each table file's ``records``, ``status`` and ``rows_stored`` in the store."""
    store = Store(spark, store_dir)
    log = read_log(store)
    table_files = packages.list_table_files(spark, packages_dir)
    unprocessed_files = [
        file for file in table_files if (file.folder, file.table.name) not in log
    ]
    entries = [
        *log.values(),
        *_build_not_reached_entries(spark, unprocessed_files, multi_line),
    ]
    row_packages = union_by_name(
        _get_row_packages(store, table).withColumn("table_name", lit(table.name))
        for table in ALL_TABLES
    )
    stored_counts = row_packages.groupBy("folder", "table_name").agg(
        F.count("*").alias("rows_stored")
    )
    return (
        create_local_df(spark, map(astuple, entries), _LOG_SCHEMA)
        .join(stored_counts, ["folder", "table_name"], "left")
        .fillna(0, "rows_stored")
    )


def build_growth_report(store: Store, table: Table) -> DataFrame:
    """Report ``bad_records``, ``status`` and cumulative ``table_rows`` for each file of a table."""
    log = [
        entry for entry in read_log(store).values() if entry.table_name == table.name
    ]
    counts_by_folder = dict(
        _get_row_packages(store, table).groupBy("folder").count().collect()
    )
    # Rows that predate the first load have a null package.
    folders = [None, *(entry.folder for entry in log)]
    _, *running_totals = accumulate(
        counts_by_folder.get(folder, 0) for folder in folders
    )
    rows = [(*astuple(entry), total) for entry, total in zip(log, running_totals)]
    bad_record_counts = (
        store.read(VIOLATIONS)
        .groupBy("folder", "table_name")
        .agg(count_distinct("line_id").alias("bad_records"))
    )
    return (
        create_local_df(store.spark, rows, f"{_LOG_SCHEMA}, table_rows bigint")
        .join(bad_record_counts, ["folder", "table_name"], "left")
        .select("folder", "records", "bad_records", "status", "table_rows")
        .fillna(0, "bad_records")
        .replace(LOADED, "appended", "status")
    )


def _get_row_packages(store: Store, table: Table) -> DataFrame:
    df = store.read(table.name)
    package = col(PACKAGE) if PACKAGE in df.columns else lit(None).cast("string")
    return df.select(package.alias("folder"))


def _build_not_reached_entries(
    spark: SparkSession, table_files: Sequence[packages.TableFile], multi_line: bool
) -> list[LoadLogEntry]:
    if not table_files:
        return []
    return [
        LoadLogEntry(file.folder, file.table.name, count, NOT_REACHED)
        for file, count in zip(
            table_files, packages.count_records(spark, table_files, multi_line)
        )
    ]
