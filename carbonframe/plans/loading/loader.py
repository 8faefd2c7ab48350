"""Load packages into a store, atomically per file.

Rows, violations and the load log are committed together, so a load can be interrupted at any point
and resumed without losing or duplicating rows. Every stored row records its source in the
``package`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id

from carbonframe.functions.parsing import timestamp_literal
from carbonframe.operators import constraints
from carbonframe.operators.constraints import KEY_COLUMNS
from carbonframe.operators.joins import union_by_name
from carbonframe.plans.loading.verdicts import (
    MAX_BATCH_FILES,
    explain_rejections,
    validate_files,
    extract_key_usages,
)
from carbonframe.schemas import ALL_TABLES, AUDIT_COLUMNS, Table
from carbonframe.session import run_concurrently
from carbonframe.sources import packages
from carbonframe.sources.lookups import filter_by_ids
from carbonframe.sources.store import Store
from carbonframe.workspace import materialize

LOADED = "loaded"
REJECTED = "rejected"
NOT_REACHED = "not_reached"

VIOLATIONS = "violations"
PACKAGE = "package"


@dataclass(frozen=True)
class LoadRules:
    """Options that control what a load accepts and how it handles rejected files."""

    # Tables to load; files for other tables are ignored. See also ``Table.with_microseconds``.
    tables: Sequence[Table] = ALL_TABLES
    # Skip a rejected file permanently, instead of stopping and retrying it on the next run.
    keep_going: bool = False
    # Allow line breaks inside quoted fields.
    multi_line: bool = False
    # Keys held outside the store that foreign keys may reference.
    outside_keys: DataFrame | None = None
    # Default for audit timestamps that a file omits.
    load_time: datetime = field(default_factory=partial(datetime.now, timezone.utc))


@dataclass(frozen=True)
class LoadLogEntry:
    """The load result for one table file."""

    folder: str
    table_name: str
    records: int
    status: str


def read_log(store: Store) -> dict[tuple[str, str], LoadLogEntry]:
    """Return the latest log entry per folder and table, in the order the files were first seen."""
    entries = (LoadLogEntry(**entry) for entry in store.notes.get("files", []))
    return {(entry.folder, entry.table_name): entry for entry in entries}


def load_packages(
    spark: SparkSession,
    packages_dir: str,
    store_dir: str,
    rules: LoadRules | None = None,
    max_files: int | None = None,
    files_per_commit: int = MAX_BATCH_FILES,
) -> list[LoadLogEntry]:
    """Load the manifest's pending files into the store and return this run's log entries.

    ``max_files`` limits the number of files in this run. A lower ``files_per_commit`` means less
    reprocessing after a crash, but more scans of the stored keys.
    """
    rules = rules or LoadRules()
    files_per_commit = min(files_per_commit, MAX_BATCH_FILES)
    store = Store(spark, store_dir)
    terminal_statuses = (LOADED, REJECTED) if rules.keep_going else (LOADED,)
    completed = {
        file_key
        for file_key, entry in read_log(store).items()
        if entry.status in terminal_statuses
    }
    table_files = packages.list_table_files(spark, packages_dir, rules.tables)
    pending = [
        file for file in table_files if (file.folder, file.table.name) not in completed
    ][:max_files]

    log: list[LoadLogEntry] = []
    for start in range(0, len(pending), files_per_commit):
        batch = pending[start : start + files_per_commit]
        batch_files = [(file.folder, file.table) for file in batch]
        records = packages.read_records(spark, batch, rules.tables, rules.multi_line)
        log += _load_batch(store, records, batch_files, rules)
        if not rules.keep_going and any(entry.status == REJECTED for entry in log):
            break
    return log


def append_files(
    packages_dir: str,
    store_dir: str,
    table: Table,
    existing_df: DataFrame,
    external_keys: DataFrame,
    multi_line: bool = False,
) -> list[LoadLogEntry]:
    """Append a table's valid files, seeding it from ``existing_df`` if it is not in the store."""
    store = Store(existing_df.sparkSession, store_dir)
    if table.name not in store:
        store.replace(
            table.name, existing_df.withColumn(PACKAGE, lit(None).cast("string"))
        )
        store.commit()
    rules = LoadRules(
        [table], keep_going=True, multi_line=multi_line, outside_keys=external_keys
    )
    return load_packages(store.spark, packages_dir, store_dir, rules)


def validate_and_append(
    store: Store,
    table: Table,
    df: DataFrame,
    package: str,
    rules: LoadRules | None = None,
) -> LoadLogEntry:
    """Append a DataFrame to a table in row order, applying the same validation as for a file."""
    records = constraints.conform_to_schema(df, table).withColumns(
        {
            "folder": lit(package),
            "table_name": lit(table.name),
            "load_order": lit(1),
            "line_id": monotonically_increasing_id(),
            "unknown_columns": array().cast("array<string>"),
            "defaulted": lit(list(AUDIT_COLUMNS)),
            "surplus": lit(0),
            **{name: lit(None).cast("string") for name in AUDIT_COLUMNS},
        }
    )
    rules = replace(rules or LoadRules(), tables=[table])
    (entry,) = _load_batch(store, materialize(records), [(package, table)], rules)
    return entry


def to_table_rows(records: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Select one table's records and convert them to the stored schema."""
    return records.filter(col("table_name") == table.name).select(
        *constraints.typed_columns(table, load_time), col("folder").alias(PACKAGE)
    )


def _load_batch(
    store: Store,
    records: DataFrame,
    batch_files: Sequence[tuple[str, Table]],
    rules: LoadRules,
) -> list[LoadLogEntry]:
    """Validate, write and commit the records of ``batch_files``, which must be in load order."""
    stored_keys = _read_matching_keys(
        store, records, [table for _, table in batch_files], rules.outside_keys
    )
    validation = validate_files(records, rules.tables, stored_keys, rules.keep_going)
    last_attempted = (
        len(batch_files)
        if rules.keep_going
        else min(validation.rejected, default=len(batch_files))
    )

    entries = {}
    for load_order, (folder, table) in enumerate(batch_files, start=1):
        outcome = REJECTED if load_order in validation.rejected else LOADED
        status = outcome if load_order <= last_attempted else NOT_REACHED
        entries[load_order] = LoadLogEntry(
            folder, table.name, validation.records[load_order], status
        )
    loaded_entries = {
        load_order: entry
        for load_order, entry in entries.items()
        if entry.status == LOADED
    }
    tables_with_new_rows = {
        entry.table_name for entry in loaded_entries.values() if entry.records
    }
    accepted_df = records.filter(col("load_order").isin(list(loaded_entries)))

    def write_rows(table: Table) -> None:
        source_df = (
            accepted_df
            if table.name in tables_with_new_rows
            else accepted_df.filter(lit(False))
        )
        store.append(table.name, to_table_rows(source_df, table, rules.load_time))

    def write_violations() -> None:
        violations = explain_rejections(records, rules.tables, stored_keys, validation)
        store.append(
            VIOLATIONS,
            violations.withColumn("found_at", timestamp_literal(rules.load_time)),
        )

    tables_to_write = [
        table
        for table in rules.tables
        if table.name in tables_with_new_rows or table.name not in store
    ]
    violation_tasks = [write_violations] if validation.rejected else []
    run_concurrently(
        store.spark,
        [*violation_tasks, *(partial(write_rows, table) for table in tables_to_write)],
    )
    log = read_log(store) | {
        (entry.folder, entry.table_name): entry for entry in entries.values()
    }
    store.notes["files"] = [asdict(entry) for entry in log.values()]
    store.commit()
    return list(entries.values())


def _read_matching_keys(
    store: Store,
    records: DataFrame,
    tables: Sequence[Table],
    external_keys: DataFrame | None,
) -> DataFrame:
    """Return the existing keys that the records use as ids or foreign keys.

    For a small batch, only row groups whose Bloom filters may contain one of the keys are read.
    """
    batch_keys = extract_key_usages(records, tables).select(*KEY_COLUMNS).distinct()
    table_names = {
        *(table.name for table in tables),
        *constraints.foreign_key_columns(tables).values(),
    }
    stored_tables = [name for name in table_names if name in store]
    if not stored_tables and external_keys is None:
        return batch_keys.filter(lit(False))
    batch_keys = materialize(batch_keys)

    def lookup_stored_keys(name: str) -> DataFrame:
        lookup_ids = batch_keys.filter(col("target") == name).select(
            col("value").alias("id")
        )
        return constraints.table_keys(filter_by_ids(store.read(name), lookup_ids), name)

    key_dfs = run_concurrently(
        store.spark, [partial(lookup_stored_keys, name) for name in stored_tables]
    )
    if external_keys is not None:
        key_dfs.append(external_keys.join(batch_keys, list(KEY_COLUMNS), "semi"))
    return materialize(union_by_name(key_dfs).distinct())
