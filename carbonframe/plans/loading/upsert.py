"""Upsert files into a stored table without primary key conflicts on existing ids."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when

from carbonframe.functions.parsing import timestamp_literal
from carbonframe.operators import constraints
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import union_by_name
from carbonframe.schemas import AUDIT_COLUMNS, Table
from carbonframe.session import run_concurrently
from carbonframe.sources import files, packages
from carbonframe.sources.lookups import filter_by_ids
from carbonframe.sources.parts import FILE_PATH
from carbonframe.sources.store import Store
from carbonframe.workspace import broadcast_if_small, materialize


def upsert_touch(
    store: Store, table: Table, delivered: DataFrame, load_time: datetime
) -> DataFrame:
    """Insert the new ids in ``delivered``; for existing ids only refresh ``updated_at``.

    Stored values take precedence, so manual corrections survive a reload. Ids must be unique on
    both sides. Only the files that contain a matched id are rewritten, and nothing is committed.
    Returns the table with an ``action`` column: ``inserted``, ``touched`` or ``unchanged``.
    """
    if table.name not in store:
        store.replace(table.name, store.read(table.name))
    stored = store.read(table.name)
    delivered = materialize(delivered.select(*table.data_columns))
    # File path relative to the store root: table, folder and file name.
    relative_path = substring_index(FILE_PATH, "/", -3)
    matched = broadcast_if_small(
        filter_by_ids(stored.select("id", relative_path.alias("file")), delivered)
    )
    affected_files = {path for (path,) in matched.select("file").distinct().collect()}

    now = timestamp_literal(load_time)
    is_matched = col("file").isNotNull()
    rewritten = (
        stored.filter(relative_path.isin(affected_files))
        .join(matched, "id", "left")
        .withColumn("updated_at", when(is_matched, now).otherwise(col("updated_at")))
        .select(*stored.columns)
    )
    inserted = delivered.join(matched, "id", "anti").withColumns(
        dict.fromkeys(AUDIT_COLUMNS, now)
    )
    store.replace(
        table.name,
        union_by_name([rewritten, inserted]),
        _get_paths_excluding(store, table, affected_files),
    )

    action = when(is_matched, "touched").otherwise("inserted").alias("action")
    actions = delivered.join(matched, "id", "left").select("id", action)
    return (
        store.read(table.name).join(actions, "id", "left").fillna("unchanged", "action")
    )


def upsert_files(
    packages_dir: str,
    store: Store,
    table: Table,
    load_time: datetime,
    stored: DataFrame | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Merge a table's incoming files into the store and return the merged table.

    The merge target is ``stored`` if given, otherwise the store's own table. The first valid record
    per id is kept, and invalid records are written to ``<table>_skipped``. Foreign keys are not
    checked. The previous version of the table stays readable until the merge is committed.
    """
    table_files = packages.list_table_files(store.spark, packages_dir, [table])
    records = packages.read_records(
        store.spark, table_files, [table], multi_line
    ).withColumn("reason", constraints.record_error([table]))
    order_columns = ["load_order", "line_id"]
    valid_records = records.filter(col("reason").isNull()).select(
        *order_columns, *constraints.typed_columns(table, load_time)
    )
    deduplicated = keep_first(
        valid_records.select(*order_columns, *table.data_columns), ["id"], order_columns
    )
    skipped = records.dropna(subset="reason").select(
        "folder", "line_id", *table.columns, "reason"
    )
    if stored is not None:
        store.replace(table.name, stored)
    merged, _ = run_concurrently(
        store.spark,
        [
            partial(upsert_touch, store, table, deduplicated, load_time),
            partial(store.replace, f"{table.name}_skipped", skipped),
        ],
    )
    store.commit()
    return merged


def _get_paths_excluding(
    store: Store, table: Table, excluded_files: set[str]
) -> list[str]:
    """Return the table's paths without ``excluded_files``, expanding affected folders to files."""
    affected_dirs, paths = {path.rpartition("/")[0] for path in excluded_files}, []
    for path in store.paths(table.name):
        if path in affected_dirs:
            names = files.list_names(store.spark, files.join(store.path, path))
            paths += [files.join(path, name) for name in names]
        else:
            paths.append(path)
    return [path for path in paths if path not in excluded_files]
