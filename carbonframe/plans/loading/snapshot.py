"""Publish a snapshot of a store as the Parquet tables that the analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from carbonframe.operators.joins import union_by_name
from carbonframe.schemas import ALL_TABLES, SERIES_AMOUNT_COLUMNS
from carbonframe.sources.store import Store
from carbonframe.sources.tables import SCHEMAS
from carbonframe.workspace import publish


def annual_series(store: Store) -> DataFrame:
    """Union the four annual tables, with the table name as ``series`` and a common ``amount``."""
    combined = union_by_name(
        store.read(name).selectExpr(
            "*", f"'{name}' AS series", f"double({amount_column}) AS amount"
        )
        for name, amount_column in SERIES_AMOUNT_COLUMNS.items()
    )
    return combined.select(*StructType.fromDDL(SCHEMAS["annual_series"]).names)


def publish_snapshot(store: Store, data_dir: str) -> None:
    """Write a consistent snapshot of all tables to ``data_dir``."""
    tables = {
        table.name: store.read(table.name).select(*table.columns)
        for table in ALL_TABLES
        if table.name not in SERIES_AMOUNT_COLUMNS
    }
    publish(data_dir, annual_series=annual_series(store), **tables)
