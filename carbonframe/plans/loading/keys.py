"""Read the existing primary keys from a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonframe.operators.constraints import table_keys
from carbonframe.operators.joins import union_by_name
from carbonframe.sources.tables import read_table, source_table_name

REFERENCED_TABLES = ("datasource", "actor", "sector")
STORED_TABLES = (*REFERENCED_TABLES, "gwp", "targets", "emissions", "annual_series")


def read_keys(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Read the given tables' keys, treating each series in ``annual_series`` as its own table."""
    return union_by_name(
        table_keys(read_table(spark, data_dir, name), source_table_name(name))
        for name in table_names
    )
