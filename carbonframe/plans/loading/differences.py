"""Diff the store against its source packages to show what a rebuild would drop, add or change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline_outer,
    lit,
    when,
)

from carbonframe.functions.parsing import format_count
from carbonframe.operators import constraints
from carbonframe.operators.joins import union_by_name
from carbonframe.plans.loading import quarantine
from carbonframe.schemas import (
    ALL_TABLES,
    AUDIT_COLUMNS,
    GAS,
    SERIES_AMOUNT_COLUMNS,
    Field,
    Table,
)
from carbonframe.sources import packages
from carbonframe.sources.tables import read_table

_FIELD_DIFFS_SCHEMA = (
    "array<struct<column_name: string, stored_value: string, delivered_value: string>>"
)


def compare_with_packages(
    spark: SparkSession, packages_dir: str, tables_dir: str
) -> DataFrame:
    """Compare stored tables with the CSV packages in a manifest, without modifying either."""
    records = packages.read_records(
        spark, packages.list_table_files(spark, packages_dir)
    )
    return diff_rows(read_stored_rows(spark, tables_dir), get_delivered_rows(records))


def diff_rows(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return one row per ``only_stored`` or ``only_delivered`` id and one per ``changed`` field.

    All tables are compared in a single join. Strings must match exactly, while numbers and
    timestamps compare by value. NaN equals NaN, and null equals only null. Audit columns are ignored.
    """
    table_name = col("table_name")
    column_name_cases = (
        when(
            table_name == table.name,
            lit([field.name for field in _get_compared_fields(table)]),
        )
        for table in ALL_TABLES
    )
    fields = arrays_zip(coalesce(*column_name_cases), "stored", "delivered").cast(
        _FIELD_DIFFS_SCHEMA
    )
    changed_fields = F.filter(
        fields, lambda x: ~x["stored_value"].eqNullSafe(x["delivered_value"])
    )
    diff_type = (
        when(col("delivered").isNull(), "only_stored")
        .when(col("stored").isNull(), "only_delivered")
        .otherwise("changed")
    )
    join_keys = ["table_name", "row_id"]
    return (
        stored_df.join(delivered_df, join_keys, "full")
        .select(
            *join_keys,
            diff_type.alias("difference"),
            "folder",
            inline_outer(changed_fields),
        )
        .filter((col("difference") != "changed") | col("column_name").isNotNull())
        .select(
            *join_keys,
            "column_name",
            "difference",
            "folder",
            "stored_value",
            "delivered_value",
        )
    )


def read_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read each row as ``table_name``, ``row_id`` and its ``stored`` values in schema order."""
    series = read_table(spark, tables_dir, "annual_series")
    series_name = col("series")

    def build_series_values(table: Table) -> Column:
        def get_value(field: Field) -> Column:
            if field.name != SERIES_AMOUNT_COLUMNS.get(table.name):
                return col(field.name)
            return format_count("amount") if field.type == "bigint" else col("amount")

        return _canonical_values(table, get_value)

    def read_table_rows(table: Table) -> DataFrame:
        df = read_table(spark, tables_dir, table.name)
        return df.select(lit(table.name), "id", build_series_values(table))

    series_tables = [
        table for table in ALL_TABLES if table.name in SERIES_AMOUNT_COLUMNS
    ]
    # A series with no package table has no columns to compare, but a rebuild would drop its rows.
    value_cases = [
        *(
            when(series_name == table.name, build_series_values(table))
            for table in series_tables
        ),
        array(),
    ]
    dfs = [
        read_table_rows(table)
        for table in ALL_TABLES
        if table not in (GAS, *series_tables)
    ]
    dfs.append(series.select(series_name, "id", coalesce(*value_cases)))
    return union_by_name(df.toDF("table_name", "row_id", "stored") for df in dfs)


def get_delivered_rows(records: DataFrame) -> DataFrame:
    """Return ``table_name``, ``row_id``, ``folder`` and ``delivered`` values of loadable records."""
    table_name = col("table_name")
    value_cases = (
        when(
            table_name == table.name, _canonical_values(table, constraints.typed_value)
        )
        for table in ALL_TABLES
    )
    return (
        quarantine.classify_records(records)
        .filter(col("outcome") == quarantine.STORED)
        .select(
            table_name,
            col("id").alias("row_id"),
            "folder",
            coalesce(*value_cases).alias("delivered"),
        )
    )


def _canonical_values(table: Table, get_value: Callable[[Field], Column]) -> Column:
    """Serialize a row's values to strings that are equal if and only if the values are equal."""

    def to_canonical_string(field: Field) -> Column:
        value = get_value(field)
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0 if field.type == "double" else value).cast("string")

    return array(*map(to_canonical_string, _get_compared_fields(table)))


def _get_compared_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.name not in ("id", *AUDIT_COLUMNS)]
