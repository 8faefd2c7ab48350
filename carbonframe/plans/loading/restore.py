"""Export a full store as packages and restore it from the exported files.

The stored tables enforce no constraints, so they may contain rows that the loader would reject.
Those rows and their dependents are excluded, and the rest are written in dependency order.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from carbonframe.functions.parsing import timestamp_literal, format_count, format_value
from carbonframe.functions.text import marker_to_null
from carbonframe.operators import constraints
from carbonframe.operators.dependencies import resolve_dependencies
from carbonframe.operators.joins import union_by_name
from carbonframe.plans.loading import loader
from carbonframe.schemas import (
    ALL_TABLES,
    AUDIT_COLUMNS,
    GAS,
    GWP,
    POPULATION,
    SERIES_AMOUNT_COLUMNS,
    Table,
)
from carbonframe.session import run_concurrently
from carbonframe.sources import packages
from carbonframe.sources.delimited import write_csv
from carbonframe.sources.store import Store
from carbonframe.sources.tables import read_table
from carbonframe.workspace import broadcast_if_small, materialize, materialize_counted

PACKAGE_FOLDER = "store"

# The loader must accept microsecond timestamps in order to read an export.
TABLES = tuple(table.with_microseconds() for table in ALL_TABLES)

OVERVIEW_COLUMNS = (
    "table_name",
    "id",
    "name",
    "parent_id",
    "actor_id",
    "year",
    "amount",
    "units",
    "datasource_id",
    "created_at",
)

_HASH_COLUMNS = ("first_hash", "second_hash")
_NUM_BUCKETS = 256


def read_tables_as_strings(
    spark: SparkSession, data_dir: str, gas_time: datetime
) -> dict[str, DataFrame]:
    """Read all eleven tables with every value as a string in package format, or null.

    ``annual_series`` is split back into one table per series, and the gas table is derived from
    the gases that the GWP factors reference.
    """
    series = read_table(spark, data_dir, "annual_series")
    tables = {
        name: series.filter(col("series") == name).withColumnRenamed("amount", column)
        for name, column in SERIES_AMOUNT_COLUMNS.items()
    }
    tables |= {
        table.name: read_table(spark, data_dir, table.name)
        for table in ALL_TABLES
        if table != GAS and table.name not in tables
    }
    gases = tables[GWP.name].selectExpr("gas_id AS id", "gas_id AS name").distinct()
    tables[GAS.name] = gases.withColumns(
        dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(gas_time))
    )
    population_column = SERIES_AMOUNT_COLUMNS[POPULATION.name]
    tables[POPULATION.name] = tables[POPULATION.name].withColumn(
        population_column, format_count(population_column)
    )

    def format_as_strings(table: Table) -> DataFrame:
        df = tables[table.name].select(*table.columns)
        string_columns = (
            marker_to_null(format_value(name, dtype)).alias(name)
            for name, dtype in df.dtypes
        )
        return df.select(*string_columns)

    return {table.name: format_as_strings(table) for table in ALL_TABLES}


def validate_tables(texts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a rejection ``reason`` (null if valid) and a dependency level, ``wave``, to each table.

    A row is rejected if it cannot be loaded in any order. The reasons are ``invalid_value``,
    ``unresolved_reference`` (to a missing or rejected row) and ``loop`` (part of a cycle, or
    dependent on one). Independent tables are validated concurrently.
    """
    spark, validated = texts[GAS.name].sparkSession, {}
    while pending := [table for table in TABLES if table.name not in validated]:
        ready = [
            table
            for table in pending
            if {field.references for field in table.foreign_keys}
            <= {table.name, *validated}
        ]
        tasks = [
            partial(_validate_table, table, texts[table.name], validated)
            for table in ready
        ]
        validated |= zip(
            [table.name for table in ready], run_concurrently(spark, tasks)
        )
    return validated


def held_back(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``id``, ``reason`` and JSON ``row`` of each rejected row."""
    return union_by_name(
        judged[table.name]
        .dropna(subset="reason")
        .select(lit(table.name), "id", "reason", to_json(struct(*table.columns)))
        .toDF("table_name", "id", "reason", "row")
        for table in TABLES
    )


def write_packages(judged: Mapping[str, DataFrame], packages_dir: str) -> None:
    """Write the valid rows as one package in dependency order, overwriting any previous export."""

    def write_table(table: Table) -> None:
        valid_rows = _filter_valid_rows(judged[table.name])
        ordered_rows = (
            valid_rows.orderBy("wave", "id")
            if _self_reference_columns(table)
            else valid_rows
        )
        path = packages.table_file_path(packages_dir, PACKAGE_FOLDER, table)
        write_csv(ordered_rows.select(*table.columns), path)

    spark = judged[GAS.name].sparkSession
    run_concurrently(spark, [partial(write_table, table) for table in TABLES])
    packages.write_manifest(spark, packages_dir, [PACKAGE_FOLDER])


def load_store(spark: SparkSession, packages_dir: str, store_dir: str) -> Store:
    """Load an export into an empty store with the standard loader, failing on any rejected file."""
    if Store(spark, store_dir).version:
        raise FileExistsError(f"The store {store_dir} is not empty.")
    rules = loader.LoadRules(TABLES, multi_line=True)
    log = loader.load_packages(spark, packages_dir, store_dir, rules)
    if rejected := [
        entry.table_name for entry in log if entry.status == loader.REJECTED
    ]:
        raise ValueError(
            f"The loader rejected {rejected[0]}; see the violations in {store_dir}."
        )
    return Store(spark, store_dir)


def diff_against_store(judged: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Return each mismatched ``row`` with its ``surplus``: store count minus export count.

    Matching rows cancel out in signed hash sums, which are aggregated map-side. Only the rows in
    mismatched buckets are shuffled, to identify the differences.
    """

    def to_signed_hashes(table: Table, df: DataFrame, sign: int) -> DataFrame:
        row = array(*(format_value(field.name, field.type) for field in table.fields))
        hashed = df.select(lit(table.name), row, lit(sign), *_row_hashes(table))
        return hashed.toDF("table_name", "row", "surplus", *_HASH_COLUMNS)

    exported = (
        to_signed_hashes(
            table,
            _filter_valid_rows(judged[table.name]).select(*_typed_columns(table)),
            -1,
        )
        for table in TABLES
    )
    restored = (to_signed_hashes(table, store.read(table.name), 1) for table in TABLES)
    return (
        _filter_mismatched_buckets(union_by_name([*exported, *restored]))
        .groupBy("table_name", "row")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def build_overview(store: Store) -> DataFrame:
    """Union all tables into a common schema, with each table's numeric measure as ``amount``."""

    def to_common_schema(table: Table) -> DataFrame:
        amount_mapping = {
            f.name: "amount" for f in table.fields if f.type in ("double", "bigint")
        }
        df = store.read(table.name).withColumnsRenamed(
            {**amount_mapping, "is_part_of": "parent_id"}
        )
        return df.withColumn("table_name", lit(table.name))

    return union_by_name(map(to_common_schema, TABLES)).select(*OVERVIEW_COLUMNS)


def _validate_table(
    table: Table, texts: DataFrame, judged: Mapping[str, DataFrame]
) -> DataFrame:
    reason = when(constraints.violates_value_rule([table]), "invalid_value")
    no_defaults = array().cast("array<string>")
    df = texts.withColumns({"table_name": lit(table.name), "defaulted": no_defaults})
    for field in table.foreign_keys:
        if field.references != table.name:
            # Dangling references are usually rare, so broadcast them to avoid shuffling the rows.
            dangling_column = f"unknown_{field.name}"
            referenced_ids = (
                texts.select(col(field.name).alias("id")).dropna().distinct()
            )
            dangling_ids = referenced_ids.join(
                _filter_valid_rows(judged[field.references]), "id", "anti"
            )
            lookup = broadcast_if_small(dangling_ids.toDF(dangling_column))
            df = df.join(lookup, col(field.name) == col(dangling_column), "left")
            reason = reason.when(
                col(dangling_column).isNotNull(), "unresolved_reference"
            )
    df = materialize(
        df.select(*table.columns, reason.alias("reason")), compression="zstd"
    )
    if not _self_reference_columns(table):
        return df.withColumn("wave", lit(0))

    nodes = df.dropna(subset="id").select(
        "id",
        array_remove(array(*_self_reference_columns(table)), col("id")).alias("needs"),
        col("reason").isNotNull().alias("blocked"),
    )
    inherited_reason = when(col("blocked"), "unresolved_reference").when(
        isnull("wave"), "loop"
    )
    return materialize(
        df.join(resolve_dependencies(nodes), "id", "left").select(
            *table.columns, coalesce("reason", inherited_reason).alias("reason"), "wave"
        )
    )


def _row_hashes(table: Table) -> list[Column]:
    """Return differently seeded row hashes that distinguish null positions, and -0 from 0."""
    values = [
        format_value(f.name, f.type) if f.type == "double" else f.name
        for f in table.fields
    ]
    null_flags = [isnull(name) for name in table.columns]
    return [xxhash64(lit(seed), *null_flags, *values) for seed in _HASH_COLUMNS]


def _filter_mismatched_buckets(hashed_rows: DataFrame) -> DataFrame:
    """Keep the rows in buckets whose row count or hash sums differ between export and store."""
    bucketed = hashed_rows.withColumn("bucket", pmod(_HASH_COLUMNS[0], _NUM_BUCKETS))
    bucket_key = ["table_name", "bucket"]
    surplus = col("surplus")
    hash_mismatches = [
        F.sum(col(name).cast("decimal(20, 0)") * surplus) != 0 for name in _HASH_COLUMNS
    ]
    mismatched_buckets, mismatch_count = materialize_counted(
        bucketed.groupBy(*bucket_key)
        .agg(greatest(F.sum(surplus) != 0, *hash_mismatches).alias("is_uneven"))
        .filter("is_uneven")
    )
    return (
        bucketed.join(broadcast(mismatched_buckets), bucket_key, "semi")
        if mismatch_count
        else bucketed.filter(lit(False))
    )


def _self_reference_columns(table: Table) -> list[str]:
    return list(constraints.foreign_key_columns([table], within_table=True))


def _filter_valid_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(col("reason").isNull())


def _typed_columns(table: Table) -> list[Column]:
    return [constraints.typed_value(field) for field in table.fields]
