"""Export stored tables as packages, with one folder per source and one dataset per table.

::

    <output folder>/packages/manifest.txt
    <output folder>/packages/<source>/processed/<table>.csv/part-*.csv

To read them, the loader must allow quoted line breaks and microseconds. The manifest lists the
sources of top-level places first. Sources that reference each other's places have no valid load
order; :mod:`carbonframe.plans.loading.restore` exports a whole store in an order that always loads.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from carbonframe.functions.numbers import is_finite
from carbonframe.functions.parsing import format_count, format_value
from carbonframe.functions.text import safe_folder_name
from carbonframe.operators.joins import union_by_name
from carbonframe.plans.hierarchy.structure import assign_load_waves
from carbonframe.schemas import ACTOR, POPULATION, SERIES_AMOUNT_COLUMNS, TOTALS
from carbonframe.session import run_concurrently
from carbonframe.sources import files
from carbonframe.sources.delimited import read_written_csv, write_csv
from carbonframe.sources.packages import processed_folder, write_manifest
from carbonframe.sources.tables import build_string_schema
from carbonframe.workspace import materialize

_PARTITION_COLUMNS = ("source", "table")


def split_series(annual_series: DataFrame) -> dict[str, DataFrame]:
    """Return one table per series name, keeping ``units`` if its schema or any row has units."""
    unit_counts = annual_series.groupBy("series").agg(count("units")).collect()
    return {
        name: annual_series.filter(col("series") == name)
        .drop("series", *([] if has_units or name == TOTALS.name else ["units"]))
        .withColumnRenamed("amount", SERIES_AMOUNT_COLUMNS.get(name, "amount"))
        for name, has_units in unit_counts
    }


def export_packages(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the ``actor`` and fact tables, overwriting any previous export, and read them back."""
    spark = tables[ACTOR.name].sparkSession
    root = files.join(output_dir, "packages")
    source = safe_folder_name(col("datasource_id")).alias("source")

    def write_table(name: str, df: DataFrame, mode: str, *order_by: Column) -> None:
        formatted_columns = {
            column: format_value(column, dtype) for column, dtype in tables[name].dtypes
        }
        if name == POPULATION.name:
            formatted_columns[SERIES_AMOUNT_COLUMNS[name]] = format_count(
                SERIES_AMOUNT_COLUMNS[name]
            )
        output_df = df.withColumns(
            {**formatted_columns, "source": source, "table": lit(name)}
        )
        if order_by:
            output_df = output_df.orderBy(*_PARTITION_COLUMNS, *order_by)
        write_csv(
            output_df.drop("wave"),
            root,
            _PARTITION_COLUMNS,
            mode,
            rebalance=not order_by,
        )

    waves = assign_load_waves(tables[ACTOR.name]).select("id", "wave")
    actors = materialize(tables[ACTOR.name].join(waves, "id"))
    write_table(ACTOR.name, actors, "overwrite", asc_nulls_last("wave"), asc("id"))
    for name in sorted(tables.keys() - {ACTOR.name}):
        write_table(name, tables[name], "append")

    folders = [name.removeprefix("source=") for name in files.list_names(spark, root)]
    package_paths = run_concurrently(
        spark,
        [
            partial(_move_partitions_to_package, spark, root, folder)
            for folder in folders
        ],
    )
    wave_stats = (
        actors.dropna(subset="wave").groupBy(source).agg(F.min("wave"), avg("wave"))
    )
    actor_folders = [
        row.source
        for row in sorted(wave_stats.collect(), key=lambda row: (row[1:], row))
    ]
    write_manifest(spark, root, dict.fromkeys([*actor_folders, *folders]))

    table_paths = (
        [paths[name] for paths in package_paths if name in paths] for name in tables
    )
    read_tasks = [
        partial(_read_with_matching_schema, *args)
        for args in zip(tables.values(), table_paths)
    ]
    return dict(zip(tables, run_concurrently(spark, read_tasks)))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per source and table to detect corrupt text, numbers or timestamps."""
    return (
        union_by_name(_compute_row_metrics(name, df) for name, df in tables.items())
        .groupBy("datasource_id", "table_name")
        .agg(
            count("*").alias("row_count"),
            F.sum("text_length").alias("text_length"),
            F.sum("magnitude").alias("magnitude"),
            F.max("created_at").alias("last_created"),
        )
    )


def _move_partitions_to_package(
    spark: SparkSession, root: str, folder: str
) -> dict[str, str]:
    """Move a source's new partitions into the package layout and return their paths by table."""
    processed_dir = processed_folder(root, folder)
    paths = {}
    files.move(spark, files.join(root, f"source={folder}"), processed_dir)
    for partition in files.list_names(spark, processed_dir):
        name = partition.removeprefix("table=")
        path = paths[unquote(name)] = files.join(processed_dir, f"{name}.csv")
        files.move(spark, files.join(processed_dir, partition), path)
    return paths


def _read_with_matching_schema(like: DataFrame, paths: list[str]) -> DataFrame:
    schema = StructType.fromDDL(build_string_schema(like.columns))
    raw_df = read_written_csv(like.sparkSession, paths, schema)
    utc_timestamps = {
        name: concat(name, lit("Z"))
        for name, dtype in like.dtypes
        if dtype == "timestamp"
    }
    return raw_df.withColumns(utc_timestamps).select(
        *(col(name).cast(dtype) for name, dtype in like.dtypes)
    )


def _compute_row_metrics(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    magnitudes = (
        when(is_finite(name), F.abs(name)).otherwise(0.0) for name in double_columns
    )
    return df.select(
        "datasource_id",
        lit(table_name).alias("table_name"),
        length(concat_ws("", *string_columns)).alias("text_length"),
        sum(magnitudes, lit(0.0)).alias("magnitude"),
        "created_at",
    )
