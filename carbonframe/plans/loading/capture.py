"""Ingest a data directory's raw text files into Parquet tables for the data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carbonframe.operators.joins import union_by_name
from carbonframe.operators.ordering import with_position
from carbonframe.plans.places import lists
from carbonframe.sources import files, packages
from carbonframe.sources.lines import POSITION_COLUMNS, scan_lines
from carbonframe.sources.parts import DataSets
from carbonframe.sources.tables import SCHEMAS, create_local_df
from carbonframe.workspace import publish


def ingest_raw_files(spark: SparkSession, data_dir: str, tables_dir: str) -> None:
    """Write ``package_lines`` and a table for each raw place list found in ``data_dir``."""
    sources = lists.read_sources(spark, data_dir)
    tables = {"package_lines": _read_package_lines(spark, data_dir)}
    if files.exists(spark, sources.countries.raw_path(data_dir)):
        country_tables = lists.read_countries(spark, data_dir, sources.countries)
        tables["countries_raw"], tables["sovereignty_raw"] = country_tables
    if files.exists(spark, sources.subdivisions.raw_path(data_dir)):
        subdivisions = lists.read_subdivisions(spark, data_dir, sources.subdivisions)
        tables["subdivisions_raw"] = _with_line_id(subdivisions, "line_id")
    if files.exists(spark, sources.locations.raw_path(data_dir)):
        locations = lists.read_locations(spark, data_dir, sources.locations)
        tables["locations_raw"] = _with_line_id(locations, "file_no", "line_id")

    def align_to_schema(name: str) -> DataFrame:
        empty_df = create_local_df(spark, [], SCHEMAS[name])
        return union_by_name([empty_df, tables[name]]).select(*empty_df.columns)

    publish(tables_dir, **{name: align_to_schema(name) for name in tables})


def _read_package_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the manifest and every processed file, including files the loader skips."""
    manifest_path = files.join(data_dir, packages.MANIFEST)
    paths = (
        {("", packages.MANIFEST): manifest_path}
        if files.exists(spark, manifest_path)
        else {}
    )
    for folder in files.list_folders(spark, data_dir):
        processed_dir = packages.processed_folder(data_dir, folder)
        for name in files.list_names(spark, processed_dir):
            paths[folder, name] = files.join(processed_dir, name)
    file_rows = [(index, *file_key) for index, file_key in enumerate(paths, start=1)]
    file_lookup = create_local_df(
        spark, file_rows, "_data_set int, folder string, file_name string"
    )
    lines = scan_lines(spark, DataSets(list(paths.values())))
    return _with_line_id(lines, *POSITION_COLUMNS).join(file_lookup, "_data_set")


def _with_line_id(lines: DataFrame, *order_by: str) -> DataFrame:
    return with_position(lines, order_by).withColumn("line_id", col("position"))
