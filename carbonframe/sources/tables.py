"""Read and write Parquet tables, each stored as a ``<name>.parquet`` file or folder of parts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonframe.schemas import ALL_TABLES
from carbonframe.sources import files

# Columns of the raw geographic reference files, in file order.
COUNTRY_FIELDS = (
    "country_code_alpha2",
    "country_code_alpha3",
    "numeric_code",
    "name_short",
    "name_long",
)
SOVEREIGNTY_FIELDS = ("country_code", "is_independent", "sovereign_country_code")
SUBDIVISION_FIELDS = (
    "country_code_alpha2",
    "subdivision_code",
    "subdivision_name",
    "language_code",
    "parent_subdivision",
    "category",
)
LOCATION_FIELDS = (
    "change_mark",
    "country_code",
    "location_code",
    "name",
    "name_wo_diacritics",
    "subdiv",
    "function_code",
    "status",
    "date_code",
    "iata",
    "coordinates",
    "remarks",
)


def build_string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


SCHEMAS = {
    **{table.name: table.ddl for table in ALL_TABLES},
    "annual_series": (
        "id string, series string, actor_id string, year int, amount double, units string, "
        "datasource_id string, created_at timestamp, updated_at timestamp"
    ),
    "violations": (
        "folder string, table_name string, line_id bigint, row_id string, column_name string, "
        "rule string, value string, found_at timestamp"
    ),
    "city_successors": (
        "ruling_id bigint, old_id string, new_id string, status string, decided_at timestamp"
    ),
    "package_lines": "line_id bigint, folder string, file_name string, line_text string",
    "countries_raw": build_string_schema(COUNTRY_FIELDS),
    "sovereignty_raw": build_string_schema(SOVEREIGNTY_FIELDS),
    "subdivisions_raw": f"line_id bigint, {build_string_schema(SUBDIVISION_FIELDS)}",
    "locations_raw": f"line_id bigint, file_no int, {build_string_schema(LOCATION_FIELDS)}",
}


def source_table_name(name: str) -> Column:
    """Return a column with the source table name for each row of the Parquet table ``name``."""
    return col("series") if name == "annual_series" else lit(name)


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back.

    By default, a partitioned table is rebalanced first, so a small partition becomes one file and
    a large one is still written in parallel. The shuffle is not worthwhile for only a few
    partitions; pass ``rebalance=False`` to skip it.
    """
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    )
    writer = output_df.write.options(**options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
