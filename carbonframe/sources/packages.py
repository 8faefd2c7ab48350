"""Read source packages: folders of CSV files named after tables, listed in a manifest.

On disk, a package stores its table files in ``<folder>/processed/<table>.csv``, each a single file
or a folder of part files that repeat the header. Packages can also be supplied as a lines table
(``line_id``, ``folder``, ``file_name``, ``line_text``).

In both cases, all files are parsed into *records* in a single scan, even if their headers differ:

- ``folder``, ``table_name``, ``load_order`` and ``line_id`` identify the record's source;
- ``unknown_columns`` lists header columns that are not in the schema, ``defaulted`` lists audit
  columns missing from the header, and ``surplus`` is the record's field count minus the header's
  (negative for a short line);
- every schema column holds the raw field value as a string, or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    format_string,
    lit,
    min_by,
    raise_error,
    row_number,
    trim,
    when,
)

from carbonframe.functions.codegen import without_codegen_sql
from carbonframe.functions.parsing import has_unclosed_quote, split_fields
from carbonframe.functions.text import NULL_MARKERS, sql_string_literals
from carbonframe.schemas import (
    ALL_TABLES,
    AUDIT_COLUMNS,
    TABLES_BY_NAME,
    Table,
    column_names,
)
from carbonframe.session import run_concurrently, with_settings
from carbonframe.sources import files
from carbonframe.sources.lines import scan_lines, scan_records
from carbonframe.sources.parts import DataSets
from carbonframe.sources.tables import create_local_df
from carbonframe.workspace import broadcast_if_small, materialize, repartition_if_small

MANIFEST = "manifest.txt"

_FILE_KEYS = ["folder", "file_name"]
_TABLE_METADATA_SCHEMA = (
    "file_name string, table_name string, table_order int, known array<string>, "
    "required array<string>, aliases map<string,string>"
)


@dataclass(frozen=True)
class TableFile:
    """The on-disk dataset for one table in one package."""

    folder: str
    table: Table
    path: str


def file_name(table: Table) -> str:
    return f"{table.name}.csv"


def processed_folder(root: str, folder: str) -> str:
    return files.join(root, folder, "processed")


def table_file_path(root: str, folder: str, table: Table) -> str:
    return files.join(processed_folder(root, folder), file_name(table))


def read_manifest(spark: SparkSession, root: str) -> list[str]:
    """Return the manifest's folders in load order, keeping the first occurrence of duplicates."""
    lines = files.read_text(spark, files.join(root, MANIFEST)).split("\n")
    return list(dict.fromkeys(filter(None, (line.strip(" \r") for line in lines))))


def write_manifest(spark: SparkSession, root: str, folders: Iterable[str]) -> None:
    files.write_text(
        spark, files.join(root, MANIFEST), "".join(f"{name}\n" for name in folders)
    )


def list_table_files(
    spark: SparkSession, root: str, tables: Sequence[Table] = ALL_TABLES
) -> list[TableFile]:
    """List the table files on disk in load order, skipping missing folders and unrelated files."""
    folders = read_manifest(spark, root)
    list_tasks = [
        partial(files.list_names, spark, processed_folder(root, name))
        for name in folders
    ]
    return [
        TableFile(folder, table, table_file_path(root, folder, table))
        for folder, file_names in zip(folders, run_concurrently(spark, list_tasks))
        for table in tables
        if file_name(table) in file_names
    ]


def read_records(
    spark: SparkSession,
    table_files: Sequence[TableFile],
    tables: Sequence[Table] = ALL_TABLES,
    multi_line: bool = False,
) -> DataFrame:
    """Read records from disk. ``load_order`` numbers the files and ``line_id`` their lines.

    The records are materialized, so validation and loading see the same rows even if a publisher
    replaces a file in between. With ``multi_line``, quoted fields may contain line breaks. Without
    it, a line with an unclosed quote yields no fields and therefore cannot be loaded.
    """
    data_sets = DataSets([file.path for file in table_files])
    header_lines = _read_headers(spark, table_files)
    headers = create_local_df(
        spark,
        [
            (load_order, file.folder, header, *_describe_table(file.table))
            for load_order, (file, header) in enumerate(
                zip(table_files, header_lines), start=1
            )
        ],
        f"load_order int, folder string, header_text string, {_TABLE_METADATA_SCHEMA}",
    )
    if multi_line:
        lines = with_fields(scan_records(spark, data_sets))
    else:
        is_malformed = has_unclosed_quote(col("line_text"))
        valid_fields = when(is_malformed, array()).otherwise(col("fields"))
        lines = with_fields(scan_lines(spark, data_sets))
        lines = lines.withColumns({"fields": valid_fields, "_lines": lit(1)})
    file_metadata = broadcast(_bind_headers(headers, tables))
    joined = lines.join(file_metadata, col("_data_set") == col("load_order"))
    flag_exprs = ("line_text = '' AS _is_empty", "fields = header AS _is_header")
    parsed = _bind_fields(
        joined, tables, "_part", "_block", "_serial", "_lines", *flag_exprs
    )
    # One concurrent writer per table avoids a sort in each task, which could spill to disk.
    with with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": len(tables) + 1}
    ):
        materialized = materialize(
            parsed, compression="zstd", partition_by="table_name"
        )
    return _assign_line_numbers(materialized)


def count_records(
    spark: SparkSession, table_files: Sequence[TableFile], multi_line: bool = False
) -> list[int]:
    """Count each file's records, excluding headers and empty lines, without parsing fields."""
    scan_fn = scan_records if multi_line else scan_lines
    file_stats = (
        scan_fn(spark, DataSets([file.path for file in table_files]))
        .groupBy("_data_set")
        .agg(count_if(col("line_text") != ""), F.max("_part") + 1)
        .collect()
    )
    counts = [0] * len(table_files)
    headers = _read_headers(spark, table_files)
    for load_order, num_non_empty, num_parts in file_stats:
        counts[load_order - 1] = num_non_empty - (
            num_parts if headers[load_order - 1] else 0
        )
    return counts


def parse_manifest_folders(lines: DataFrame) -> DataFrame:
    """Extract ``folder`` and ``folder_order`` from the manifest in a lines table."""
    # Folders are deduplicated first, so this window holds only one row per source package.
    manifest_window = Window.partitionBy("file_name").orderBy("first_mention")
    return (
        lines.filter((col("folder") == "") & (col("file_name") == MANIFEST))
        .groupBy("file_name", trim("line_text").alias("folder"))
        .agg(F.min("line_id").alias("first_mention"))
        .filter(col("folder") != "")
        .select("folder", row_number().over(manifest_window).alias("folder_order"))
    )


def with_load_order(
    package_files: DataFrame, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Add table metadata and ``load_order`` to each file. Both are null for non-table files.

    ``package_files`` needs ``file_name`` and ``folder_order`` (see :func:`parse_manifest_folders`).
    """
    metadata_rows = map(_describe_table, tables)
    catalog = create_local_df(
        package_files.sparkSession, metadata_rows, _TABLE_METADATA_SCHEMA
    )
    load_order = col("folder_order") * len(ALL_TABLES) + col("table_order")
    return package_files.join(catalog, "file_name", "left").withColumn(
        "load_order", load_order
    )


def describe_files(lines: DataFrame, tables: Sequence[Table] = ALL_TABLES) -> DataFrame:
    """Return one metadata row per table file in ``lines``, with its header mapped to the schema."""
    headers = (
        _filter_table_lines(lines, tables)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header_text"),
        )
    )
    table_files = with_load_order(
        headers.join(parse_manifest_folders(lines), "folder"), tables
    )
    return broadcast_if_small(_bind_headers(table_files, tables))


def join_file_metadata(
    lines: DataFrame, file_metadata: DataFrame, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Join all lines of the table files to their file's metadata and add an ``is_record`` flag."""
    joined = repartition_if_small(_filter_table_lines(lines, tables), "line_id").join(
        file_metadata, _FILE_KEYS
    )
    is_record = (col("line_id") != col("header_id")) & (col("line_text") != "")
    return joined.withColumn("is_record", is_record)


def parse_records(
    lines: DataFrame,
    tables: Sequence[Table] = ALL_TABLES,
    file_metadata: DataFrame | None = None,
) -> DataFrame:
    """Parse a lines table into records, keeping the original ``line_text``.

    Pass ``file_metadata`` from :func:`describe_files` if ``lines`` lacks the manifest or headers.
    """
    if file_metadata is None:
        file_metadata = describe_files(lines, tables)
    record_lines = join_file_metadata(lines, file_metadata, tables).filter("is_record")
    return _bind_fields(with_fields(record_lines), tables, "line_id", "line_text")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array, splitting ``line_text`` exactly once.

    With a plain projection, the optimizer would repeat the split in every field predicate that it
    pushes down. Wrapping the split in a generator blocks that pushdown.
    """
    return lines.withColumn("fields", explode(array(split_fields("line_text"))))


def _bind_fields(
    lines: DataFrame, tables: Sequence[Table], *passthrough_cols: str
) -> DataFrame:
    """Map ``fields`` to schema columns. ``lines`` must already be joined to the file metadata."""

    def build_column_expr(index: int, name: str) -> str:
        field = f"get(fields, slots[{index}])"
        return f"if({field} IN ({sql_string_literals(NULL_MARKERS)}), null, {field}) AS {name}"

    return lines.selectExpr(
        "folder",
        "table_name",
        "load_order",
        *passthrough_cols,
        "unknown_columns",
        f"{without_codegen_sql('defaulted')} AS defaulted",
        "size(fields) - size(header) AS surplus",
        *(
            build_column_expr(index, name)
            for index, name in enumerate(column_names(tables))
        ),
    )


def _filter_table_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return lines.filter(col("file_name").isin([file_name(table) for table in tables]))


def _describe_table(table: Table) -> tuple:
    return (
        file_name(table),
        table.name,
        list(TABLES_BY_NAME).index(table.name),
        table.columns,
        [f.name for f in table.fields if f.required and f.name not in AUDIT_COLUMNS],
        [(alias, field.name) for field in table.fields for alias in field.aliases],
    )


def _bind_headers(table_files: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Map each file's header to the schema once. ``slots`` holds each column's field index."""
    columns_expr = f"array({sql_string_literals(column_names(tables))})"
    field_index_expr = (
        "if(array_contains(known, name), int(array_position(names, name)) - 1, null)"
    )
    return (
        table_files.withColumn("header", split_fields("header_text"))
        .selectExpr(
            "*", "transform(header, h -> nvl(try_element_at(aliases, h), h)) AS names"
        )
        .selectExpr(
            "* EXCEPT (header_text, names, known, required, aliases, table_order)",
            f"transform({columns_expr}, name -> {field_index_expr}) AS slots",
            "array_except(names, known) AS unknown_columns",
            "array_except(required, names) AS missing_required",
            f"array_except(array({sql_string_literals(AUDIT_COLUMNS)}), names) AS defaulted",
        )
    )


def _read_headers(spark: SparkSession, table_files: Sequence[TableFile]) -> list[str]:
    read_tasks = [partial(files.read_header, spark, file.path) for file in table_files]
    return [header or "" for header in run_concurrently(spark, read_tasks)]


def _assign_line_numbers(parsed: DataFrame) -> DataFrame:
    """Replace block positions with line numbers, and drop headers and empty lines."""
    block_keys = ["load_order", "_part", "_block"]
    file_window = Window.partitionBy("load_order").orderBy("_part", "_block")
    first_serial = F.min("_serial")
    first_header_serial = F.min(when(col("_is_header"), col("_serial")))
    is_multipart = F.max("_part").over(Window.partitionBy("load_order")) > 0
    lacks_header = is_multipart & (col("_block") == 0) & ~col("is_headed")
    error_message = format_string(
        "The parts of %s/%s.csv differ in header.", "folder", "table_name"
    )
    validated_first_serial = when(lacks_header, raise_error(error_message)).otherwise(
        col("first")
    )
    preceding_line_count = F.sum("lines").over(file_window) - col("lines")
    block_offsets = (
        parsed.groupBy(*block_keys, "folder", "table_name")
        .agg(
            F.sum("_lines").alias("lines"),
            first_serial.alias("first"),
            first_serial.eqNullSafe(first_header_serial).alias("is_headed"),
        )
        .select(
            *block_keys,
            validated_first_serial.alias("_first"),
            preceding_line_count.alias("_before"),
        )
    )
    offset = col("_serial") - col("_first")
    return (
        parsed.filter(~col("_is_empty"))
        .join(broadcast_if_small(block_offsets), block_keys)
        .filter((col("_block") > 0) | (offset > 0))
        .withColumn("line_id", col("_before") + offset + 1)
        .drop(
            *block_keys[1:],
            "_serial",
            "_lines",
            "_is_empty",
            "_is_header",
            "_first",
            "_before",
        )
    )
