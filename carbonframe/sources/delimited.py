"""Read CSV datasets as strings in file order, and write them losslessly."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    format_string,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from carbonframe.functions.parsing import split_fields, unquote_sql
from carbonframe.sources import files
from carbonframe.sources.lines import scan_records, scan_single_line_records
from carbonframe.sources.parts import DataSets

LATIN_1 = "ISO-8859-1"

# Quotes inside quoted fields are escaped by doubling, and backslashes are literal.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV dataset with a header as string columns, adding ``line_id`` if ``ordered``.

    A leading ``#`` in the header is stripped and ``aliases`` renames columns. Only blank and missing
    fields become null; ``NA`` and ``null`` remain strings. Quoted fields may contain line breaks,
    empty lines are skipped, and a record with more fields than the header raises an error.
    """
    header = files.read_header(spark, path)
    if header is None:
        raise ValueError(f"{path} is empty; it needs at least a header.")
    ((first_name, *other_names),) = csv.reader([header])
    names = [
        (aliases or {}).get(name, name)
        for name in (first_name.removeprefix("#"), *other_names)
    ]
    records = scan_records(spark, DataSets.of(path), header=header, ordered=ordered)
    return _bind_by_position(records, names, *([_line_id()] if ordered else []))


def read_headerless_csv(
    spark: SparkSession,
    paths: DataSets | Sequence[str],
    fields: Sequence[str],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read several datasets in one scan like :func:`read_csv`, but map fields by position.

    Adds ``file_no``, the 1-based index of the dataset, and a sortable ``line_id``.
    """
    records = scan_records(spark, DataSets.of(paths), encoding)
    rows = _bind_by_position(
        records, fields, col("_data_set").alias("file_no"), _line_id()
    )
    return rows.select("file_no", "line_id", *fields)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    header: bool = True,
    encoding: str = "UTF-8",
    rebalance: bool = True,
) -> None:
    """Write a directory of CSV part files, with nulls as blank fields and empty strings as ``""``.

    The row order of ``df`` is preserved unless the output is partitioned and rebalanced.
    """
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    )
    writer = output_df.write.options(**_DIALECT).partitionBy(*partition_by)
    writer.csv(path, mode=mode, header=header, encoding=encoding, lineSep="\n")


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly. Large part files are split across tasks."""
    datasets = DataSets.of(path)
    header = next(
        filter(
            None,
            (files.read_header(spark, dataset_path) for dataset_path in datasets.paths),
        ),
        None,
    )
    return _parse_with_schema(
        scan_records(spark, datasets, header=header, ordered=False), schema
    )


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV dataset and read the written rows back.

    An observation on the write detects embedded line breaks, so the read can skip a pass if there are none.
    """
    spark = df.sparkSession
    schema = df.schema
    observation = Observation()
    values = [df[f"`{name}`"].cast("string") for name in schema.names]
    string_values = (
        value for value, field in zip(values, schema) if field.dataType == StringType()
    )
    is_multiline_or_header_like = concat_ws("", *string_values).contains("\n") | (
        values[0] == schema.names[0]
    )
    write_csv(
        df.observe(observation, count_if(is_multiline_or_header_like).alias("rows")),
        path,
    )
    if observation.get["rows"]:
        return read_written_csv(spark, path, schema)
    records = scan_single_line_records(
        spark, DataSets.of(path), files.read_header(spark, path)
    )
    return _parse_with_schema(records, schema)


def _parse_with_schema(records: DataFrame, schema: StructType) -> DataFrame:
    column_types = {
        f"field_{index}": field.dataType.simpleString()
        for index, field in enumerate(schema)
    }
    cast_exprs = (
        f"cast({name} AS {data_type})" for name, data_type in column_types.items()
    )
    return (
        _bind_by_position(records, list(column_types))
        .selectExpr(*cast_exprs)
        .toDF(*schema.names)
    )


def _line_id() -> Column:
    return struct("_part", "_block", "_serial").alias("line_id")


def _bind_by_position(
    records: DataFrame, names: Sequence[str], *extra_columns: Column
) -> DataFrame:
    fields = col("fields")
    error_message = format_string(
        f"A record has over {len(names)} fields: %.200s", "line_text"
    )
    raw_exprs = (f"get(fields, {index})" for index in range(len(names)))
    value_exprs = (
        f"if({field} = '', null, {unquote_sql(field)})" for field in raw_exprs
    )
    validated_fields = when(
        size(fields) > len(names), raise_error(error_message)
    ).otherwise(fields)
    return (
        records.filter(col("line_text") != "")
        .withColumn("fields", split_fields("line_text", unquote=False))
        # The generator blocks predicate pushdown, so each record is split only once.
        .withColumn("fields", explode(array(validated_fields)))
        .select(
            *(
                expr(value_expr).alias(name)
                for value_expr, name in zip(value_exprs, names)
            ),
            *extra_columns,
        )
    )
