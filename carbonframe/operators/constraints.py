"""Validate records against the schema constraints (see :mod:`carbonframe.sources.packages`).

Parquet does not enforce constraints, so each one is implemented as a query. Records from all tables
are validated together in a single scan. Each violation identifies its record (``folder``,
``table_name``, ``line_id``, ``row_id``) and reports ``column_name``, ``rule`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    size,
    split,
    substring_index,
    when,
)

from carbonframe.functions.codegen import without_codegen_sql
from carbonframe.functions.parsing import timestamp_literal, parse_value_sql
from carbonframe.functions.text import (
    blank_to_null,
    marker_to_null,
    sql_string_literals,
    string_array_literal,
)
from carbonframe.operators.joins import skew_join
from carbonframe.schemas import AUDIT_COLUMNS, Field, Table

VIOLATION_COLUMNS = (
    "folder",
    "table_name",
    "line_id",
    "row_id",
    "column_name",
    "rule",
    "value",
)

# Join key for matching foreign keys to primary keys: an id (``value``) and its table (``target``).
KEY_COLUMNS = ("value", "target")


def conform_to_schema(
    df: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Select the table's data columns by name as strings, converting null markers to null.

    Missing columns are filled with null. Columns outside the table's schema raise ``ValueError``
    unless they are listed in ``passthrough_columns``.
    """
    if unknown := sorted(
        set(df.columns) - set(table.data_columns) - set(passthrough_columns)
    ):
        raise ValueError(f"Table {table.name} has no column {', '.join(unknown)}.")
    string_columns = (
        (marker_to_null(col(name).cast("string")) if name in df.columns else lit(None))
        .cast("string")
        .alias(name)
        for name in table.data_columns
    )
    return df.select(*passthrough_columns, *string_columns)


def typed_value(field: Field) -> Column:
    """Cast a raw string field to its schema type, returning null for invalid values."""
    return expr(f"{_cast_field_sql(field)} AS {field.name}")


def typed_columns(table: Table, load_time: datetime) -> list[Column]:
    """Cast all fields to their types. Audit columns not in the header default to ``load_time``."""

    def audit_timestamp(field: Field) -> Column:
        default = when(
            array_contains("defaulted", field.name), timestamp_literal(load_time)
        )
        return default.otherwise(typed_value(field)).alias(field.name)

    return [
        (audit_timestamp if f.name in AUDIT_COLUMNS else typed_value)(f)
        for f in table.fields
    ]


def has_invalid_layout() -> Column:
    return (size("unknown_columns") > 0) | (col("surplus") > 0)


def layout_error() -> Column:
    """Return the first applicable error, ``unknown_column`` or ``surplus_fields``, or null."""
    has_unknown = size("unknown_columns") > 0
    return when(has_unknown, "unknown_column").when(
        col("surplus") > 0, "surplus_fields"
    )


def count_type_errors(table: Table) -> Column:
    """Count the non-null fields in a record that cannot be cast to their schema type."""
    non_string_fields = (field for field in table.fields if field.type != "string")
    return expr(
        " + ".join(f"int({_type_error_sql(field)})" for field in non_string_fields)
    )


def violates_value_rule(tables: Sequence[Table]) -> Column:
    return expr(
        f"coalesce({', '.join(_violated_rule_sql_by_column(tables).values())}) IS NOT NULL"
    )


def record_error(tables: Sequence[Table]) -> Column:
    """Return the row-level error category: ``layout``, ``value`` or null."""
    has_value_error = violates_value_rule(tables)
    return when(has_invalid_layout(), "layout").when(
        has_value_error, expr(without_codegen_sql("'value'"))
    )


def find_layout_violations(records: DataFrame) -> DataFrame:
    """Return an ``unknown_column`` row per unknown column and ``surplus_fields`` with the count."""
    column_name = col("column_name")
    surplus_placeholder = array_repeat(
        lit(None).cast("string"), (col("surplus") > 0).cast("int")
    )
    return (
        records.filter(has_invalid_layout())
        .withColumn(
            "column_name", explode(concat("unknown_columns", surplus_placeholder))
        )
        .withColumns(
            {
                "row_id": col("id"),
                "rule": when(column_name.isNull(), "surplus_fields").otherwise(
                    "unknown_column"
                ),
                "value": when(column_name.isNull(), col("surplus").cast("string")),
            }
        )
        .select(*VIOLATION_COLUMNS)
    )


def find_value_violations(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one ``required``, ``type`` or ``enum`` violation per invalid field."""
    rules = _violated_rule_sql_by_column(tables)
    # Only invalid fields are concatenated, so a valid record explodes to zero rows.
    # A filter would be equivalent, but the optimizer would push it below the records' many aliases
    # and then spend minutes inferring a constraint for every subset of them.
    indexed_rules_sql = ", ".join(
        f"'{index}:' || {rule}" for index, rule in enumerate(rules.values())
    )
    separator_sql = without_codegen_sql("','")
    index = substring_index("finding", ":", 1).cast("int")
    return (
        records.withColumn(
            "findings", expr(f"concat_ws({separator_sql}, {indexed_rules_sql})")
        )
        .withColumn("finding", explode(split(blank_to_null(col("findings")), ",")))
        .withColumns(
            {
                "row_id": col("id"),
                "column_name": get(string_array_literal(rules), index),
                "rule": substring_index("finding", ":", -1),
                "value": get(expr(f"array({', '.join(rules)})"), index),
            }
        )
        .select(*VIOLATION_COLUMNS)
    )


def foreign_key_columns(
    tables: Sequence[Table], within_table: bool | None = None
) -> dict[str, str]:
    """Map foreign key columns to the tables they reference.

    ``within_table`` selects self-referencing keys (True), cross-table keys (False) or both (None).
    """
    return {
        field.name: field.references
        for table in tables
        for field in table.foreign_keys
        if within_table in (None, field.references == table.name)
    }


def extract_key_references(
    records: DataFrame, references: dict[str, str], with_ids: bool = False
) -> DataFrame:
    """Unpivot key columns into one ``column_name``, ``target``, ``value`` row per non-null key."""
    stack_args = [
        f"'{name}', {name}, '{target}'" for name, target in references.items()
    ]
    if with_ids:
        stack_args.append("'id', id, table_name")
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value, target)"
    record_columns = ("folder", "table_name", "load_order", "line_id", "id AS row_id")
    return records.selectExpr(*record_columns, stack_sql).filter(
        col("value").isNotNull()
    )


def is_self_reference() -> Column:
    """Check whether a foreign key references its own record's id, which a database would allow."""
    return (
        (col("column_name") != "id")
        & (col("target") == col("table_name"))
        & col("value").eqNullSafe(col("row_id"))
    )


def record_keys(records: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Return the primary key of each incoming record with a non-null id."""
    keys = records.select(
        col("table_name").alias("target"),
        col("id").alias("value"),
        *passthrough_columns,
    )
    return keys.filter(col("value").isNotNull())


def table_keys(df: DataFrame, table_name: Column | str) -> DataFrame:
    """Return the primary keys of a stored table."""
    return df.select(lit(table_name).alias("target"), col("id").alias("value"))


def find_key_violations(
    records: DataFrame, tables: Sequence[Table], existing_keys: DataFrame
) -> DataFrame:
    """Return the key violations that each file would cause if it were inserted line by line.

    ``existing_keys`` has one row per stored key, with ``since``, the load order after which the key
    exists. An id violates ``primary_key`` if it is already stored or appears on an earlier line. A
    reference to a key that is neither stored nor on an earlier line violates ``foreign_key``, or
    ``self_reference`` if it points to the same table.
    """
    first_lines = (
        record_keys(records, "load_order", "line_id")
        .groupBy(*KEY_COLUMNS, "load_order")
        .agg(F.min("line_id").alias("first_line"))
    )
    key_refs = extract_key_references(
        records, foreign_key_columns(tables), with_ids=True
    ).filter(~is_self_reference())
    key_refs = skew_join(key_refs, existing_keys, KEY_COLUMNS, "left")
    key_refs = skew_join(key_refs, first_lines, [*KEY_COLUMNS, "load_order"], "left")
    key_exists = (col("since") < col("load_order")) | (
        col("first_line") < col("line_id")
    )
    is_primary_key = col("column_name") == "id"
    rule = (
        when(is_primary_key, "primary_key")
        .when(col("target") == col("table_name"), "self_reference")
        .otherwise("foreign_key")
    )
    return (
        key_refs.filter(coalesce(key_exists, lit(False)) == is_primary_key)
        .withColumn("rule", rule)
        .select(*VIOLATION_COLUMNS)
    )


def _cast_field_sql(field: Field) -> str:
    value_sql = parse_value_sql(field.name, field.type, field.microseconds)
    for variant, canonical in field.respellings:
        value_sql = f"if({value_sql} = '{variant}', '{canonical}', {value_sql})"
    return value_sql


def _type_error_sql(field: Field) -> str:
    return f"{field.name} IS NOT NULL AND {_cast_field_sql(field)} IS NULL"


def _violated_rule_sql_by_column(tables: Sequence[Table]) -> dict[str, str]:
    """Map each column name to a SQL expression that returns the violated rule, or null.

    A column has the same type in every table; only whether it is required varies. The rules are
    SQL strings because building hundreds of Column nodes one by one takes longer than a small load.
    """
    fields: dict[str, Field] = {}
    required_in: dict[str, list[str]] = {}
    for table in tables:
        for field in table.fields:
            fields[field.name] = field
            if field.required:
                required_in.setdefault(field.name, []).append(table.name)

    rules = {}
    for name, field in fields.items():
        conditions = {}
        if name in AUDIT_COLUMNS:
            conditions["required"] = (
                f"{name} IS NULL AND NOT array_contains(defaulted, '{name}')"
            )
        elif name in required_in:
            conditions["required"] = (
                f"{name} IS NULL AND table_name IN ({sql_string_literals(required_in[name])})"
            )
        if field.type != "string":
            conditions["type"] = _type_error_sql(field)
        if field.listed:
            conditions["enum"] = (
                f"{_cast_field_sql(field)} NOT IN ({sql_string_literals(field.listed)})"
            )
        if conditions:
            branches = " ".join(
                f"WHEN {condition} THEN '{rule}'"
                for rule, condition in conditions.items()
            )
            rules[name] = f"CASE {branches} END"
    return rules
