"""Determine which files in a batch to accept or reject, as if they were inserted sequentially.

Validating file by file would scan the store's keys once per file. Instead, all keys are aggregated
at once into *patterns*: bitmasks of the files that contain a key, the files that require it from
an earlier file, and the files that duplicate it. Billions of keys share a handful of patterns, and
those few rows are enough to compute the cascading effects of rejecting a file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from carbonframe.operators import constraints
from carbonframe.operators.constraints import KEY_COLUMNS
from carbonframe.operators.joins import union_by_name
from carbonframe.schemas import Table
from carbonframe.session import run_concurrently
from carbonframe.workspace import broadcast_if_small, materialize

# Load order assigned to data already in the store; batch files are numbered from 1.
STORED_LOAD_ORDER = 0
# The file bitmask must fit in a 64-bit integer.
MAX_BATCH_FILES = 60


@dataclass(frozen=True)
class FileValidationResult:
    """Record counts per file and the set of rejected files, both identified by load order."""

    records: Counter[int]
    rejected: frozenset[int]


def extract_key_usages(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return every primary and foreign key value, excluding references from a record to itself."""
    fk_columns = constraints.foreign_key_columns(tables)
    key_usages = constraints.extract_key_references(records, fk_columns, with_ids=True)
    return key_usages.filter(~constraints.is_self_reference())


def validate_files(
    records: DataFrame,
    tables: Sequence[Table],
    stored_keys: DataFrame,
    keep_going: bool,
) -> FileValidationResult:
    """Find the first file to reject or, with ``keep_going``, all of them.

    A rejected file is ignored when validating later files: its ids neither cause duplicates nor
    satisfy foreign keys.
    """
    summary = records.groupBy(
        "load_order", constraints.record_error(tables).alias("fault")
    ).count()
    summary_rows, patterns = run_concurrently(
        records.sparkSession,
        [
            summary.collect,
            lambda: materialize(_aggregate_key_patterns(records, tables, stored_keys)),
        ],
    )
    record_counts: Counter[int] = Counter()
    for load_order, _, count in summary_rows:
        record_counts[load_order] += count
    rejected = {load_order for load_order, error, _ in summary_rows if error}
    # Reject one file at a time, earliest first: each rejection may fix or cause later violations.
    while (
        violating_file := _find_first_violating_file(patterns, rejected)
    ) is not None:
        rejected.add(violating_file)
        if not keep_going:
            break
    return FileValidationResult(
        record_counts, frozenset(rejected if keep_going else sorted(rejected)[:1])
    )


def explain_rejections(
    records: DataFrame,
    tables: Sequence[Table],
    stored_keys: DataFrame,
    validation_result: FileValidationResult,
) -> DataFrame:
    """List all violations in the rejected files, checking each against the keys loaded earlier."""
    load_order = col("load_order")
    is_rejected = load_order.isin(sorted(validation_result.rejected))
    loaded_before = records.filter(
        ~is_rejected
        & (load_order < max(validation_result.rejected, default=STORED_LOAD_ORDER))
    )
    existing_keys = constraints.record_keys(
        loaded_before, load_order.alias("since")
    ).unionByName(stored_keys.withColumn("since", lit(STORED_LOAD_ORDER)))
    rejected_records = records.filter(is_rejected)
    return union_by_name(
        [
            constraints.find_layout_violations(rejected_records),
            constraints.find_value_violations(rejected_records, tables),
            constraints.find_key_violations(rejected_records, tables, existing_keys),
        ]
    )


def _find_suspect_key_usages(
    records: DataFrame, tables: Sequence[Table], stored_keys: DataFrame
) -> DataFrame:
    """Return the key usages that could violate a key constraint.

    Most ids belong to unreferenced tables and matter only if they are duplicated. Comparing hashes
    is enough to rule that out. Ids that share a hash are kept for a full comparison.
    """
    is_referenced = col("target").isin(
        list(constraints.foreign_key_columns(tables).values())
    )
    key_hash = xxhash64(*KEY_COLUMNS)
    duplicate_hashes = broadcast_if_small(
        union_by_name([constraints.record_keys(records), stored_keys])
        .filter(~is_referenced)
        .groupBy(key_hash.alias("shared_hash"))
        .count()
        .filter(col("count") > 1)
    )
    key_usages = extract_key_usages(records, tables)
    possible_duplicates = key_usages.filter(~is_referenced).join(
        duplicate_hashes, key_hash == duplicate_hashes.shared_hash, "semi"
    )
    return key_usages.filter(is_referenced).union(possible_duplicates)


def _aggregate_key_patterns(
    records: DataFrame, tables: Sequence[Table], stored_keys: DataFrame
) -> DataFrame:
    is_id = col("column_name") == "id"
    first_id_line, first_reference_line = (
        F.min(when(condition, col("line_id"))) for condition in (is_id, ~is_id)
    )
    per_file = (
        _find_suspect_key_usages(records, tables, stored_keys)
        .groupBy(*KEY_COLUMNS, "load_order")
        .agg(
            count_if(is_id).alias("copies"),
            coalesce(
                first_reference_line < first_id_line, first_reference_line.isNotNull()
            ).alias("needs"),
        )
    )
    stored = stored_keys.withColumns(
        {"load_order": lit(STORED_LOAD_ORDER), "copies": lit(1)}
    )

    def build_file_mask(condition: Column) -> Column:
        return bit_or(when(condition, expr("1L << load_order")).otherwise(0))

    return (
        union_by_name([per_file, stored])
        .groupBy(*KEY_COLUMNS)
        .agg(
            build_file_mask(col("copies") > 0).alias("holders"),
            build_file_mask(col("needs")).alias("needers"),
            build_file_mask(col("copies") > 1).alias("repeaters"),
        )
        .drop(*KEY_COLUMNS)
        .distinct()
    )


def _find_first_violating_file(patterns: DataFrame, rejected: set[int]) -> int | None:
    """Return the first remaining file that would violate a key if all earlier ones were loaded."""
    remaining_mask = ~sum(1 << load_order for load_order in rejected)
    files_with_key = col("holders").bitwiseAND(remaining_mask)
    first_file = files_with_key.bitwiseAND(-files_with_key)
    duplicate_files = files_with_key - first_file
    # The mask covers files up to and including the first with the key, or all files if none has it.
    unresolved_files = col("needers").bitwiseAND(first_file * 2 - 1)
    violating_files = duplicate_files.bitwiseOR(unresolved_files).bitwiseOR(
        col("repeaters")
    )
    violation_mask = (
        patterns.agg(bit_or(violating_files)).first()[0] or 0
    ) & remaining_mask
    return (
        (violation_mask & -violation_mask).bit_length() - 1 if violation_mask else None
    )
