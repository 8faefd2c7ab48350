"""Record-level loading that quarantines invalid records and their dependents.

The result is equivalent to inserting the records into a database one at a time in load order, but
is computed with a few joins. Referenced tables are resolved first, since whether a fact record is
stored depends only on which of their records were stored before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    lit,
    struct,
    when,
)

from carbonframe.operators import constraints
from carbonframe.operators.constraints import KEY_COLUMNS
from carbonframe.operators.dependencies import resolve_dependencies
from carbonframe.operators.joins import skew_join
from carbonframe.plans.loading.loader import to_table_rows
from carbonframe.schemas import ACTOR, ALL_TABLES, DATASOURCE, GAS, SECTOR, Table
from carbonframe.session import run_concurrently
from carbonframe.sources.store import Store
from carbonframe.workspace import broadcast_if_small, materialize, materialize_counted

QUARANTINE = "quarantine"
STORED = "stored"

# Most rejections cascade only a few levels down the hierarchy. Every N iterations they are
# propagated transitively, which costs more than a single iteration but handles any depth.
DEEP_CASCADE_THRESHOLD = 8

_INDEPENDENT_TABLES = (DATASOURCE, GAS)
_HIERARCHY_TABLES = (ACTOR, SECTOR)
_FACT_TABLES = tuple(
    table
    for table in ALL_TABLES
    if table not in (*_INDEPENDENT_TABLES, *_HIERARCHY_TABLES)
)
_SELF_REFERENCE_COLUMNS = constraints.foreign_key_columns(
    _HIERARCHY_TABLES, within_table=True
)
_RECORD_KEY = ["load_order", "line_id"]


def load_with_quarantine(
    records: DataFrame, store: Store, load_time: datetime
) -> DataFrame:
    """Overwrite the store's tables and ``quarantine``; return the records with ``outcome``."""
    classified = classify_records(records)
    is_stored = col("outcome") == STORED
    quarantined = classified.filter(~is_stored).select(
        "folder",
        concat("table_name", lit(".csv")).alias("file_name"),
        "line_id",
        "line_text",
        col("outcome").alias("reason"),
    )

    def write_rows(table: Table) -> None:
        store.replace(
            table.name, to_table_rows(classified.filter(is_stored), table, load_time)
        )

    writes = [partial(write_rows, table) for table in reversed(ALL_TABLES)]
    run_concurrently(
        store.spark, [partial(store.replace, QUARANTINE, quarantined), *writes]
    )
    store.commit()
    return classified


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``outcome``: ``layout``, ``value``, ``duplicate``, ``reference`` or ``stored``."""
    validated = materialize(
        records.withColumn("fault", constraints.record_error(ALL_TABLES))
    )

    def get_valid_records(tables: Sequence[Table]) -> DataFrame:
        in_tables = col("table_name").isin([table.name for table in tables])
        return validated.filter(in_tables & col("fault").isNull())

    stored_keys = materialize(
        _first_position_per_key(get_valid_records(_INDEPENDENT_TABLES))
    )
    hierarchy_records = _drop_orphans(
        _filter_resolved_records(
            get_valid_records(_HIERARCHY_TABLES), _HIERARCHY_TABLES, stored_keys
        )
    )
    stored_keys = stored_keys.union(
        materialize(_first_position_per_key(hierarchy_records))
    )
    stored_keys = stored_keys.union(
        _first_position_per_key(
            _filter_resolved_records(
                get_valid_records(_FACT_TABLES), _FACT_TABLES, stored_keys
            )
        )
    )

    # Key violations are usually rare, so broadcasting them avoids shuffling the wide rows.
    candidate_keys = constraints.record_keys(
        get_valid_records(ALL_TABLES), *_RECORD_KEY
    )
    rejection_reason = when(col("first") < _record_position(), "duplicate").otherwise(
        "reference"
    )
    rejected = (
        skew_join(candidate_keys, stored_keys, KEY_COLUMNS, "left")
        .filter(~col("first").eqNullSafe(_record_position()))
        .select(*_RECORD_KEY, rejection_reason.alias("refusal"))
    )
    return validated.join(broadcast_if_small(rejected), _RECORD_KEY, "left").select(
        *records.columns, coalesce("fault", "refusal", lit(STORED)).alias("outcome")
    )


def _record_position() -> Column:
    return struct(*_RECORD_KEY)


def _first_position_per_key(candidates: DataFrame) -> DataFrame:
    return (
        constraints.record_keys(candidates, *_RECORD_KEY)
        .groupBy(*KEY_COLUMNS)
        .agg(F.min(_record_position()).alias("first"))
    )


def _find_unresolved_records(
    references: DataFrame, available_keys: DataFrame
) -> DataFrame:
    """Return the records that reference a key that is missing or comes later in load order."""
    joined = skew_join(references, available_keys, KEY_COLUMNS, "left")
    return joined.filter(
        col("first").isNull() | (col("first") > _record_position())
    ).select(*_RECORD_KEY)


def _filter_resolved_records(
    records: DataFrame, tables: Sequence[Table], stored_keys: DataFrame
) -> DataFrame:
    """Keep the records whose foreign keys to other tables all match a previously stored key."""
    fk_columns = constraints.foreign_key_columns(tables, within_table=False)
    unresolved = _find_unresolved_records(
        constraints.extract_key_references(records, fk_columns), stored_keys
    )
    return records.join(unresolved, _RECORD_KEY, "anti")


def _drop_orphans(records: DataFrame) -> DataFrame:
    """Drop records whose parent or sovereign has no earlier candidate, until none remain."""
    candidates, row_count = materialize_counted(
        records.select(
            "folder", "table_name", *_RECORD_KEY, "id", *_SELF_REFERENCE_COLUMNS
        )
    )
    for iteration in count(1):
        references = constraints.extract_key_references(
            candidates, _SELF_REFERENCE_COLUMNS
        ).filter(~constraints.is_self_reference())
        orphans = _find_unresolved_records(
            references, _first_position_per_key(candidates)
        )
        if iteration % DEEP_CASCADE_THRESHOLD == 0:
            orphans = _cascade_orphans(orphans, candidates, references)
        previous_count = row_count
        candidates, row_count = materialize_counted(
            candidates.join(orphans, _RECORD_KEY, "anti")
        )
        if row_count == previous_count:
            return candidates


def _cascade_orphans(
    orphans: DataFrame, candidates: DataFrame, references: DataFrame
) -> DataFrame:
    """Propagate orphan status transitively along references that depend on a single candidate.

    That is the first candidate for an id if no other precedes the referencing record, or the last
    one if all have the same references: if the last duplicate precedes its parent, they all do.
    """
    parent_refs = struct(*_SELF_REFERENCE_COLUMNS)
    candidate_keys = constraints.record_keys(
        candidates, *_RECORD_KEY, *_SELF_REFERENCE_COLUMNS
    )
    key_positions = (
        skew_join(candidate_keys, _first_position_per_key(candidates), KEY_COLUMNS)
        .groupBy("first")
        .agg(
            F.min(when(_record_position() > col("first"), _record_position())).alias(
                "second"
            ),
            when(
                F.min(parent_refs) == F.max(parent_refs), F.max(_record_position())
            ).alias("last_copy"),
            *(first(name).alias(name) for name in KEY_COLUMNS),
        )
    )
    required_position = when(
        col("second") < _record_position(), col("last_copy")
    ).otherwise(col("first"))
    dependencies = (
        skew_join(references, key_positions, KEY_COLUMNS)
        .groupBy(*_RECORD_KEY)
        .agg(collect_list(required_position).alias("needs"))
    )
    nodes = (
        candidates.select(*_RECORD_KEY)
        .join(dependencies, _RECORD_KEY, "left")
        .join(
            orphans.distinct().withColumn("is_orphan", lit(True)), _RECORD_KEY, "left"
        )
        .select(
            _record_position().alias("id"),
            coalesce("needs", array()).alias("needs"),
            col("is_orphan").isNotNull().alias("blocked"),
        )
    )
    return resolve_dependencies(materialize(nodes)).filter("blocked").select("id.*")
