"""Rebuild the actor table from the raw place lists, with unique ids and referential integrity."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, struct, when

from carbonframe.functions.parsing import timestamp_literal
from carbonframe.operators.constraints import conform_to_schema, typed_value
from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.dependencies import resolve_dependencies
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.plans.places import jobs, lists
from carbonframe.schemas import ACTOR, AUDIT_COLUMNS, DATASOURCE, NATIONAL_TYPES, Table
from carbonframe.session import run_concurrently
from carbonframe.sources import files, packages
from carbonframe.sources.delimited import read_csv
from carbonframe.sources.store import Store
from carbonframe.workspace import materialize

QUARANTINE = "actor_quarantine"


def rebuild_actor_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run the harmonization jobs, store all valid places and return the actor table.

    Overwrites the store's ``datasource`` and ``actor`` tables. Rejected places are written to the
    ``actor_quarantine`` table with the rejection reason.
    """
    independent_jobs = (
        jobs.write_planet_package,
        jobs.harmonize_countries,
        jobs.harmonize_subdivisions,
    )
    run_concurrently(spark, [partial(job, spark, data_dir) for job in independent_jobs])
    jobs.harmonize_cities(spark, data_dir)

    sources = lists.read_sources(spark, data_dir)
    source_folders = [
        sources.countries.dataset,
        sources.subdivisions.dataset,
        sources.locations.dataset,
    ]
    folders = [jobs.PLANET_FOLDER, *source_folders]
    _prepend_to_manifest(spark, data_dir, folders)

    validated = materialize(
        validate_candidates(_read_packages(spark, data_dir, folders, ACTOR))
    )
    load_time = load_time or datetime.now(timezone.utc)
    is_valid = col("reason").isNull()
    tables = {
        DATASOURCE.name: _cast_with_audit_columns(
            _read_packages(spark, data_dir, source_folders, DATASOURCE),
            DATASOURCE,
            load_time,
        ),
        ACTOR.name: _cast_with_audit_columns(
            validated.filter(is_valid), ACTOR, load_time
        ),
        QUARANTINE: validated.filter(~is_valid),
    }
    store = Store(spark, store_dir)
    run_concurrently(
        spark, [partial(store.replace, name, df) for name, df in tables.items()]
    )
    store.commit()
    return store.read(ACTOR.name)


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate actors with a rejection ``reason``, which is null for valid rows.

    ``candidates`` must include ``package_no`` and ``line_id``. The reasons are ``no_id``,
    ``repeated_id`` (another candidate has precedence), ``no_name``, ``unresolved_reference`` (the
    parent or sovereign is missing or rejected) and ``loop`` (a dependency cycle).
    """
    ranked = materialize(
        candidates.select(*ACTOR.data_columns, _precedence().alias("precedence"))
    )
    nodes = ranked.filter(col("id").isNotNull()).select(
        "id",
        col("precedence").alias("winner"),
        array("is_part_of", "sovereign_code").alias("needs"),
        col("name").isNull().alias("blocked"),
    )
    deduplicated = materialize(keep_first(nodes, ["id"], ["winner"]))
    resolved = resolve_dependencies(deduplicated).join(
        deduplicated.select("id", "winner"), "id"
    )
    reason = (
        when(col("id").isNull(), "no_id")
        .when(col("precedence") != col("winner"), "repeated_id")
        .when(col("name").isNull(), "no_name")
        .when(col("blocked"), "unresolved_reference")
        .when(col("wave").isNull(), "loop")
    )
    return skew_join(ranked, resolved, "id", "left").select(
        *ACTOR.data_columns, reason.alias("reason")
    )


def _precedence() -> Column:
    """Return the sort key for deduplication: package order, then line order.

    The order of conflicting country rows is arbitrary, so those are ranked by content instead.
    """
    content = struct(
        "type", isnull("name"), "name", isnull("sovereign_code"), "sovereign_code"
    )
    is_national = col("type").isin(*NATIONAL_TYPES)
    return struct("package_no", when(is_national, content).alias("content"), "line_id")


def _read_packages(
    spark: SparkSession, data_dir: str, folders: list[str], table: Table
) -> DataFrame:
    def read_package(package_no: int, folder: str) -> DataFrame:
        df = read_csv(spark, packages.table_file_path(data_dir, folder, table))
        return conform_to_schema(df, table, "line_id").withColumn(
            "package_no", lit(package_no)
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(read_package, *entry) for entry in enumerate(folders)]
        )
    )


def _cast_with_audit_columns(
    df: DataFrame, table: Table, load_time: datetime
) -> DataFrame:
    return df.select(
        *(
            (
                timestamp_literal(load_time)
                if f.name in AUDIT_COLUMNS
                else typed_value(f)
            ).alias(f.name)
            for f in table.fields
        )
    )


def _prepend_to_manifest(
    spark: SparkSession, data_dir: str, folders: list[str]
) -> None:
    """List ``folders`` first, keeping existing entries, because places must load before facts."""
    has_manifest = files.exists(spark, files.join(data_dir, packages.MANIFEST))
    existing_folders = packages.read_manifest(spark, data_dir) if has_manifest else []
    packages.write_manifest(
        spark, data_dir, dict.fromkeys([*folders, *existing_folders])
    )
