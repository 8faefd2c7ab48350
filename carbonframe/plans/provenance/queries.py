"""Provenance and coverage queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from carbonframe.operators.joins import union_by_name
from carbonframe.plans import defaults
from carbonframe.plans.provenance import estimates, export, retraction, usage
from carbonframe.sources import files
from carbonframe.sources.tables import read_table, read_tables, source_table_name
from carbonframe.workspace import new_scratch_path, publish

_ACTOR_AND_FACT_TABLES = ("actor", "emissions", "annual_series", "targets")


def provenance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each source contributes to each table, including unused sources."""
    tables = _read_tables_by_name(
        spark, data_dir, *_ACTOR_AND_FACT_TABLES, "sector", "gwp"
    )
    return usage.summarize_usage_by_source(
        read_table(spark, data_dir, "datasource"), tables
    )


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places that have each kind of data, per country and level."""
    return usage.compute_coverage_by_country(
        *read_tables(spark, data_dir, *_ACTOR_AND_FACT_TABLES)
    )


def actor_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one document per place for a query service. Writes ``actor_profiles.json``."""
    tables = read_tables(spark, data_dir, "actor", "annual_series", "targets")
    documents = usage.build_actor_documents(*tables)
    path = files.join(
        output_dir or new_scratch_path(spark, "actor_profiles"), "actor_profiles.json"
    )
    documents.write.json(path, mode="overwrite")
    written = spark.read.json(path, documents.schema)
    return written.withColumn("target_ids", array_join("targets.id", ",")).drop(
        "targets"
    )


def export_source_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export places and facts as CSV by source, and return control totals for the files."""
    tables = _read_tables_by_name(spark, data_dir, *_ACTOR_AND_FACT_TABLES)
    tables |= export.split_series(tables.pop("annual_series"))
    written = export.export_packages(
        tables, output_dir or new_scratch_path(spark, "export")
    )
    return export.compute_control_totals(written)


def retract_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = defaults.RETRACTED_SOURCE,
) -> DataFrame:
    """Retract a source with a cascading delete, and list the removed rows.

    Writes each of the four tables without those rows, and the removed rows to ``removed_<table>``.
    """
    marked = retraction.mark_retracted(
        _read_tables_by_name(spark, data_dir, *_ACTOR_AND_FACT_TABLES), source
    )
    is_retained = col("cause").isNull()
    written = publish(
        output_dir,
        **{name: df.filter(is_retained).drop("cause") for name, df in marked.items()},
        **{f"removed_{name}": df.filter(~is_retained) for name, df in marked.items()},
    )
    return union_by_name(
        written[f"removed_{name}"].select(
            source_table_name(name).alias("table_name"),
            col("id").alias("row_id"),
            "cause",
        )
        for name in marked
    )


def approx_actors_per_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many places each source covers. Writes the mergeable ``actor_summaries``."""
    summaries = estimates.build_actor_summaries(
        read_table(spark, data_dir, "emissions")
    )
    written = publish(output_dir, actor_summaries=summaries)
    return estimates.merge_summaries(written["actor_summaries"])


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in places and years covered by each pair of sources."""
    return estimates.estimate_source_overlap(read_table(spark, data_dir, "emissions"))


def audit_sample(
    spark: SparkSession, data_dir: str, rows: int = estimates.SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample from every source, to check manually against the publication."""
    return estimates.sample_per_source(
        read_table(spark, data_dir, "emissions"), rows, seed
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
