"""Streaming validation and ingestion of emissions records from package lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from carbonframe.operators import constraints
from carbonframe.operators.dedupe import keep_first
from carbonframe.schemas import AUDIT_COLUMNS, EMISSIONS
from carbonframe.sources import files
from carbonframe.sources.packages import parse_records
from carbonframe.streaming.runner import ResultTable, StreamJob

INGESTED_EMISSIONS = ResultTable("ingested_emissions", ["id"])

_CHECKED_RECORDS_TABLE = "checked_records"
_QUARANTINE_SCHEMA = (
    "folder string, line_id bigint, line_text string, reason string, outcome string"
)


def start_ingest(
    lines: DataFrame,
    file_metadata: DataFrame,
    reference_tables: Mapping[str, DataFrame],
    job: StreamJob,
) -> StreamJob:
    """Stream package lines into :data:`INGESTED_EMISSIONS` and quarantine invalid records.

    ``file_metadata`` holds the file headers (see ``describe_files``), and ``reference_tables`` the
    static ``actor``, ``sector`` and ``datasource`` tables. Records are deduplicated by id, keeping
    the lowest ``line_id`` regardless of arrival order.
    """
    fields = [field for field in EMISSIONS.fields if field.name not in AUDIT_COLUMNS]
    records = parse_records(lines, [EMISSIONS], file_metadata)
    is_invalid = col("reason").isNotNull()
    flagged_df = records.withColumn("reason", constraints.record_error([EMISSIONS]))
    checked_df = _check_references(flagged_df, reference_tables).select(
        "folder",
        "line_id",
        *map(constraints.typed_value, fields),
        when(is_invalid, col("line_text")).alias("line_text"),
        "reason",
        when(is_invalid, "quarantined").otherwise("sound").alias("outcome"),
    )
    # Run the joins in a stateless query, where Spark can still split skewed keys.
    valid_df = job.relay(checked_df, _CHECKED_RECORDS_TABLE, "outcome").filter(
        ~is_invalid
    )
    deduplicated_df = keep_first(
        valid_df.select("line_id", *EMISSIONS.data_columns), ["id"], ["line_id"]
    )
    job.publish(deduplicated_df, INGESTED_EMISSIONS)
    return job


def read_quarantine(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return ``folder``, ``line_id``, ``line_text`` and ``reason`` for all quarantined records."""
    checked_df = spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        files.join(job_dir, _CHECKED_RECORDS_TABLE)
    )
    return checked_df.filter(col("outcome") == "quarantined").drop("outcome")


def _check_references(
    records: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    for field in EMISSIONS.foreign_keys:
        known_ids = reference_tables[field.references].select(
            col("id").alias("known_id")
        )
        reference_error = when(col("known_id").isNull(), f"unknown_{field.references}")
        records = (
            records.join(known_ids, col(field.name) == col("known_id"), "left")
            .withColumn("reason", coalesce("reason", reference_error))
            .drop("known_id")
        )
    return records
