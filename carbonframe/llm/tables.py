"""Readers and scratch storage for corpus tables. Any additional columns are passed through."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from carbonframe.llm.batches import SLICE_BYTES
from carbonframe.session import with_settings
from carbonframe.sources import files
from carbonframe.sources.tables import table_path
from carbonframe.workspace import materialize, new_scratch_path, repartition_if_small

# The id of the partition that wrote a row, and a unique row id.
ADDRESS_COLUMNS = ("block", "row")

_BUCKETED_JOIN_CONF = {
    # Each task writes a single bucket, so it can skip sorting its rows by bucket.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
    # Bucketing on just one of the join keys is enough to avoid shuffling the bucketed side.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "pages")), "page_id"
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with Arrow batches capped at the size its Python UDFs process at once."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
    with with_settings(df.sparkSession, arrow_conf):
        return materialize(df)


@contextmanager
def stored_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Store large rows with ``ADDRESS_COLUMNS`` in a scratch table that is dropped on exit.

    The table is bucketed by each row's source partition id. Writing it therefore needs no shuffle,
    and :func:`join_by_address` does not shuffle it either, whatever the size of the other side.
    """
    spark = df.sparkSession
    table_name = f"carbonframe_scratch_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(key)) for key in limit_keys)
    # The catalog would resolve a relative path against the warehouse directory.
    path = unquote(files.to_uri(spark, new_scratch_path(spark, "scratch")))
    address_cols = zip(
        ADDRESS_COLUMNS, (spark_partition_id(), monotonically_increasing_id())
    )
    writer = df.withColumns(dict(address_cols)).write.bucketBy(
        n_buckets, ADDRESS_COLUMNS[0]
    )
    with with_settings(spark, _BUCKETED_JOIN_CONF):
        try:
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            files.delete_scratch(spark, path)


def join_by_address(stored: DataFrame, findings: DataFrame) -> DataFrame:
    """Join stored rows to ``findings`` on ``ADDRESS_COLUMNS``. Only ``findings`` is shuffled."""
    return stored.join(findings.hint("shuffle_hash"), list(ADDRESS_COLUMNS))
