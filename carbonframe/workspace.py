"""Intermediate tables in the cluster's shared directory.

Jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. A materialized table
survives executor loss, supports column pruning, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache, partial
from itertools import accumulate
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from carbonframe.session import run_concurrently
from carbonframe.sources import files
from carbonframe.sources.tables import table_path, write_table

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_REPARTITION_BYTES = 16 * 2**20

_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join(
        shared_folder(spark), "carbonframe", f"{purpose}-{uuid.uuid4().hex}"
    )


def publish(output_dir: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write a job's result tables to ``output_dir``, overwriting those of an earlier run.

    Uses a new scratch path if ``output_dir`` is unset. Returns the written tables by name.
    """
    first_table_name = next(iter(tables))
    spark = tables[first_table_name].sparkSession
    target_dir = output_dir or new_scratch_path(spark, first_table_name)
    write_tasks = [
        partial(write_table, df, table_path(target_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def materialize(
    df: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. It is deleted when the application exits."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    files.delete_on_exit(spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    table = materialized_df.select(*df.columns) if partition_by else materialized_df
    _SCRATCH_PATHS[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`. It must not be read afterwards."""
    files.delete_scratch(table.sparkSession, _SCRATCH_PATHS.pop(table))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics over its rows in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limits.

    A larger table gets no hint and uses a shuffle join, where skewed keys can be split.
    """
    materialized_df, row_count = materialize_counted(df)
    is_small = row_count <= MAX_BROADCAST_ROWS and _is_within_size_limit(
        materialized_df, MAX_BROADCAST_BYTES
    )
    return broadcast(materialized_df) if is_small else materialized_df


def repartition_if_small(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition input files too small for Spark to split, to parallelize costly per-row work."""
    if df.isStreaming:
        return df
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, unique_column)
        if _is_within_size_limit(df, MAX_REPARTITION_BYTES)
        else df
    )


@cache
def _local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="carbonframe-")).as_uri()


def _is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    file_sizes = (files.size(df.sparkSession, uri) for uri in df.inputFiles())
    return all(total <= max_bytes for total in accumulate(file_sizes))
