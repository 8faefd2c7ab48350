"""Run streaming queries that write each micro-batch to Parquet tables exactly once.

All job state lives in Spark's state store, so the cost of a batch is proportional to its size: it
writes only the result rows that changed and never reads earlier results.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carbonframe.operators.dedupe import keep_last
from carbonframe.session import with_settings
from carbonframe.sources import files
from carbonframe.sources.tables import SCHEMAS, create_local_df

# Spark cannot split skewed keys in a stateful join, so each key is salted into this many buckets.
NUM_SALT_BUCKETS = 8

# No watermark evicts state, so store it off-heap and checkpoint it incrementally.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class ResultTable:
    """A Parquet table partitioned by ``batch``. As in the stored tables, updates append rows."""

    name: str
    key: Sequence[str]

    def revisions(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Return the rows written by all batches. Filter on ``batch`` to read incrementally."""
        return spark.read.parquet(files.join(job_dir, self.name))

    def read(self, spark: SparkSession, job_dir: str) -> DataFrame:
        """Return the latest row for each key."""
        revisions_df = self.revisions(spark, job_dir)
        return keep_last(revisions_df, self.key, ["batch"]).select(
            *revisions_df.drop("batch").columns
        )


@dataclass
class StreamJob:
    """The streaming queries of one job, with their tables and checkpoints stored in ``folder``.

    Queries trigger every ``interval``. If it is unset, they process all available data and stop.
    ``state_partitions`` defaults to the shuffle partition count and is fixed by the first run.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def relay(
        self, stream: DataFrame, table_name: str, *partition_by: str
    ) -> DataFrame:
        """Append ``stream`` to a staging table and return it as a stream for a downstream query.

        Spark cannot update aggregates in the same query as a stream-stream join.
        """
        path = files.join(self.folder, table_name)
        writer = stream.writeStream.format("parquet").option("path", path)
        query = self._start(writer.partitionBy(*partition_by), table_name)
        if not self.interval:
            query.awaitTermination()
        return self.spark.readStream.schema(stream.schema).parquet(path)

    def publish(self, aggregates: DataFrame, table: ResultTable) -> None:
        """Create ``table`` up front if it is missing, then write each batch's updated rows to it."""
        path = files.join(self.folder, table.name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition_path = files.join(path, f"batch={batch_id}")
            if files.exists(self.spark, partition_path):
                # A replayed batch must still be computed to restore its state.
                batch_df.write.format("noop").mode("append").save()
                return
            temp_path = files.join(path, f"_{uuid.uuid4().hex}")
            batch_df.write.parquet(temp_path)
            files.move(self.spark, temp_path, partition_path)

        if not files.exists(self.spark, files.join(path, "batch=-1")):
            write_batch(create_local_df(self.spark, [], aggregates.schema.toDDL()), -1)
        writer = aggregates.writeStream.outputMode("update").foreachBatch(write_batch)
        self._start(writer, table.name)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, table_name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = files.join(self.folder, "progress", table_name)
        partition_settings = {"spark.sql.shuffle.partitions": self.state_partitions}
        with with_settings(self.spark, _ROCKSDB_STATE_SETTINGS | partition_settings):
            self.queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
        return self.queries[-1]


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``<inbox_dir>/<table_name>`` recursively as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(files.join(inbox_dir, table_name))


def join_streams(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two streams regardless of arrival order, salting ``df`` by its ``id``."""
    salted_df = df.withColumn("salt", pmod(F.hash("id"), NUM_SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
    )
    return salted_df.join(replicated_df, [*on, "salt"]).drop("salt")
