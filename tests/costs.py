"""Spark task metrics collection for scalability tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0


@contextmanager
def counting_costs(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Sum the task metrics of all jobs started inside the block. Totals are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = QueryMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages from the status store; those add nothing to the totals.
        with suppress(Py4JJavaError):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.read_rows += stage.inputRecords()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.written_rows += stage.outputRecords()
    assert metrics.read_rows > 0
