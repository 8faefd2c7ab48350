"""Streaming job entry points, configured with inbox, static table and output directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carbonframe.plans.loading.keys import REFERENCED_TABLES
from carbonframe.plans.places.harmonize import get_country_codes
from carbonframe.schemas import EMISSIONS
from carbonframe.sources.packages import describe_files
from carbonframe.sources.tables import read_table
from carbonframe.streaming import activity, ingest, outcomes, registry, totals
from carbonframe.streaming.runner import StreamJob, read_inbox_stream

RESULT_TABLES = (
    ingest.INGESTED_EMISSIONS,
    totals.ACTOR_TOTALS,
    activity.DAILY_ACTIVITY,
    registry.REGISTRY,
    outcomes.VERDICTS,
)


@dataclass(frozen=True)
class StreamConfig:
    """Paths and settings for a streaming job. Each job needs its own ``job_dir``.

    Input files for a table arrive under ``<inbox_dir>/<table>/``, and ``data_dir`` holds the static
    tables. See :class:`StreamJob` for ``interval`` and ``state_partitions``.
    """

    spark: SparkSession
    inbox_dir: str
    data_dir: str
    job_dir: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    def new_job(self) -> StreamJob:
        return StreamJob(self.spark, self.job_dir, self.interval, self.state_partitions)

    def arriving(self, table_name: str) -> DataFrame:
        return read_inbox_stream(
            self.spark, self.inbox_dir, table_name, self.max_files_per_batch
        )

    def static(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)


def ingest_emissions(config: StreamConfig) -> StreamJob:
    """Validate and ingest streamed ``package_lines``, using the static manifest and headers."""
    file_metadata = describe_files(config.static("package_lines"), [EMISSIONS])
    reference_tables = {name: config.static(name) for name in REFERENCED_TABLES}
    lines = config.arriving("package_lines")
    return ingest.start_ingest(lines, file_metadata, reference_tables, config.new_job())


def actor_totals(config: StreamConfig) -> StreamJob:
    """Maintain annual totals from the ``emissions`` stream."""
    emissions = config.arriving("emissions")
    sectors = config.static("sector")
    return totals.start_actor_totals(emissions, sectors, config.new_job())


def load_activity(config: StreamConfig) -> StreamJob:
    """Count records in the ``emissions`` stream per source and day."""
    return activity.start_load_activity(config.arriving("emissions"), config.new_job())


def city_registry(config: StreamConfig) -> StreamJob:
    """Register cities from the ``locations_raw`` and ``subdivisions_raw`` streams."""
    countries = get_country_codes(
        config.static("countries_raw"), config.static("sovereignty_raw")
    )
    streams = config.arriving("locations_raw"), config.arriving("subdivisions_raw")
    return registry.start_city_registry(*streams, countries, config.new_job())


def target_outcomes(config: StreamConfig) -> StreamJob:
    """Evaluate the ``targets`` stream against the ``annual_series`` stream."""
    streams = config.arriving("targets"), config.arriving("annual_series")
    return outcomes.start_target_outcomes(*streams, config.new_job())
