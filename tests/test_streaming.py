"""Test the streaming jobs on synthetic input files, including restarts between micro-batches."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from itertools import count

import pytest
from carbonframe.streaming import jobs, registry, totals
from tests import odd_tables
from tests.comparison import assert_rows


def audit_timestamps(day: int) -> tuple[datetime, datetime]:
    return (datetime(2024, 1, day, 23, 30, tzinfo=timezone.utc),) * 2


def make_emissions_row(row_id, sector, value, day, actor="XA", year=2020) -> tuple:
    return row_id, actor, year, sector, value, "t", "s", *audit_timestamps(day)


def test_small_batch_after_large_batch_updates_only_affected_state(
    spark, odd_dir, tmp_path
):
    config = jobs.StreamConfig(
        spark, str(tmp_path / "inbox"), odd_dir, str(tmp_path / "job")
    )
    initial_rows = [
        make_emissions_row(f"a{i}", "S1", 1.0, 1, f"X{i}") for i in range(5000)
    ]
    update_rows = [
        make_emissions_row(f"b{i:03}", "S2", float(i), 2, "X7") for i in range(100)
    ]
    for batch_id, rows in enumerate([initial_rows, update_rows]):
        odd_tables.write_rows(
            tmp_path / f"inbox/emissions/{batch_id}.parquet", "emissions", rows
        )
        job = jobs.actor_totals(config)
        job.wait()
    (state_metrics,) = job.queries[0].lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (5000, 1)
    revisions_df = totals.ACTOR_TOTALS.revisions(spark, config.job_dir).filter(
        "batch = 1"
    )
    assert_rows(revisions_df.select("actor_id", "emissions"), [("X7", 100.0)])

    filtered_sectors_df = config.static("sector").filter("id != 'S1'")
    with pytest.raises(ValueError, match="leaf sectors have changed"):
        totals.start_actor_totals(
            config.arriving("emissions"), filtered_sectors_df, config.new_job()
        )


def test_chained_queries_keep_running_with_processing_time_trigger(
    spark, odd_dir, tmp_path
):
    def write_input_file(table: str, file_name: str, *rows: tuple) -> None:
        odd_tables.write_rows(tmp_path / file_name, table, rows)
        (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
        (tmp_path / file_name).rename(tmp_path / "inbox" / table / file_name)

    def process_and_get_statuses() -> list[str]:
        for query in job.queries:
            query.processAllAvailable()
        return [
            row.status for row in registry.REGISTRY.read(spark, job.folder).collect()
        ]

    write_input_file(
        "locations_raw",
        "1.parquet",
        (1, 1, "", "XA", "C1", "Town", "Town", "N", *[""] * 6),
    )
    write_input_file("subdivisions_raw", "1.parquet")
    dirs = str(tmp_path / "inbox"), odd_dir, str(tmp_path / "job")
    job = jobs.city_registry(
        jobs.StreamConfig(spark, *dirs, "0.2 seconds", state_partitions=2)
    )
    try:
        assert process_and_get_statuses() == ["waiting"]
        write_input_file(
            "subdivisions_raw", "2.parquet", (1, "XA", "XA-N", "North", "en", "", "")
        )
        assert process_and_get_statuses() == ["registered"]
    finally:
        job.stop()
