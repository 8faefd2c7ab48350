"""Test partition sizes and shuffle volume of the sector rollup. All rows are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from carbonframe.plans.inventory import figures
from carbonframe.plans.inventory.sectors import roll_up_sectors
from carbonframe.sources.tables import create_local_df
from carbonframe.workspace import materialize
from tests.comparison import assert_rows
from tests.costs import counting_costs


def build_rollup(spark, size: int, actor_expr: str) -> DataFrame:
    emissions_df = spark.range(size).selectExpr(
        "string(id) AS id",
        f"string({actor_expr}) AS actor_id",
        "2020 AS year",
        "'leaf' AS sector",
        "double(id) AS emissions",
        "'t' AS units",
        "'s' AS datasource_id",
        "timestamp_seconds(id) AS created_at",
    )
    sectors_df = create_local_df(
        spark, [("top", None), ("leaf", "top")], "id string, parent_id string"
    )
    return roll_up_sectors(materialize(emissions_df), sectors_df)


def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(figures, "ROWS_PER_TASK", 1000, raising=False)
    for size in (5_000, 20_000):
        partition_counts = (
            build_rollup(spark, size, "id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert sum(num_rows for _, num_rows in partition_counts) == 2 * size
        assert max(num_rows for _, num_rows in partition_counts) < 1300


def test_hot_key_is_deduplicated_before_shuffle(spark):
    size = 200_000
    with counting_costs(spark) as costs:
        rollup_df = build_rollup(spark, size, "least(id, 1)").select(
            "actor_id", "sector", "emissions"
        )
        latest = {"0": 0.0, "1": size - 1.0}
        assert_rows(
            rollup_df,
            [
                (actor, sector, latest[actor])
                for actor in latest
                for sector in ("top", "leaf")
            ],
        )
    assert costs.shuffled_rows < size / 100
