"""Test data skew handling: the rows of a hot key must not all be processed by one task."""

from __future__ import annotations

import statistics
from random import Random

from pyspark.sql.functions import col, when, xxhash64

from carbonframe import equivalent_sql
from carbonframe.operators.joins import skew_join
from carbonframe.operators.ordering import compute_group_medians, with_position
from carbonframe.plans.inventory.figures import build_figure_history
from carbonframe.plans.provenance.queries import audit_sample
from carbonframe.plans.series.queries import annual_change, top_emitting_cities
from carbonframe.sources.tables import create_local_df, read_table
from tests.comparison import assert_matches_sql, assert_rows


def test_skew_join_splits_hot_key_between_aggregations(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    join_key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(50_000).select(join_key, xxhash64("id").alias("payload"))
    result_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key").distinct()

    assert result_df.toArrow().num_rows == 50_000
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_row_numbers_and_medians_across_many_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    rows = [
        (rng.choice("aaaaabc"), float(rng.randrange(40)), tiebreaker)
        for tiebreaker in range(501)
    ]
    rows += [("one", 1.0, 0), ("two", 1.0, 0), ("two", 2.0, 0)]
    df = create_local_df(spark, rows, "key string, value double, tie int")
    ranked_df = with_position(df, df.columns)

    assert_rows(
        ranked_df,
        [(*row, position) for position, row in enumerate(sorted(rows), start=1)],
    )
    groups = {
        key: [value for row_key, value, _ in rows if row_key == key]
        for key, _, _ in rows
    }
    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(compute_group_medians(ranked_df, ["key"], "value"), medians)


def test_history_matches_sql_when_hot_keys_bypass_window(spark, odd_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_df = build_figure_history(
        read_table(spark, odd_dir, "emissions"), max_window_rows=2
    )
    assert_matches_sql(history_df, odd_dir, equivalent_sql.load("emissions_history"))


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, capsys):
    for query in (audit_sample, top_emitting_cities):
        query(spark, small_dir).explain()
        plan = capsys.readouterr().out.splitlines()
        assert any("WindowGroupLimit" in line and "Partial" in line for line in plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    annual_change(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(series,emissionstotalexlulucf)" in plan
    assert "updated_at" not in plan
