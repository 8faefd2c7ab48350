"""Tests that compare sketch-based estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from carbonframe import equivalent_sql
from carbonframe.functions.units import TONNES_PER_UNIT
from carbonframe.plans.inventory.queries import approx_emission_quantiles
from carbonframe.plans.loading.queries import profile_package_columns
from carbonframe.plans.provenance import estimates, queries
from carbonframe.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.odd_tables import read_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_actors_per_source(spark, data_dir):
    actors_by_group = defaultdict(list)
    for row in read_rows(data_dir, "emissions"):
        for group in product((row["datasource_id"], None), (row["year"], None)):
            actors_by_group[group].append(row["actor_id"])
    actual = collect_rows(queries.approx_actors_per_source(spark, data_dir))
    expected = {
        group: (len(ids), approx_count(len(set(ids))))
        for group, ids in actors_by_group.items()
    }
    assert {row[:2]: row[2:] for row in actual} == expected


def test_source_overlap(spark, data_dir):
    actor_years_by_source = defaultdict(set)
    for row in read_rows(data_dir, "emissions"):
        actor_years_by_source[row["datasource_id"]].add((row["actor_id"], row["year"]))
    expected = {
        (source_a, source_b): (
            approx_count(len(a)),
            approx_count(len(b)),
            pytest.approx(len(a & b) / len(a | b)),
        )
        for (source_a, a), (source_b, b) in combinations(
            sorted(actor_years_by_source.items()), 2
        )
    }
    actual = collect_rows(queries.approx_source_overlap(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def create_source_df(source_id, start, end):
        columns = (
            f"'{source_id}' AS datasource_id",
            "string(id) AS actor_id",
            "2020 AS year",
        )
        return spark.range(start, end).selectExpr(*columns)

    a_df = create_source_df("a", 0, 200_000)
    b_df = create_source_df("b", 100_000, 400_000)
    (overlap,) = collect_rows(estimates.estimate_source_overlap(a_df.union(b_df)))
    assert overlap == (
        "a",
        "b",
        approx_count(200_000),
        approx_count(300_000),
        pytest.approx(0.25, abs=0.05),
    )

    summaries_df = estimates.build_actor_summaries(a_df).union(
        estimates.build_actor_summaries(b_df)
    )
    merged = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.merge_summaries(summaries_df))
    }
    assert merged[None, None] == (500_000, approx_count(400_000))


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    actor_types = {actor["id"]: actor["type"] for actor in read_rows(data_dir, "actor")}
    unit_factors = {f"{unit} CO2e": tonnes for unit, tonnes in TONNES_PER_UNIT.items()}
    for row in run_sql(data_dir, equivalent_sql.load("current_emissions")).to_pylist():
        if row["actor_id"] in actor_types and row["units"] in unit_factors:
            tonnes = row["emissions"] * unit_factors[row["units"]]
            groups[actor_types[row["actor_id"]], row["sector"], row["year"]].append(
                tonnes
            )

    actual = collect_rows(approx_emission_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 100 + 1


def test_column_profiles(spark, data_dir):
    expected = {}
    for file in brute_force.parse_package_files(read_rows(data_dir, "package_lines")):
        for index, name in enumerate(file.header):
            values = (
                fields[index] for fields in file.records.values() if index < len(fields)
            )
            non_null_values = [value for value in values if value not in ("", "null")]
            counts = len(file.records), len(file.records) - len(non_null_values)
            stats = max(map(len, non_null_values), default=None), approx_count(
                len(set(non_null_values))
            )
            expected[file.folder, file.table.name, name] = (*counts, *stats)
    actual_df = profile_package_columns(spark, data_dir)
    assert not actual_df.filter("column_name = 'parend_id'").isEmpty()
    profiles = collect_rows(actual_df.replace("parend_id", "parent_id"))
    assert {row[:3]: row[3:] for row in profiles} == expected


def test_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    ids_by_source = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "emissions"), key=lambda r: (r["created_at"], r["id"])
    ):
        ids_by_source[row["datasource_id"]].append(row["id"])
    sample = queries.audit_sample(spark, data_dir).collect()

    sample_sizes = Counter(row.datasource_id for row in set(sample))
    assert sample_sizes == {
        source: min(len(ids), 50) for source, ids in ids_by_source.items()
    }
    positions = []
    for row in sample:
        ids = ids_by_source[row.datasource_id]
        assert row.weight == len(ids) / sample_sizes[row.datasource_id]
        positions.append((ids.index(row.id) + 0.5) / len(ids))
    assert sum(positions) / len(sample) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )
    repartitioned_df = read_table(spark, data_dir, "emissions").repartition(5)
    assert_rows(estimates.sample_per_source(repartitioned_df), sample)
