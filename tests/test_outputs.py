"""Test the tables and files that jobs write in addition to the rows they return."""

from __future__ import annotations

import json

import pytest
from carbonframe.plans.inventory import queries as inventory
from carbonframe.plans.places.queries import merge_city_release
from carbonframe.plans.provenance import queries as provenance
from carbonframe.schemas import TOTALS
from carbonframe.sources.delimited import read_csv
from tests import odd_tables
from tests.odd_tables import read_rows


def read_rows_sorted_by_id(data_dir, table):
    return sorted(read_rows(data_dir, table), key=lambda row: row["id"])


def test_current_emissions_are_partitioned_by_year_and_overwritten(
    spark, small_dir, odd_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        inventory.current_emissions(spark, data_dir, str(tmp_path))
    partitions = sorted(
        path.name for path in tmp_path.glob("current_emissions.parquet/year=*")
    )
    assert partitions == ["year=1989", "year=2020", "year=2023"]


def test_derived_totals_have_unique_deterministic_ids(spark, odd_dir, tmp_path):
    runs = []
    for _ in range(2):
        inventory.totals_excluding_land_use(spark, odd_dir, str(tmp_path))
        runs.append(read_rows_sorted_by_id(tmp_path, TOTALS.name))
    assert runs[0] == runs[1]
    assert list(runs[0][0]) == TOTALS.columns
    assert len({row["id"] for row in runs[0]}) == len(runs[0])


def test_retraction_splits_tables_and_is_idempotent(spark, odd_dir, tmp_path):
    provenance.retract_source(spark, odd_dir, str(tmp_path))
    for table in ("actor", "emissions", "annual_series", "targets"):
        retained = read_rows(tmp_path, table)
        removed = read_rows(tmp_path, f"removed_{table}")
        assert removed and len(retained) + len(removed) == len(
            read_rows(odd_dir, table)
        )
    assert provenance.retract_source(spark, str(tmp_path)).isEmpty()


def test_city_merge_is_idempotent(spark, tmp_path):
    tables = odd_tables.generate_tables()
    before_dir = odd_tables.write_tables(tmp_path / "before", tables)
    del tables["actor"]
    after_dir = odd_tables.write_tables(tmp_path / "after", tables)
    merge_city_release(spark, before_dir, after_dir)
    rerun_df = merge_city_release(spark, after_dir, str(tmp_path / "again"))

    assert {row.action for row in rerun_df.collect()} == {"unchanged", "retired"}
    assert read_rows_sorted_by_id(after_dir, "actor") == read_rows_sorted_by_id(
        tmp_path / "again", "actor"
    )
    merged_by_id = {row["id"]: row for row in read_rows(after_dir, "actor")}
    for row in read_rows(before_dir, "actor"):
        assert merged_by_id[row["id"]]["created_at"] == row["created_at"]
        assert row["type"] == "city" or merged_by_id[row["id"]] == row


def test_export_overwrites_previous_output_and_writes_manifest(
    spark, odd_dir, tmp_path
):
    stale_dir = tmp_path / "packages" / "stale"
    stale_dir.mkdir(parents=True)
    summary_df = provenance.export_source_packages(spark, odd_dir, str(tmp_path))
    package_dirs = sorted(path.name for path in tmp_path.glob("packages/*/"))
    assert (
        sorted((tmp_path / "packages/manifest.txt").read_text().split()) == package_dirs
    )
    assert len(package_dirs) == summary_df.select("datasource_id").distinct().count()


def test_profiles_are_json_documents_with_nested_targets(spark, odd_dir, tmp_path):
    provenance.actor_profiles(spark, odd_dir, str(tmp_path))
    part_files = tmp_path.glob("actor_profiles.json/part-*")
    documents = [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]
    assert len(documents) == len(read_rows(odd_dir, "actor"))
    (country,) = (document for document in documents if document["id"] == "XA")
    sort_keys = [(target["target_year"], target["id"]) for target in country["targets"]]
    assert sort_keys and sort_keys == sorted(sort_keys)
