"""Test that a small batch reads and rewrites little of a large table. All rows are synthetic."""

from __future__ import annotations

from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from carbonframe.plans.defaults import RELEASE_TIME
from carbonframe.plans.loading import loader, upsert
from carbonframe.schemas import GAS
from carbonframe.sources import lookups
from carbonframe.sources.store import Store
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.costs import counting_costs
from tests.odd_tables import LOADED_AT

FILES, ROWS_PER_FILE = 16, 25_000
NUM_ROWS = FILES * ROWS_PER_FILE


def stored_id(index: int) -> str:
    return md5(str(index).encode()).hexdigest()


def create_batch_df(spark, *ids: str):
    return create_local_df(
        spark, [(row_id, "Delivered") for row_id in ids], "id string, name string"
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with hashed ids, so each file's min/max range covers nearly all ids."""
    df = spark.range(NUM_ROWS, numPartitions=FILES).select(
        F.md5(col("id").cast("string")),
        *map(lit, ["Stored", LOADED_AT, LOADED_AT, "old"]),
    )
    populated_store = Store(spark, str(tmp_path))
    populated_store.append(GAS.name, df.toDF(*GAS.columns, loader.PACKAGE))
    populated_store.commit()
    return populated_store


def test_append_skips_row_groups_without_matching_ids(spark, store):
    new_ids = [stored_id(-i) for i in range(1, 200)]
    with counting_costs(spark) as costs:
        conflict_result = loader.validate_and_append(
            store, GAS, create_batch_df(spark, *new_ids, stored_id(7)), "a"
        )
        valid_result = loader.validate_and_append(
            store, GAS, create_batch_df(spark, *new_ids), "b"
        )
    assert (conflict_result.status, valid_result.status) == ("rejected", "loaded")
    assert costs.read_rows < 2 * ROWS_PER_FILE
    assert store.read(GAS.name).count() == NUM_ROWS + len(new_ids)


@pytest.mark.parametrize("max_pushed_ids", [1, 100])
def test_upsert_rewrites_only_files_with_matching_ids(
    spark, store, monkeypatch, max_pushed_ids
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_IDS", max_pushed_ids)
    original_files = set(store.read(GAS.name).inputFiles())
    for batch_num, existing_id in enumerate(
        [stored_id(3), stored_id(NUM_ROWS - 1)], start=1
    ):
        with counting_costs(spark) as costs:
            batch_df = create_batch_df(spark, existing_id, f"new {batch_num}")
            merged_df = upsert.upsert_touch(store, GAS, batch_df, RELEASE_TIME)
        assert costs.written_rows < ROWS_PER_FILE + 10
        assert (costs.read_rows < 3 * ROWS_PER_FILE) == (max_pushed_ids > 1)
        assert (
            len(original_files & set(store.read(GAS.name).inputFiles()))
            == FILES - batch_num
        )
        assert_rows(
            merged_df.filter("action != 'unchanged'").drop(loader.PACKAGE),
            [
                (existing_id, "Stored", LOADED_AT, RELEASE_TIME, "touched"),
                (
                    f"new {batch_num}",
                    "Delivered",
                    RELEASE_TIME,
                    RELEASE_TIME,
                    "inserted",
                ),
            ],
        )
        assert_rows(
            merged_df.agg(count("*"), count_distinct("id")),
            [(NUM_ROWS + batch_num,) * 2],
        )
    # The upserts are uncommitted, so other readers still see the previous snapshot.
    assert set(Store(spark, store.path).read(GAS.name).inputFiles()) == original_files
