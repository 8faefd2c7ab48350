"""Test restoring a store from exported packages. All rows are synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr
from carbonframe.plans.defaults import RELEASE_TIME
from carbonframe.plans.loading import loader, restore, snapshot
from carbonframe.plans.loading.keys import read_keys
from carbonframe.plans.loading.queries import restore_store_from_packages
from carbonframe.plans.provenance.queries import export_source_packages
from carbonframe.schemas import ALL_TABLES, SERIES_AMOUNT_COLUMNS, Field, Table
from carbonframe.sources.store import Store
from carbonframe.sources.tables import read_table
from tests.comparison import assert_rows
from tests.costs import counting_costs
from tests.odd_tables import EDGE_CASE_NAMES, LOADED_AT, read_rows, write_tables

# Ids sort against dependency order: children before parents, and "a:facts" before "z:places".
VALID_ROWS = {
    "datasource": [
        ("a:facts", "Facts", None, datetime(2020, 1, 2, 3, 4, 5, 60), None, None),
        ("z:places", "Places", "z", None, "1", None),
    ],
    "actor": [
        ("Z", "Land", None, "country", "Z", "z:places"),
        ("Y", "Region", "Z", "adm1", None, "z:places"),
        *(
            (f"C{i}", name, "Y", "city", None, "z:places")
            for i, name in enumerate(EDGE_CASE_NAMES)
            if name != "null"
        ),
    ],
    "gwp": [("g", "Methane", 28.0, "CH4", None)],
    "sector": [
        ("TOP", "All", None, "0", None, None),
        ("S", "One", "TOP", "1", "a\nb", None),
    ],
    "targets": [
        ("t", "Y", "absolute_reduction", math.inf, 1990, 20_300, "u", "a:facts")
    ],
    "emissions": [("e", "C0", 2020, "S", math.nan, " t CO2e ", "a:facts")],
    "annual_series": [
        ("s", "population", "Z", 2020, 8e9, None, "a:facts"),
        ("s", "gdp", "Z", 2020, 1e-300, None, "a:facts"),
        ("s", "emissionstotalexlulucf", "Z", 2020, -0.1, "t", "a:facts"),
    ],
}
INVALID_ROWS = {
    "datasource": [("nameless", "null", None, None, None, None)],
    "actor": [
        ("L1", "Loop", "L2", "city", None, None),
        ("L2", "Loop", None, "city", "L1", None),
        ("B", "Bad source", "Z", "adm1", None, "nameless"),
        ("BC", "Below", "B", "city", None, None),
        ("K", "Bad type", "Z", "City", None, None),
    ],
    "gwp": [("blank", "No gas", 1.0, "", None)],
    "emissions": [("lost", "BC", 2020, "S", 1.0, "t", "a:facts")],
    "annual_series": [("half", "population", "Z", 2020, 0.5, None, "a:facts")],
}


def add_audit_timestamps(*datasets: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    return {
        name: [
            (*row, LOADED_AT, RELEASE_TIME)
            for dataset in datasets
            for row in dataset.get(name, [])
        ]
        for name in VALID_ROWS
    }


def assert_store_has_valid_rows(store: Store, table_names: list[str]) -> None:
    for name in table_names:
        df = (
            snapshot.annual_series(store)
            if name == "annual_series"
            else store.read(name)
        )
        assert_rows(df.drop(loader.PACKAGE), add_audit_timestamps(VALID_ROWS)[name])


@pytest.fixture(scope="module")
def restored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restore")
    data_dir = write_tables(
        base_dir / "tables", add_audit_timestamps(VALID_ROWS, INVALID_ROWS)
    )
    return base_dir, restore_store_from_packages(
        spark, data_dir, str(base_dir), str(base_dir / "store")
    )


def test_restore_loads_valid_rows_and_reports_rejection_reasons(spark, restored):
    base_dir, overview_df = restored
    assert_store_has_valid_rows(Store(spark, str(base_dir / "store")), list(VALID_ROWS))
    assert {row["id"]: row["reason"] for row in read_rows(base_dir, "held_back")} == {
        **dict.fromkeys(["nameless", "K", "blank", "half", None], "invalid_value"),
        **dict.fromkeys(["B", "BC", "lost"], "unresolved_reference"),
        **dict.fromkeys(["L1", "L2"], "loop"),
    }
    assert_rows(
        overview_df.filter("table_name IN ('gas', 'population') OR id = 'Y'"),
        [
            ("gas", "CH4", "CH4", *[None] * 6, RELEASE_TIME),
            ("population", "s", None, None, "Z", 2020, 8e9, None, "a:facts", LOADED_AT),
            ("actor", "Y", "Region", "Z", *[None] * 4, "z:places", LOADED_AT),
        ],
    )


def loadable_ids(data_dir: str) -> set[tuple[str, str]]:
    """Return the (table, id) pairs of all insertable rows, iterating to a fixed point."""
    rows = {name: read_rows(data_dir, name) for name in VALID_ROWS}
    rows["gas"] = [
        dict(row, id=row["gas_id"], name=row["gas_id"]) for row in rows["gwp"]
    ]
    for name, column in SERIES_AMOUNT_COLUMNS.items():
        series_rows = (row for row in rows["annual_series"] if row["series"] == name)
        rows[name] = [row | {column: row["amount"]} for row in series_rows]
    loaded_keys, previous_count = set(), None

    def is_valid_field(table: Table, row: dict, field: Field) -> bool:
        value = row[field.name]
        if value in (None, "", "null"):
            return not field.required
        if field.references:
            foreign_key = field.references, value
            return foreign_key in loaded_keys or foreign_key == (table.name, row["id"])
        return (
            value.is_integer()
            if field.type == "bigint"
            else value in (field.listed or [value])
        )

    while previous_count != len(loaded_keys):
        previous_count = len(loaded_keys)
        for table in ALL_TABLES:
            for row in rows[table.name]:
                if all(is_valid_field(table, row, field) for field in table.fields):
                    loaded_keys.add((table.name, row["id"]))
    return loaded_keys


def test_restore_rejects_only_rows_unloadable_in_any_order(spark, odd_dir):
    restored_df = restore_store_from_packages(spark, odd_dir).select("table_name", "id")
    assert_rows(restored_df, loadable_ids(odd_dir))


def test_source_packages_round_trip(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", add_audit_timestamps(VALID_ROWS))
    store_dir = str(tmp_path / "store")
    export_source_packages(spark, data_dir, str(tmp_path))
    external_keys = read_keys(spark, data_dir, ["datasource", "sector"])
    rules = loader.LoadRules(
        restore.TABLES, multi_line=True, outside_keys=external_keys
    )
    loader.load_packages(spark, str(tmp_path / "packages"), store_dir, rules)
    assert_store_has_valid_rows(
        Store(spark, store_dir), ["actor", "emissions", "annual_series", "targets"]
    )


def test_restore_shuffles_only_one_hash_per_fact_row(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_rows = [
        (f"e{i}", "Y", 2020, "S", i / 7, "t", "a:facts") for i in range(20_000)
    ]
    data_dir = write_tables(
        tmp_path / "tables", add_audit_timestamps(VALID_ROWS | {"emissions": fact_rows})
    )
    with counting_costs(spark) as costs:
        overview_df = restore_store_from_packages(spark, data_dir)
    assert overview_df.filter("table_name = 'emissions'").count() == len(fact_rows)
    assert costs.shuffled_rows < 1.5 * len(fact_rows)


def test_diff_reports_changed_missing_and_duplicate_rows(spark, restored, tmp_path):
    base_dir, _ = restored
    validated = restore.validate_tables(
        restore.read_tables_as_strings(spark, str(base_dir / "tables"), RELEASE_TIME)
    )
    valid_store = Store(spark, str(base_dir / "store"))
    corrupted_store = Store(spark, str(tmp_path))
    tables = {table.name: valid_store.read(table.name) for table in ALL_TABLES}
    shifted_timestamp = expr("updated_at + INTERVAL 1 MICROSECOND")
    swapped_columns = {"version": col("url"), "url": col("version")}
    tables |= {
        "emissions": tables["emissions"].withColumn("updated_at", shifted_timestamp),
        "datasource": tables["datasource"].withColumns(swapped_columns),
        "actor": tables["actor"].filter("id != 'Y'"),
        "gdp": tables["gdp"].union(tables["gdp"]).union(tables["gdp"]),
    }
    for name, df in tables.items():
        corrupted_store.replace(name, df)
    expected = [
        ("emissions", "e", 1),
        ("emissions", "e", -1),
        ("actor", "Y", -1),
        ("gdp", "s", 2),
    ]
    expected += [("datasource", "z:places", 1), ("datasource", "z:places", -1)]
    diff_df = restore.diff_against_store(validated, corrupted_store)
    assert_rows(diff_df.selectExpr("table_name", "row[0] AS id", "surplus"), expected)
