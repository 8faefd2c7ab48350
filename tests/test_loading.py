"""Tests that compare package loading with row-by-row inserts. All packages are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from carbonframe.plans.defaults import RELEASE_TIME
from carbonframe.plans.loading import loader, queries, reports, upsert
from carbonframe.plans.loading.keys import REFERENCED_TABLES, read_keys
from carbonframe.plans.loading.loader import LoadRules
from carbonframe.schemas import ACTOR, ALL_TABLES, EMISSIONS, GAS
from carbonframe.sources import packages
from carbonframe.sources.store import Store
from carbonframe.sources.tables import create_local_df, read_table
from tests import brute_force, odd_tables
from tests.comparison import assert_rows, collect_rows


def write_packages(
    root: Path, files: dict[tuple[str, str], list[str]], newline: str = "\n"
) -> str:
    for (folder, name), lines in files.items():
        path = root / folder / "processed" / name if folder else root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + newline for line in lines).encode())
    return str(root)


def to_package_files(
    files: dict[tuple[str, str], list[str]],
) -> list[brute_force.PackageFile]:
    columns = ("line_id", "folder", "file_name", "line_text")
    lines = odd_tables.package_lines(files)
    return brute_force.parse_package_files(dict(zip(columns, line)) for line in lines)


@pytest.fixture
def files() -> dict[tuple[str, str], list[str]]:
    return odd_tables.generate_packages(Random(5))


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, files
):
    folders = write_packages(tmp_path / "data", files), str(tmp_path / "store")
    rules = LoadRules(keep_going=True)
    loader.load_packages(spark, *folders, rules, max_files=3)
    statuses = Counter(
        row.status for row in reports.build_load_report(spark, *folders).collect()
    )
    assert statuses == {"loaded": 3, "not_reached": len(to_package_files(files)) - 3}

    def fail_commit(store: Store) -> None:
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Store, "commit", fail_commit)
        loader.load_packages(spark, *folders, rules, max_files=2)
    loader.load_packages(spark, *folders, rules, files_per_commit=14)
    assert loader.load_packages(spark, *folders, rules) == []

    invalid_counts = brute_force.load_file_by_file(to_package_files(files))
    expected = [
        (file.folder, file.table.name, len(file.records))
        + (("rejected", 0) if num_invalid else ("loaded", len(file.records)))
        for file, num_invalid in zip(to_package_files(files), invalid_counts)
    ]
    assert_rows(reports.build_load_report(spark, *folders), expected)


def test_rejections_cascade_across_many_small_files(spark, tmp_path):
    rng = Random(8)
    files = {("", "manifest.txt"): [f"p{i}" for i in range(60)]}
    for folder in files["", "manifest.txt"]:
        parents = [rng.choice(["", rng.randrange(30)]) for _ in range(2)]
        lines = [f"{rng.randrange(30)},Name,city,{parent}" for parent in parents]
        files[folder, "actor.csv"] = ["id,name,type,is_part_of", *lines]
    folders = write_packages(tmp_path / "data", files), str(tmp_path / "store")

    log = loader.load_packages(spark, *folders, LoadRules([ACTOR], keep_going=True))
    expected = [
        num_invalid > 0
        for num_invalid in brute_force.load_file_by_file(to_package_files(files))
    ]
    assert [entry.status == "rejected" for entry in log] == expected


def test_files_are_appended_to_an_existing_table(spark, tmp_path, odd_dir, files):
    files["resent", "emissions.csv"] = [
        files["facts", "emissions.csv"][0],
        "e2,XA,1,S1,1,t,a:one",
    ]
    files["", "manifest.txt"].append("resent")
    loader.append_files(
        write_packages(tmp_path / "data", files),
        str(tmp_path / "store"),
        EMISSIONS,
        read_table(spark, odd_dir, "emissions"),
        read_keys(spark, odd_dir, REFERENCED_TABLES),
    )

    table_names = ("emissions", *REFERENCED_TABLES)
    existing_ids = {
        name: {row["id"] for row in odd_tables.read_rows(odd_dir, name)}
        for name in table_names
    }
    row_count = len(existing_ids["emissions"])
    expected = []
    emissions_files = [
        file for file in to_package_files(files) if file.table == EMISSIONS
    ]
    for file, num_invalid in zip(
        emissions_files, brute_force.load_file_by_file(emissions_files, existing_ids)
    ):
        row_count += 0 if num_invalid else len(file.records)
        status = "rejected" if num_invalid else "appended"
        expected.append(
            (file.folder, len(file.records), num_invalid, status, row_count)
        )
    assert_rows(
        reports.build_growth_report(Store(spark, str(tmp_path / "store")), EMISSIONS),
        expected,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_quarantine_matches_row_by_row_inserts(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    lines = odd_tables.read_rows(data_dir, "package_lines")
    expected = brute_force.load_record_by_record(brute_force.parse_package_files(lines))
    assert_rows(queries.load_with_quarantine(spark, data_dir, str(tmp_path)), expected)

    store = Store(spark, str(tmp_path))
    expected_counts = Counter(
        table for _, table, _, outcome in expected if outcome == "stored"
    )
    assert (
        Counter({table.name: store.read(table.name).count() for table in ALL_TABLES})
        == expected_counts
    )
    text_by_line_id = {line["line_id"]: line["line_text"] for line in lines}
    assert_rows(
        store.read("quarantine").select("line_text", "reason"),
        [
            (text_by_line_id[line_id], outcome)
            for line_id, _, _, outcome in expected
            if outcome != "stored"
        ],
    )


def test_upsert_preserves_existing_values_and_is_idempotent(spark, tmp_path):
    lines = [
        "id,name,type",
        "A,Renamed,city",
        "N,Bad,City",
        "N,New,city",
        "N,Later,city",
    ]
    root = write_packages(
        tmp_path, {("", "manifest.txt"): ["p"], ("p", "actor.csv"): lines}
    )
    loaded_at = odd_tables.LOADED_AT
    rows = [
        (actor_id, "Old", None, "adm1", None, None, loaded_at, loaded_at)
        for actor_id in "AB"
    ]
    store = Store(spark, str(tmp_path / "store"))
    existing_df = create_local_df(spark, rows, ACTOR.ddl)

    merged_df = upsert.upsert_files(root, store, ACTOR, RELEASE_TIME, existing_df)
    assert_rows(
        merged_df.select("id", "name", "created_at", "updated_at", "action"),
        [
            ("A", "Old", loaded_at, RELEASE_TIME, "touched"),
            ("B", "Old", loaded_at, loaded_at, "unchanged"),
            ("N", "New", RELEASE_TIME, RELEASE_TIME, "inserted"),
        ],
    )
    assert_rows(store.read("actor_skipped").select("line_id", "reason"), [(3, "value")])
    rerun_df = upsert.upsert_files(root, Store(spark, store.path), ACTOR, RELEASE_TIME)
    assert_rows(rerun_df.drop("action"), collect_rows(merged_df.drop("action")))


def test_dataframe_append_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def append_rows(*rows: tuple, schema: str = "name string, id string") -> str:
        return loader.validate_and_append(
            store, GAS, create_local_df(spark, rows, schema), "p"
        ).status

    assert append_rows(("Methane", "CH4")) == "loaded"
    assert append_rows(("Fine", "SF6"), ("null", "N2O")) == "rejected"
    with pytest.raises(ValueError, match="no column colour"):
        append_rows(("blue", "O3"), schema="colour string, id string")
    assert_rows(Store(spark, store.path).read("gas").select("id"), [("CH4",)])


def test_line_numbers_continue_across_splits_and_part_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    folder = tmp_path / "a b" / "processed" / "gas.csv"
    folder.mkdir(parents=True)
    (tmp_path / "manifest.txt").write_text("a b\r\n")

    def build_part(line_ids: range) -> bytes:
        return "".join(
            ["id,name\n", *(f"{line_id},Gas\n" for line_id in line_ids)]
        ).encode()

    (folder / "part-9.csv").write_bytes(build_part(range(2, 400)))
    (folder / "part-10.csv.gz").write_bytes(gzip.compress(build_part(range(401, 500))))
    records_df = packages.read_records(
        spark, packages.list_table_files(spark, str(tmp_path)), [GAS]
    )
    expected = [(line_id, str(line_id)) for line_id in range(2, 500) if line_id != 400]
    assert_rows(records_df.select("line_id", "id"), expected)

    (folder / "part-11.csv").write_text("name,id\nGas,500\n")
    with pytest.raises(SparkRuntimeException, match="a b/gas.csv differ"):
        packages.read_records(
            spark, packages.list_table_files(spark, str(tmp_path)), [GAS]
        )


def test_loads_multiline_records_when_enabled(spark, tmp_path):
    files = {
        ("", "manifest.txt"): ["sound", "long"],
        ("sound", "gas.csv"): ["name,id", '"Laughing', 'gas",N2O', "", "Methane,CH4"],
        ("long", "gas.csv"): ["id,name", "O3,Ozone,surplus"],
    }
    folders = write_packages(tmp_path / "data", files), str(tmp_path / "store")
    log = loader.load_packages(spark, *folders, LoadRules([GAS], multi_line=True))
    assert [entry.status for entry in log] == ["loaded", "rejected"]
    stored_df = Store(spark, folders[1]).read("gas").select("id", "name")
    assert_rows(stored_df, [("N2O", "Laughing\ngas"), ("CH4", "Methane")])


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_empty_extra_fields_and_ignores_bom(spark, tmp_path, multi_line):
    bodies = {
        "gap": ["A,a,,x"],
        "end": ["A,a,"],
        "torn": ['B,"b', 'C,c"'],
        "marked": ["A,a"],
    }
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        (folder, "gas.csv"): [f"{bom}id,name", *body] for folder, body in bodies.items()
    }
    data_dir = write_packages(
        tmp_path / "data", {("", "manifest.txt"): list(bodies), **files}
    )
    rules = LoadRules([GAS], keep_going=True, multi_line=multi_line)
    log = loader.load_packages(spark, data_dir, str(tmp_path / "store"), rules)
    assert [entry.status == "loaded" for entry in log] == [
        False,
        False,
        multi_line,
        True,
    ]
