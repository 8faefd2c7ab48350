"""Tests for the shuffle, I/O and driver costs of reading CSV. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random
from threading import Barrier

import pytest
from py4j.java_gateway import JavaMember
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id, when

from carbonframe import workspace
from carbonframe.schemas import ACTOR, GAS
from carbonframe.sources import delimited, files, packages
from carbonframe.sources.parts import DataSets
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.costs import counting_costs

NUM_LINES = 50_000


def write_large_part(path: Path, *extra_lines: str) -> str:
    """Write a large CSV part file with a quoted field per record, inserting `extra_lines` partway."""
    body = [f'{i},"name, {i}"' for i in range(NUM_LINES)]
    path.write_text(
        "\n".join(["id,name", *body[:20_000], *extra_lines, *body[20_000:], ""])
    )
    return str(path)


def test_file_without_multiline_records_is_not_materialized_or_shuffled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200k")
    path = write_large_part(tmp_path / "list.csv", 'x,5" disk')
    with counting_costs(spark) as costs:
        assert (
            len(collect_rows(delimited.read_csv(spark, path, ordered=False)))
            == NUM_LINES + 1
        )
    assert costs.written_rows == 0 and costs.shuffled_rows < 10


def test_multiline_record_shuffles_few_rows_and_rescans_one_part(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200k")
    folder = tmp_path / "a b%20+é[1]"
    folder.mkdir()
    write_large_part(folder / "part 1%+é.csv", 'x,"one', "", 'three"')
    for part_no in range(2, 5):
        write_large_part(folder / f"part {part_no}.csv")
    with counting_costs(spark) as costs:
        rows = collect_rows(delimited.read_csv(spark, str(folder)).select("id", "name"))
    assert len(rows) == 4 * NUM_LINES + 1 and ("x", "one\n\nthree") in rows
    assert costs.shuffled_rows < 150 and costs.written_rows < 50
    # Every part is scanned twice, and the part with the multiline record twice more.
    assert costs.read_rows < 10.1 * NUM_LINES


def test_multiline_records_survive_partition_size_change(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    df = delimited.read_csv(
        spark, write_large_part(tmp_path / "list.csv", 'x,"one', "two", 'three"')
    )
    configure("spark.sql.files.maxPartitionBytes", "70k")
    names = [name for (name,) in collect_rows(df.orderBy("line_id").select("name"))]
    assert names.pop(20_000) == "one\ntwo\nthree"
    assert names == [f"name, {i}" for i in range(NUM_LINES)]


@pytest.mark.parametrize(
    "stray_quotes, max_broadcast", [(False, 0), (False, 10**6), (True, 10**6)]
)
def test_random_part_files_match_python_csv_reader(
    spark, tmp_path, configure, monkeypatch, stray_quotes, max_broadcast
):
    configure("spark.sql.files.maxPartitionBytes", "211")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast)
    rng, expected = Random(3), []

    def generate_field() -> str:
        size = rng.choice([1, 4, 90])
        text = "".join(rng.choices(["a,b", '""', "\n", "\r\n", ","], k=size))
        return rng.choice(["a", "b", f'"{text}"', '5" x' if stray_quotes else ""])

    for part_no in range(3):
        text = "a,b\n" + "".join(
            f"{generate_field()},{generate_field()}\n" for _ in range(40)
        )
        (tmp_path / f"{part_no}.csv").write_bytes(text.encode())
        expected += list(csv.reader(io.StringIO(text, newline="")))[1:]
    rows = delimited.read_csv(spark, str(tmp_path)).fillna("").collect()
    assert [
        [row.a, row.b] for row in sorted(rows, key=lambda row: row.line_id)
    ] == expected
    assert ["a", "b"] in expected


def test_part_with_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\na,b\n")
    with pytest.raises(SparkRuntimeException, match="differs in header"):
        delimited.read_csv(spark, str(tmp_path))


def test_files_in_folder_are_numbered_in_natural_sort_order(spark, tmp_path):
    names = [
        "a 9.csv",
        "a 10.csv/2/x",
        "a 10.csv/10/w",
        "a 10.csv/z",
        "a!.csv",
        "b.csv",
    ]
    for name in [*names, "notes.txt", "old/c.csv", "_hidden.csv", "a 10.csv/.x"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"{name}\n")
    (tmp_path / "a 1.csv").touch()
    df = delimited.read_headerless_csv(
        spark, DataSets([str(tmp_path)], ".csv"), ["name"]
    )
    actual = collect_rows(df.orderBy("file_no", "line_id").select("file_no", "name"))
    assert actual == list(zip([1, 2, 2, 2, 3, 4], names))


def test_py4j_calls_do_not_scale_with_part_count(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.openCostInBytes", "1k")
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )

    def count_py4j_calls(num_parts: int) -> int:
        folder = tmp_path / f"{num_parts}.csv"
        folder.mkdir()
        for part_no in range(num_parts):
            (folder / f"part-{part_no}.csv").write_text(f"id,name\n{part_no},Gas\n")
        calls_before = len(calls)
        records_df = packages.read_records(
            spark, [packages.TableFile("p", GAS, str(folder))], [GAS]
        )
        ordered_ids = collect_rows(
            records_df.orderBy("line_id").select(col("id").cast("int"))
        )
        assert ordered_ids == [(part_no,) for part_no in range(num_parts)]
        return len(calls) - calls_before

    assert count_py4j_calls(10) + 200 > count_py4j_calls(1000)


def test_packages_are_listed_concurrently_and_keep_manifest_order(
    spark, tmp_path, monkeypatch
):
    package_names = ["z", "a/nested", "m"]
    packages.write_manifest(spark, str(tmp_path), ["missing", *package_names])
    for folder in (
        tmp_path / name / "processed" for name in [*package_names, "unlisted"]
    ):
        folder.mkdir(parents=True)
        for name in ("actor.csv", "gas.csv", "notes.txt"):
            (folder / name).touch()
    barrier = Barrier(len(package_names) + 1, timeout=60)
    list_names = files.list_names

    def list_names_after_barrier(*args):
        barrier.wait()
        return list_names(*args)

    monkeypatch.setattr(files, "list_names", list_names_after_barrier)
    actual = [
        (file.folder, file.table)
        for file in packages.list_table_files(spark, str(tmp_path))
    ]
    assert actual == [
        (folder, table) for folder in package_names for table in (GAS, ACTOR)
    ]


def test_single_part_file_is_read_back_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "50k")
    name_col = when(col("id") % 1000 == 0, 'two\n"lines"').otherwise("one, line")
    df = spark.range(NUM_LINES, numPartitions=1).withColumn("name", name_col)
    delimited.write_csv(df, str(tmp_path / "out.csv"))
    actual_df = delimited.read_written_csv(spark, str(tmp_path / "out.csv"), df.schema)
    assert_rows(actual_df, collect_rows(df))
    assert (
        max(n for _, n in collect_rows(actual_df.groupBy(spark_partition_id()).count()))
        < NUM_LINES / 10
    )


@pytest.mark.parametrize("multi_line, expected", [(False, [3, 0]), (True, [2, 0])])
def test_count_records_respects_multi_line_option(
    spark, tmp_path, multi_line, expected
):
    (tmp_path / "a").write_text('id,name\nN2O,"Laughing\ngas"\n\nCH4,Methane\n')
    (tmp_path / "b").touch()
    table_files = [packages.TableFile(name, GAS, str(tmp_path / name)) for name in "ab"]
    assert packages.count_records(spark, table_files, multi_line) == expected


@pytest.mark.parametrize(
    "odd_name, passes", [("one line", 1), ("name", 3), ("two\nlines", 4)]
)
def test_write_and_read_scans_for_multiline_records_only_when_needed(
    spark, tmp_path, odd_name, passes
):
    rows = [(odd_name,), *[("plain",)] * 999]
    with counting_costs(spark) as costs:
        df = create_local_df(spark, rows, "name string")
        assert_rows(
            delimited.write_and_read_csv(df.coalesce(1), str(tmp_path / "out")), rows
        )
    assert costs.read_rows // len(rows) == passes


def test_reads_multiline_records_in_session_with_application_level_config(
    spark, tmp_path
):
    session = spark.newSession()
    path = tmp_path / "list.csv"
    # Mimic how SparkSession.builder applies config to an existing session.
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(tmp_path / "shared"))
    path.write_text('id,name\n1,"two\nlines"\n')
    assert_rows(
        delimited.read_csv(session, str(path), ordered=False), [("1", "two\nlines")]
    )
