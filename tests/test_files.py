"""Tests for CSV datasets, the table store and the shared workspace. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timezone
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from carbonframe import workspace
from carbonframe.sources import delimited, files, lines
from carbonframe.sources.parts import DataSets
from carbonframe.sources.store import Store
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.odd_tables import EDGE_CASE_NAMES


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rng = Random(1)
    random_strings = [
        "".join(rng.choices('a,"\\\r\n\t #\0', k=rng.randrange(6))) for _ in range(400)
    ]
    timestamp = datetime(2024, 4, 6, 14, 30, 0, 1, tzinfo=timezone.utc)
    numbers = [math.nan, math.inf, -math.inf, 0.1, 5e-324, None]
    rows = [
        (text, rng.choice(numbers), timestamp, text)
        for text in [*EDGE_CASE_NAMES, *random_strings, None]
    ]
    df = create_local_df(
        spark, rows, "first string, number double, time timestamp, last string"
    )
    path = str(tmp_path / "out.csv")
    delimited.write_csv(df, path)
    assert_rows(delimited.read_written_csv(spark, path, df.schema), rows)
    expected_strings = [(row[0], row[-1]) for row in rows]
    assert_rows(
        delimited.read_csv(spark, path).select("first", "last"), expected_strings
    )


def test_reads_header_with_bom_hash_prefix_and_crlf(spark, tmp_path):
    path = tmp_path / "list [2024].csv"
    path.write_bytes(
        '#code,old\r\nNA,"a, ""b""\nc"\r\n#x,\r\nnull, é \r\n'.encode("utf-8-sig")
    )
    df = delimited.read_csv(spark, str(path), {"old": "new"}).orderBy("line_id")
    expected = [("NA", 'a, "b"\nc'), ("#x", None), ("null", " é ")]
    assert collect_rows(df.select("code", "new")) == expected


@pytest.mark.parametrize("block_bytes", ["128m", "97"])
def test_records_are_independent_of_split_size(spark, tmp_path, configure, block_bytes):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rng, random_csv = Random(2), io.StringIO()
    field_sizes = (
        [rng.choice([0, 1, 5, 5, 5, 5, 5, 150]) for _ in range(4)] for _ in range(25)
    )
    for row_sizes in field_sizes:
        csv.writer(random_csv).writerow(
            "".join(rng.choices('é,"\r\n', k=size)) for size in row_sizes
        )
    texts = [
        "a,b,c\r\nd,e,f\ng,h,i\r\n",
        "a,b\n   \n\nc,d",
        'a,5" x,"l1\nl2",6" y\nb,7" z\n',
        '"one\r\ntwo",b\nc,d\n',
        random_csv.getvalue(),
    ]
    paths = [tmp_path / f"{i}.csv" for i in range(len(texts))]
    expected = []
    for file_no, (path, text) in enumerate(zip(paths, texts), start=1):
        path.write_bytes(text.encode("latin-1"))
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (file_no, *record, *[""] * (4 - len(record))) for record in records
        ]
    df = delimited.read_headerless_csv(
        spark, list(map(str, paths)), "abcd", delimited.LATIN_1
    )
    assert (
        collect_rows(df.orderBy("file_no", "line_id").drop("line_id").fillna(""))
        == expected
    )


def test_file_with_multiline_records_is_splittable(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "large.csv").write_text('1,"two\nlines"\n' * 500)
    records_df = lines.scan_records(spark, DataSets.of(str(tmp_path / "large.csv")))
    counts_per_block = [
        count for _, count in collect_rows(records_df.groupBy("_block").count())
    ]
    assert sum(counts_per_block) == 500 and max(counts_per_block) < 100


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('a,b\n1,"x\n2,y\n', "never closed"),
        ("a,b\n1,2,3\n", "over 2"),
        ("a,b\r1,2\r", "by CR"),
    ],
)
def test_malformed_files_raise_instead_of_dropping_records(
    spark, tmp_path, text, complaint
):
    (tmp_path / "list.csv").write_bytes(text.encode())
    with pytest.raises(SparkRuntimeException, match=complaint):
        delimited.read_csv(spark, str(tmp_path / "list.csv")).collect()


def test_store_exposes_only_committed_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("numbers", spark.range(2))
    assert "numbers" not in Store(spark, store.path)
    store.notes["step"] = 1
    store.commit()

    crashed_store = Store(spark, store.path)
    crashed_store.replace("numbers", spark.range(50, 60))
    resumed_store = Store(spark, store.path)
    resumed_store.append("numbers", spark.range(2, 3))
    resumed_store.commit()

    assert_rows(Store(spark, store.path).read("numbers"), [(0,), (1,), (2,)])
    assert resumed_store.notes == {"step": 1}
    assert resumed_store.read("emissions").isEmpty()
    with pytest.raises(FileExistsError):
        crashed_store.commit()


def test_materialize_writes_to_checkpoint_dir(spark):
    first_file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in first_file


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (11, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, configure, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(100).join(
        workspace.broadcast_if_small(spark.range(rows)), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_only_materialized_tables_can_be_released(spark):
    materialized_df = workspace.materialize(spark.range(3))
    first_file, *_ = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        workspace.release(spark.read.parquet(first_file))
    workspace.release(materialized_df)
    assert not files.exists(spark, first_file)
