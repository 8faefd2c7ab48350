"""Tests that fill-in-middle output matches a Python reference and round-trips exactly."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from carbonframe import equivalent_sql
from carbonframe.llm import fill_in_middle, queries
from carbonframe.llm.fill_in_middle import (
    CODE_POINT_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    Sentinels,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.llm import corpora

SPLITTERS = {
    CODE_POINT_PATTERN: list,
    WORD_PATTERN: re.compile(r"(?<=\s)(?=\S)", re.ASCII).split,
    LINE_PATTERN: re.compile(r"(?<=\n)").split,
}


def reference_fill_in_middle(doc_id: int | None, text: str, unit: str) -> tuple:
    units = list(filter(None, SPLITTERS[unit](text)))
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", text, None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}"
    if hash_values[3] % 100 < 20:
        fim_format = "spm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), fim_format, output, len(prefix), len(middle), text


def awkward_rows() -> list[corpora.Row]:
    rng = Random(22)
    fragments = [*"<>PSM$1\\ \n\r \x85😀é", "<P", "S>", "é", "$2", "<M>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    long_rows = [(doc_id, "😀 a\r\n" * 300_000) for doc_id in (90, 91)]
    return [*corpora.edge_case_rows(), *long_rows, *enumerate(texts, start=100)]


@pytest.mark.parametrize("unit", SPLITTERS, ids=["code points", "words", "lines"])
def test_output_matches_reference_and_round_trips(spark, unit):
    rows = awkward_rows()
    documents = corpora.create_documents_df(spark, rows).selectExpr(
        "*", "0 AS n", "0 AS form", "0 AS output"
    )
    actual = fill_in_middle.transform_documents(documents, unit)
    expected = [
        reference_fill_in_middle(doc_id, text or "", unit) for doc_id, text in rows
    ]
    assert_rows(actual.withColumn("restored", fill_in_middle.restore_text()), expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_query_matches_equivalent_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = queries.fill_in_middle_digests(spark, data_dir)
    assert_matches_sql(actual, data_dir, equivalent_sql.load("fill_in_middle_digests"))


def test_treats_regex_metacharacters_in_sentinels_as_literals(spark):
    sentinels = Sentinels("1$[", "2\\]", "3.*")
    documents = corpora.create_documents_df(
        spark, [(doc_id, "some $1 text") for doc_id in range(30)]
    )
    actual = fill_in_middle.transform_documents(
        documents, CODE_POINT_PATTERN, 7, 100, 100, sentinels
    )
    round_trip_df = actual.select("output", fill_in_middle.restore_text(sentinels))
    for output, restored in collect_rows(round_trip_df):
        suffix, prefix, middle = re.fullmatch(
            r"3\.\*(.*)1\$\[(.*)2\\\](.*)", output
        ).groups()
        assert prefix + middle + suffix == restored == "some $1 text"


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("||", "x", "y")]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
