"""Test the filter audit against a brute-force run of every filter order on every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import array_contains, lit, when

from carbonframe import equivalent_sql
from carbonframe.llm import filter_audit, queries
from carbonframe.llm.filter_audit import DocumentFilter
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import corpora


def failed_filters(doc_id: int, text: str, texts: dict[int, str]) -> set[str]:
    words = re.findall(r"[^ \t-\r]+", text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(other_id < doc_id and texts[other_id] == text for other_id in texts),
    }
    return {name for name, fails in conditions.items() if fails}


def reference_filter_audit(
    rows: list[tuple], good_ids: set[int], toxic_ids: set[int]
) -> list[tuple]:
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    failures = {
        doc_id: failed_filters(doc_id, text, texts) for doc_id, text in texts.items()
    }
    report, removal_counts = [], Counter()
    for partition in {source or "" for *_, source in rows}:
        partition_ids = {
            doc_id for doc_id, _, source in rows if (source or "") == partition
        }
        for order in map("".join, permutations("ABCDE")):
            remaining = partition_ids
            for step, name in enumerate(order, start=1):
                failing = {
                    doc_id for doc_id in partition_ids if name in failures[doc_id]
                }
                exclusive = {doc_id for doc_id in failing if len(failures[doc_id]) == 1}
                removed = remaining & failing
                remaining = remaining - failing
                groups = (
                    remaining,
                    removed,
                    failing - removed,
                    exclusive,
                    removed & good_ids,
                    removed & toxic_ids,
                )
                report.append((partition, order, step, *map(len, groups), name))
                removal_counts[partition, name] += len(removed)
    return [
        (partition, *rest, removal_counts[partition, name], name)
        for partition, *rest, name in report
    ]


def test_counts_match_brute_force_over_all_filter_orders(spark):
    random = Random(21)

    def random_text() -> str:
        words = corpora.generate_text(random, random.choice([20, 90, 400])) + " "
        body = words * random.choice([1, 1, 3])
        return random.choice([str, str, str.title])(body) + random.choice(
            ["", "", "50%"]
        )

    unique_words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        " ".join(unique_words),
        "\x0b".join(unique_words[1:]),
        " ".join(unique_words[:100] * 2),
    ]
    boundary_texts += ["A" + "😀" * 49, "A" + "é" * 48, "a a a a", "É", "", None]
    texts = [*boundary_texts, *(random_text() for _ in range(80))]
    texts += random.choices(texts, k=40) + [texts[20]] * 60
    ids = random.sample(range(-500, 500), len(texts))
    rows = [
        (doc_id, text, random.choice(["web", "web", "", None]))
        for doc_id, text in zip(ids, texts)
    ]
    good_ids, toxic_ids = set(ids[::2]), set(ids[::3])
    label_rows = [
        (doc_id, int(doc_id in good_ids), 1 if doc_id in toxic_ids else None)
        for doc_id in good_ids | toxic_ids
    ]

    documents = create_local_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    name_collision_df = documents.withColumns(
        dict.fromkeys(["part", "mask", "words", "quality"], lit(1))
    )
    actual = filter_audit.audit_filters(
        name_collision_df, corpora.create_labels_df(spark, label_rows * 2)
    )
    assert_rows(actual, reference_filter_audit(rows, good_ids, toxic_ids))


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_query_matches_equivalent_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = equivalent_sql.load("filter_interactions")
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir), data_dir, statement
    )


def test_audits_custom_filters_without_labels(spark):
    rows = [(0, "x"), (2, "x y"), (2, "x y"), (4, "y"), (6, "neither"), (8, None)]
    filters = [
        DocumentFilter("x", lambda text, _: when(text.contains("x"), True)),
        DocumentFilter("y", lambda _, words: array_contains(words, "y")),
    ]
    documents = corpora.create_documents_df(spark, rows)
    labels = corpora.create_labels_df(spark, [])
    expected = [
        ("en", "xy", 1, 3, 3, 0, 1, 0, 0, 4, "x"),
        ("en", "xy", 2, 2, 1, 2, 1, 0, 0, 4, "y"),
        ("en", "yx", 1, 3, 3, 0, 1, 0, 0, 4, "y"),
        ("en", "yx", 2, 2, 1, 2, 1, 0, 0, 4, "x"),
    ]
    assert_rows(
        filter_audit.audit_filters(documents, labels, filters, part="lang"), expected
    )


@pytest.mark.parametrize("names", ["", "aa", "abcdefg"])
def test_rejects_invalid_filter_count_or_duplicate_names(spark, names):
    tables = corpora.create_documents_df(spark, []), corpora.create_labels_df(spark, [])
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit_filters(*tables, [DocumentFilter(name) for name in names])
