"""Tests for exact deduplication, compared against grouping by full text."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from carbonframe import equivalent_sql
from carbonframe.llm import exact_dedup, queries
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.llm import corpora

SQL = equivalent_sql.load("exact_duplicates")


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
def test_query_matches_equivalent_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(queries.exact_duplicates(spark, data_dir), data_dir, SQL)


def test_finds_duplicates_when_equal_blocks_span_range_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    # With two letters and two-byte blocks, texts are prefixes and permutations of each other.
    texts = ["".join(rng.choices("aaaAb", k=rng.randrange(11))) for _ in range(600)]
    documents = corpora.create_documents_df(
        spark, enumerate([*texts, "aé", "aè", "aÉ"])
    )
    data_dir = corpora.write_folder(tmp_path, documents=documents)
    assert_matches_sql(
        exact_dedup.exact_duplicates(documents, block_bytes=2), data_dir, SQL
    )


def test_skewed_text_spans_range_partitions_but_forms_one_group(spark):
    rng = Random(2)
    texts = [corpora.generate_text(rng, rng.choice([1, 9, 400])) for _ in range(300)]
    texts += (
        [text.upper() for text in texts[:100]] + ["The same again"] * 900 + [None, ""]
    )
    documents = corpora.create_documents_df(spark, enumerate(texts))
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(normalized_text).hexdigest(),
        )
        for normalized_text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows(exact_dedup.exact_duplicates(documents), expected)

    range_index = exact_dedup._range_index(
        exact_dedup._sample_range_bounds(documents, 1024)
    )
    range_sizes = dict(
        collect_rows(
            exact_dedup._split_into_blocks(documents, 1024).groupBy(range_index).count()
        )
    )
    assert len(range_sizes) == 8 and max(range_sizes.values()) < 450
