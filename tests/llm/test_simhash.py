"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from carbonframe.llm import hamming_trie, queries, simhash
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_similar_pairs(
    hashes: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(hashes), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]


def connected_components(size: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = np.arange(size)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels.tolist()


def generate_clustered_hashes(rng: Random, count: int) -> list[int]:
    hashes = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))}
    while len(hashes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        hashes.add(rng.choice(sorted(hashes)) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(hashes)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_trie_search_finds_all_pairs_within_both_distance_limits(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "FRONTIER_PAIRS", 300)
    hashes = sorted({value >> 4 for value in generate_clustered_hashes(Random(9), 500)})
    pair_batches = hamming_trie.find_close_leaf_pairs(
        np.array(hashes, dtype=np.uint64), 4, distance
    )
    actual_pairs = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    upper_half_pairs = set(
        brute_force_similar_pairs([value >> 32 for value in hashes], distance // 2)
    )
    similar_pairs = set(brute_force_similar_pairs(hashes, distance))
    # Pairs with more differing bits in the upper half are found by the pass that swaps the halves.
    assert similar_pairs & upper_half_pairs <= set(actual_pairs) <= similar_pairs
    assert len(actual_pairs) == len(set(actual_pairs))


def test_splitting_large_nodes_preserves_connected_components(spark):
    hashes = generate_clustered_hashes(Random(10), 600)
    signed_hashes = np.array(hashes, dtype=np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, enumerate(signed_hashes), "id bigint, fingerprint bigint"
    )
    max_bucket_size = np.unique([value >> 56 for value in hashes], return_counts=True)[
        1
    ].max()
    edges = collect_rows(
        hamming_trie.find_spanning_edges(
            fingerprints_df, 3, max_task_leaves=int(max_bucket_size)
        )
    )
    assert connected_components(len(hashes), edges) == connected_components(
        len(hashes), brute_force_similar_pairs(hashes, 3)
    )


def test_components_match_brute_force(spark, tmp_path):
    rng = Random(11)
    words = corpora.generate_text(rng, 300).split()
    mutated_texts = []
    for _ in range(60):
        words[rng.randrange(len(words))] = corpora.generate_text(rng, 1)
        mutated_texts.append(" ".join(words))
    rows = [
        *corpora.edge_case_rows(),
        *zip(rng.sample(range(100, 200), 60), mutated_texts),
    ]
    hashes = [reference_simhash(text) for _, text in rows]
    labels = connected_components(len(rows), brute_force_similar_pairs(hashes, 3))
    assert len(set(labels)) < len(set(hashes)) - 20

    def get_min_doc_id(label: int) -> int | None:
        doc_ids = (
            doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(label))
        for (doc_id, _), value, label in zip(rows, hashes, labels)
    ]
    data_dir = corpora.write_folder(
        tmp_path, documents=corpora.create_documents_df(spark, rows)
    )
    assert_rows(queries.simhash_components(spark, data_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [(1, "a b c d"), (4, None), (6, "other"), (None, "nameless")]
    duplicate_rows = [(1, "a b c d"), (2, "A  B c d"), (5, " "), (6, "")]
    documents_df = corpora.create_documents_df(spark, expected_rows + duplicate_rows)
    deduplicated_df = simhash.keep_first_per_group(
        documents_df, simhash.find_near_duplicate_groups(documents_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df, collect_rows(corpora.create_documents_df(spark, expected_rows))
    )
