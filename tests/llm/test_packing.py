"""Test best-two-fit against a sequential packer, and token chunks against `tokenizers`."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from carbonframe.llm import packing, queries, vocabularies
from tests.comparison import assert_rows, collect_rows
from tests.llm import corpora

TOKENIZER = Tokenizer.from_file(
    str(vocabularies.resolve_tokenizer_path("word_bpe_49k.json"))
)


def token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def reference_pack(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                unpacked.remove(length)
        sequences.append(sorted(sequence))
    return sequences


def pack_by_histogram(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = packing.best_two_fit(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    sizes = np.arange(capacity + 1)
    return [
        np.repeat(sizes, pattern).tolist()
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def validate_and_group_sequences(rows: list[tuple], capacity: int) -> list[list[int]]:
    """Check that (sequence, offset, length) rows are contiguous and fit; group lengths by sequence."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(rows):
        assert offset == sum(sequences[sequence]) <= capacity - length
        sequences[sequence].append(length)
    return [sorted(lengths) for lengths in sequences.values()]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9)))
def test_histogram_packing_matches_sequential_packing(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert pack_by_histogram(lengths, 24) == reference_pack(lengths, 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_by_histogram([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_pattern_count_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(10**8, 10**9, 257)
    counts[0] = 0
    patterns = list(packing.best_two_fit(counts))
    assert len(patterns) < 3 * 256
    assert (sum(pattern * repeats for pattern, repeats in patterns) == counts).all()


def test_chunks_match_reference_tokenizer_and_pack_contiguously(spark, odd_corpus):
    expected = []
    for doc_id, text in corpora.edge_case_rows():
        ids = np.array(token_ids(text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    rows = collect_rows(queries.packed_pieces(spark, odd_corpus))
    assert_rows([row[:5] for row in rows], expected)
    sequences = validate_and_group_sequences([(*row[5:], row[3]) for row in rows], 2048)
    assert sequences == reference_pack([row[3] for row in expected], 2048)


def test_assembled_sequences_contain_every_document(spark):
    random = Random(7)
    texts = [corpora.generate_text(random, random.randrange(9)) for _ in range(100)] + [
        "a common one"
    ] * 50
    documents = corpora.create_documents_df(spark, enumerate(texts))
    packed_df = packing.pack_documents(
        documents, vocabularies.load_word_bpe(), 64, with_ids=True
    )
    actual = {}
    for _, ids, doc_ids, lengths in collect_rows(packing.assemble_sequences(packed_df)):
        assert sum(lengths) <= 64
        chunks = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual |= {doc_id: chunk.tolist() for doc_id, chunk in zip(doc_ids, chunks)}
    assert actual == {doc_id: token_ids(text) for doc_id, text in enumerate(texts)}


def test_last_pipeline_stage_preserves_every_token(spark, odd_corpus):
    documents = corpora.create_documents_df(spark, corpora.edge_case_rows())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents, odd_corpus)
    expected = []
    for doc_id, text in corpora.edge_case_rows():
        ids = np.array(token_ids(text), "<u4")
        expected += [
            (doc_id, start, ids[start : start + 2048].tobytes())
            for start in range(0, len(ids), 2048)
        ]
    assert_rows(packed_df.select("doc_id", "start", "ids"), expected)
    assert_rows(
        packed_df.drop("ids"), collect_rows(queries.packed_pieces(spark, odd_corpus))
    )
