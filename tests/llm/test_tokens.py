"""Test chunk-cached tokenization against the reference tokenizer libraries."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carbonframe.llm import (
    batches,
    chunks,
    parcels,
    queries,
    sentence_pieces,
    vocabularies,
)
from tests.comparison import assert_rows
from tests.llm import corpora
from tests.odd_tables import read_rows

SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=str(vocabularies.resolve_tokenizer_path("piece_bpe_32k.model"))
)
WORD_TOKENIZER = Tokenizer.from_file(
    str(vocabularies.resolve_tokenizer_path("word_bpe_49k.json"))
)
BYTE_VOCABULARY = vocabularies.load_byte_bpe()

REFERENCE_ENCODERS = {
    "pieces": (vocabularies.load_piece_bpe(), SENTENCEPIECE_TOKENIZER.encode),
    "words": (
        vocabularies.load_word_bpe(),
        lambda t: WORD_TOKENIZER.encode(t, add_special_tokens=False).ids,
    ),
    "bytes": (BYTE_VOCABULARY, BYTE_VOCABULARY.encode),
}

FRAGMENTS = [
    *"aZé1.,'!<|> \n\r\t\x1c\x85\xa0\u2003\u0301▁😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize("name", REFERENCE_ENCODERS)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    arrivals=st.lists(
        st.lists(TEXT_STRATEGY, min_size=1, max_size=6), min_size=1, max_size=3
    )
)
def test_chunk_cache_matches_full_text_encoding(name, arrivals):
    vocabulary, reference_encode = REFERENCE_ENCODERS[name]
    cache = chunks.ChunkCache(vocabulary)
    for texts in arrivals:
        ids, offsets = cache.encode(pa.array(["skipped", *texts])[1:])
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*reference_encode(text), vocabulary.end_id] for text in texts
        ]
        assert cache.count(pa.array(texts)).tolist() == [
            len(text_ids) for text_ids in actual
        ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "MAX_TABLE_BYTES", 100)
    cache = chunks.ChunkCache(vocabularies.load_piece_bpe())
    for text in ("a b", "b c d e f g h", "h a i c"):
        assert cache.encode(pa.array([text]))[
            0
        ].tolist() == SENTENCEPIECE_TOKENIZER.encode(text, add_eos=True)


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "abc", "d" * 25, "", "ef", "ghijklmnop", "q"])
    assert batches.slice_by_bytes(texts, 10) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
        slice(6, 7),
    ]
    assert batches.slice_by_bytes(texts[:0]) == []


def test_digests_match_sentencepiece_library(spark, odd_corpus):
    def compute_digests(text: str | None) -> tuple:
        ids = SENTENCEPIECE_TOKENIZER.encode(text or "", add_eos=True)
        digest_inputs = " ".join(map(str, ids)), SENTENCEPIECE_TOKENIZER.decode(ids)
        return len(ids), *(
            sha256(value.encode()).hexdigest() for value in digest_inputs
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in corpora.edge_case_rows()
    ]
    assert_rows(queries.sentence_piece_digests(spark, odd_corpus), expected)


def test_encoding_round_trips_and_segments_each_distinct_word_once(spark, small_dir):
    segmented_count = spark.sparkContext.accumulator(0)

    class CountingBpe(vocabularies.SentencePieceBpe):
        def segment(self, words: list[str]) -> pa.LargeListArray:
            segmented_count.add(len(words))
            return super().segment(words)

    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    model = CountingBpe(vocabularies.resolve_tokenizer_path("piece_bpe_32k.model"))
    encoded_df = sentence_pieces.encode(
        corpora.create_documents_df(spark, rows).repartition(5), model
    )
    assert_rows(sentence_pieces.decode(encoded_df, model), rows)
    distinct_words = {
        word for _, text in rows for word in re.findall(" +[^ ]*", f" {text}")
    }
    assert segmented_count.value == len(distinct_words)


def test_empty_and_null_texts_encode_to_end_token_only(spark):
    documents_df = corpora.create_documents_df(spark, [(1, ""), (None, None)])
    model = vocabularies.load_piece_bpe()
    expected = [(1, [model.end_id]), (None, [model.end_id])]
    assert_rows(sentence_pieces.encode(documents_df, model), expected)


def test_array_serialization_round_trips():
    arrays = (
        np.array([-(2**63), 7]),
        np.zeros(0, "i4"),
        np.arange(-99, 99, dtype="i1")[::2],
    )
    deserialized = parcels.unpack(parcels.serialize_arrays(*arrays))
    assert [(array.dtype, list(array)) for array in deserialized] == [
        (array.dtype, list(array)) for array in arrays
    ]
