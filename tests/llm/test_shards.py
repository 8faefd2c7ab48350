"""Test the keyed Feistel permutation and the round trip from documents to training shards."""

from __future__ import annotations

import zlib
from hashlib import blake2b
from itertools import groupby
from random import Random
from struct import pack, unpack

import numpy as np
import pytest

from carbonframe.llm import queries, shards, vocabularies
from carbonframe.llm.feistel import permute
from tests.comparison import assert_rows
from tests.costs import counting_costs
from tests.llm import corpora
from tests.odd_tables import read_rows

VOCABULARY = vocabularies.load_byte_bpe()
END_TOKEN_ID = VOCABULARY.end_id


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    indices = np.arange(size)
    slots = permute(indices, size, "key")
    assert sorted(slots) == list(indices)
    assert list(permute(slots, size, "key", inverse=True)) == list(indices)


def test_permutation_depends_on_key_and_supports_large_domains():
    indices = np.arange(5000)
    slots_a, slots_b = (permute(indices, len(indices), key) for key in ("a", "b"))
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    large_slots = permute(indices, 10**15, "a")
    assert 10**14 < large_slots.max() < 10**15
    assert list(permute(large_slots, 10**15, "a", inverse=True)) == list(indices)


def test_shards_round_trip_and_resume_from_any_slot(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "ids é"
    rows = corpora.edge_case_rows()
    documents_df = corpora.create_documents_df(spark, rows)
    index_rows = shards.write_shards(
        documents_df, VOCABULARY, str(output_dir), "key", 64, 50
    ).collect()
    sequences = np.array(list(shards.read_sequences(output_dir.as_uri())))

    assert sorted(row.slot for row in index_rows) == list(range(len(sequences)))
    for row in index_rows:
        stored_bytes = (output_dir / row.shard).read_bytes()[row.byte_offset :][:128]
        assert (stored_bytes, zlib.crc32(stored_bytes)) == (
            sequences[row.slot].tobytes(),
            row.crc32,
        )
    slots = permute(np.arange(len(sequences)), len(sequences), "key")
    assert [
        row.slot for row in sorted(index_rows, key=lambda row: row.sequence)
    ] == list(slots)
    assert {doc_id for row in index_rows for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in rows
    }

    token_stream = sequences[slots].ravel()[: sum(row.n_tokens for row in index_rows)]
    *encoded_docs, remainder = np.split(
        token_stream, np.flatnonzero(token_stream == VOCABULARY.end_id) + 1
    )
    texts = [VOCABULARY.decode(encoded_doc.tolist()) for encoded_doc in encoded_docs]
    assert (sorted(texts), len(remainder)) == (
        sorted(text or "" for _, text in rows),
        0,
    )
    assert texts[3:16] == [text or "" for _, text in rows[:13]]

    for slot in (1, 50, 123, len(sequences)):
        resumed = [
            ids.tolist() for ids in shards.read_sequences(output_dir.as_uri(), slot)
        ]
        assert resumed == sequences[slot:].tolist()
    with pytest.raises(FileExistsError):
        shards.write_shards(documents_df, VOCABULARY, str(output_dir))


def reference_feistel_permute(index: int, size: int, key: str) -> int:
    """Permute one index with a pure-Python Feistel network and cycle-walking."""
    half_modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, half_modulus)
        for subkey in unpack("<8Q", blake2b(key.encode()).digest()):
            mixed = (right + subkey) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % half_modulus
        if (index := right * half_modulus + left) < size:
            return index


def test_shard_bytes_match_sequential_writer(
    spark, small_dir, tmp_path, without_broadcasts
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    rows += rows[:3] * 40
    token_stream = [
        token
        for _, text in sorted(rows)
        for token in (*VOCABULARY.encode(text), END_TOKEN_ID)
    ]
    sequences = [
        token_stream[start : start + 2048]
        for start in range(0, len(token_stream), 2048)
    ]
    serialized = [
        pack("<2048H", *ids, *[END_TOKEN_ID] * (2048 - len(ids))) for ids in sequences
    ]
    slots = [
        reference_feistel_permute(i, len(sequences), "epoch-0")
        for i in range(len(sequences))
    ]

    data_dir = corpora.write_folder(
        tmp_path, documents=corpora.create_documents_df(spark, rows)
    )
    index_df = queries.training_shards(spark, data_dir, str(tmp_path / "out"))
    expected = zip(
        slots, range(len(slots)), map(len, sequences), map(zlib.crc32, serialized)
    )
    assert_rows(index_df.select("slot", "sequence", "n_tokens", "crc32"), expected)
    expected_bytes = b"".join(content for _, content in sorted(zip(slots, serialized)))
    assert (tmp_path / "out" / "shard-00000000.bin").read_bytes() == expected_bytes


def test_scans_documents_once_and_shuffles_token_ids_once(
    spark, tmp_path, without_broadcasts
):
    rng = Random(1)
    rows_read = spark.sparkContext.accumulator(0)
    rows = [(doc_id, corpora.generate_text(rng, 3000)) for doc_id in range(60)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = corpora.create_documents_df(spark, rows).select("doc_id", "text")
    with counting_costs(spark) as costs:
        instrumented_df = texts_df.mapInArrow(count_rows, texts_df.schema)
        shards.write_shards(
            instrumented_df, VOCABULARY, str(tmp_path), sequences_per_shard=20
        )
    assert rows_read.value == len(rows)
    assert costs.shuffled_bytes < sum(
        shard.stat().st_size for shard in tmp_path.glob("*.bin")
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("waves", [1, 3])
def test_output_is_independent_of_wave_count_and_run_size(
    spark, tmp_path, monkeypatch, waves
):
    monkeypatch.setattr(shards, "RUN_TOKENS", 7)
    rng = Random(2)
    rows = [
        (doc_id, corpora.generate_text(rng, rng.choice([0, 1, 3, 40])))
        for doc_id in range(30)
    ]
    rows += rows[10:20]
    token_stream = [
        (token, (row_index, doc_id))
        for row_index, (doc_id, text) in enumerate(sorted(rows))
        for token in (*VOCABULARY.encode(text), END_TOKEN_ID)
    ]
    sequences = [
        list(zip(*token_stream[start : start + 16]))
        for start in range(0, len(token_stream), 16)
    ]
    expected = sorted(
        (
            reference_feistel_permute(i, len(sequences), "key"),
            [*ids, *[END_TOKEN_ID] * (16 - len(ids))],
            [doc_id for (_, doc_id), _ in groupby(doc_keys)],
        )
        for i, (ids, doc_keys) in enumerate(sequences)
    )

    documents_df = corpora.create_documents_df(spark, rows)
    index_df = shards.write_shards(
        documents_df, VOCABULARY, str(tmp_path), "key", 16, 5, waves
    )
    written = zip(
        sorted(index_df.collect()),
        shards.read_sequences(tmp_path.as_uri()),
        strict=True,
    )
    assert [(row.slot, ids.tolist(), row.doc_ids) for row, ids in written] == expected


def test_empty_corpus_writes_manifest_without_shards(spark, empty_corpus, tmp_path):
    assert queries.training_shards(spark, empty_corpus, str(tmp_path)).isEmpty()
    assert (
        list(shards.read_sequences(tmp_path.as_uri()))
        == list(tmp_path.glob("*.bin"))
        == []
    )
