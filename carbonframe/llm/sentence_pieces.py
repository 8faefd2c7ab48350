"""SentencePiece encoding and decoding. Encoding uses a corpus-wide table of distinct words.

Pieces never cross a word-start marker, so a word has the same token ids in any context. Each batch
of texts is dictionary-encoded into its distinct words and a layout that maps positions to words.
The word table is hash-partitioned across tasks. A batch's words are shuffled to their buckets, each
is tokenized once for the whole corpus, and the token ids are shuffled back and joined to the layout.
A word is shuffled once per batch regardless of its frequency, and nothing is broadcast or collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from carbonframe.llm.batches import SLICE_BYTES, split_batches, lengths_to_offsets
from carbonframe.llm.chunks import ChunkCache, concat_with_end_ids, split_chunks
from carbonframe.llm.columns import text_or_empty
from carbonframe.llm.parcels import serialize_arrays, unpack
from carbonframe.llm.vocabularies import SentencePieceBpe

# Larger batches deduplicate more words before the shuffle but use more memory.
BATCH_BYTES = 2 * SLICE_BYTES

# ``parcel`` is a serialized payload: a batch's words or token ids for one bucket, or its layout.
_PAYLOAD_SCHEMA = "batch string, bucket bigint, parcel binary"
_LAYOUT_BUCKET = -1

Batches = Iterable[pa.RecordBatch]


def encode(
    documents: DataFrame, model: SentencePieceBpe, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``: the model's exact output plus the end id.

    The word table has one bucket per shuffle partition, and each task holds one bucket's distinct
    words. ``round_trip`` adds a ``decoded`` column with the text decoded from the ids.

    Texts are encoded in full; null or empty text yields only the end id. Produces one output row
    per input row, including null and duplicate ids. Other columns are ignored. Empty input returns
    an empty result.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    # Words and layouts come from two scans, which is cheaper than persisting them. Sorting ensures
    # that both scans produce the same batches, even when a task is retried.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    layouts_df, words_df = (
        sorted_df.mapInArrow(
            partial(
                _partition_words, model=model, buckets=buckets, parcels_of=payload_fn
            ),
            _PAYLOAD_SCHEMA,
        )
        for payload_fn in (_WordBatch.layout, _WordBatch.words_by_bucket)
    )
    tokenized_df = words_df.repartitionById(
        buckets, col("bucket").cast("int")
    ).mapInArrow(partial(_tokenize_bucket, model=model), _PAYLOAD_SCHEMA)

    def join_token_ids(layout: pa.Table, tokenized_words: pa.Table) -> pa.Table:
        if len(layout) != 1:
            raise ValueError("The documents changed while they were encoded.")
        payloads = (
            layout["parcel"].to_pylist()
            + tokenized_words.sort_by("bucket")["parcel"].to_pylist()
        )
        doc_ids, token_ids = _join_by_position(payloads, model.end_id)
        decoded = {"decoded": _decode_ids(token_ids, model)} if round_trip else {}
        pa.default_memory_pool().release_unused()
        return pa.table({"doc_id": doc_ids, "ids": token_ids, **decoded})

    cogrouped = layouts_df.groupBy("batch").cogroup(tokenized_df.groupBy("batch"))
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return cogrouped.applyInArrow(join_token_ids, schema)


def decode(encoded_df: DataFrame, model: SentencePieceBpe) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null or empty ``ids`` yield empty text."""

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", _decode_ids(batch["ids"], model)
            )

    token_ids = coalesce(array_compact("ids"), array()).alias("ids")
    tokens_df = encoded_df.select(col("doc_id").cast("bigint"), token_ids)
    return tokens_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class _WordBatch:
    """A dictionary-encoded batch of texts: distinct words, their hash buckets and their positions."""

    def __init__(
        self, rows: pa.RecordBatch, model: SentencePieceBpe, buckets: int
    ) -> None:
        chunks, self._first_words = split_chunks(rows["text"], model)
        self._doc_ids = rows["doc_id"]
        self._coded = chunks.dictionary_encode()
        self._words = self._coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self._homes = np.fromiter(map(zlib.crc32, self._words), np.uint32) % buckets
        self.digest = sha256(b"\xff".join(self._words)).hexdigest()

    def layout(self) -> Iterator[tuple[int, bytes]]:
        doc_id_arrays = self._doc_ids.fill_null(0), self._doc_ids.is_null().cast(
            pa.int8()
        )
        arrays = *doc_id_arrays, self._first_words, self._coded.indices, self._homes
        yield _LAYOUT_BUCKET, serialize_arrays(*map(np.asarray, arrays))

    def words_by_bucket(self) -> Iterator[tuple[int, bytes]]:
        lengths = pc.binary_length(self._coded.dictionary).to_numpy().astype(np.int32)
        sort_order = np.argsort(self._homes, kind="stable")
        bucket_ids, starts = np.unique(self._homes[sort_order], return_index=True)
        for bucket, indices in zip(
            bucket_ids.tolist(), np.split(sort_order, starts[1:])
        ):
            yield bucket, serialize_arrays(
                lengths[indices], np.frombuffer(b"".join(self._words[indices]), np.int8)
            )


def _partition_words(
    batches: Batches,
    model: SentencePieceBpe,
    buckets: int,
    parcels_of: Callable[[_WordBatch], Iterator],
) -> Iterator[pa.RecordBatch]:
    for batch_index, rows in enumerate(split_batches(batches, max_bytes=BATCH_BYTES)):
        batch = _WordBatch(rows, model, buckets)
        # The digest in the join key prevents a layout from matching token ids for different words.
        batch_key = f"{TaskContext.get().partitionId()}-{batch_index}-{batch.digest}"
        if payloads := dict(parcels_of(batch)):
            columns = [
                [batch_key] * len(payloads),
                list(payloads),
                list(payloads.values()),
            ]
            yield pa.record_batch(columns, ["batch", "bucket", "parcel"])


def _tokenize_bucket(
    batches: Batches, model: SentencePieceBpe
) -> Iterator[pa.RecordBatch]:
    """Map each payload of words to a payload of token ids, tokenizing each distinct word once."""
    cache = ChunkCache(model, is_bounded=False)
    for batch in split_batches(batches, "parcel"):
        word_lengths, word_bytes = zip(*map(unpack, batch["parcel"].to_pylist()))
        buffers = lengths_to_offsets(np.concatenate(word_lengths)), np.concatenate(
            word_bytes
        )
        words = pa.LargeStringArray.from_buffers(
            len(buffers[0]) - 1, *map(pa.py_buffer, buffers)
        )
        token_ids = cache.look_up(words)
        flat_ids, offsets = token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        token_payloads = [
            serialize_arrays(
                np.diff(offsets[start : end + 1]),
                flat_ids[offsets[start] : offsets[end]],
            )
            for start, end in pairwise(
                lengths_to_offsets([len(lengths) for lengths in word_lengths])
            )
        ]
        yield batch.drop_columns("parcel").append_column(
            "parcel", pa.array(token_payloads)
        )


def _join_by_position(
    payloads: list[bytes], end_id: int
) -> tuple[pa.Array, pa.ListArray]:
    """Rebuild a batch's document ids and token ids from its layout and per-bucket results."""
    (doc_ids, is_null, doc_offsets, word_indices, word_buckets), *bucket_results = map(
        unpack, payloads
    )
    empty_result = np.zeros((2, 0), dtype=np.int32)
    lengths, flat_ids = map(np.concatenate, zip(empty_result, *bucket_results))
    word_tokens = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), flat_ids)
    inverse_order = np.argsort(np.argsort(word_buckets, kind="stable"))
    token_ids, offsets = concat_with_end_ids(
        word_tokens.take(inverse_order[word_indices]), doc_offsets, end_id
    )
    doc_tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
    return pa.array(doc_ids, mask=is_null.astype(bool)), doc_tokens


def _decode_ids(token_ids: pa.ListArray, model: SentencePieceBpe) -> pa.Array:
    flat_ids = token_ids.values.to_numpy()
    offsets = token_ids.offsets.to_pylist()
    texts = [
        model.decode(flat_ids[start:end].tolist()) for start, end in pairwise(offsets)
    ]
    return pa.array(texts, pa.string())
