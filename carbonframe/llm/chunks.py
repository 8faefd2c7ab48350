"""Tokenize texts using a cache of their distinct chunks, which are usually words.

Words repeat so often in a corpus that tokenizing each once and reusing its token ids is many
times faster than running the tokenizer over the full texts. The resulting ids are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from carbonframe.llm.batches import split_batches, lengths_to_offsets
from carbonframe.llm.vocabularies import ID_LIST_TYPE, Vocabulary

TABLE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": ID_LIST_TYPE})

# A bounded cache stops growing at this size. Uncached chunks are tokenized again on every miss.
MAX_TABLE_BYTES = 64 * 2**20
_CHUNK_BATCH_SIZE = 2**10


class ChunkCache:
    """Caches token ids by chunk, appending new entries to the list of Arrow tables ``parts``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        parts: list[pa.Table] | None = None,
        is_bounded: bool = True,
    ) -> None:
        self._vocabulary = vocabulary
        self._parts = [] if parts is None else parts
        self._max_bytes = MAX_TABLE_BYTES if is_bounded else np.inf

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and the text offsets."""
        chunks, chunk_offsets = split_chunks(texts, self._vocabulary)
        return concat_with_end_ids(
            self.look_up(chunks), chunk_offsets, self._vocabulary.end_id
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of token ids that :meth:`encode` would produce for each text."""
        chunks, chunk_offsets = split_chunks(texts, self._vocabulary)
        dict_encoded = chunks.dictionary_encode()
        lengths = (
            self._ids_of(dict_encoded.dictionary)
            .value_lengths()
            .take(dict_encoded.indices)
        )
        return np.diff(lengths_to_offsets(lengths.to_numpy())[chunk_offsets]) + 1

    def look_up(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each chunk."""
        dict_encoded = chunks.dictionary_encode()
        return self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.LargeListArray:
        cached = pa.concat_tables([TABLE_SCHEMA.empty_table(), *self._parts])
        matches = pc.index_in(cached["chunk"], value_set=distinct_chunks)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        new_entries = tokenize_chunks(distinct_chunks.take(misses), self._vocabulary)
        if len(new_entries) and cached.nbytes + new_entries.nbytes <= self._max_bytes:
            self._parts.append(new_entries)
        id_arrays = (
            cached["ids"].filter(matches.is_valid()).chunks + new_entries["ids"].chunks
        )
        order = np.argsort(np.concatenate([hits, misses]))
        return pa.chunked_array(id_arrays, ID_LIST_TYPE).combine_chunks().take(order)


def make_worker_cache_getter(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], ChunkCache]:
    """Return a function that tasks call to get their worker's cache, which is initially empty.

    A worker deserializes a broadcast only once, so its later tasks reuse the entries a task adds.
    """
    broadcast_parts = spark.sparkContext.broadcast([])
    return lambda: ChunkCache(vocabulary, broadcast_parts.value)


def split_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened chunks and each text's offset into them. Texts must not be null."""
    prepared = vocabulary.prepare(texts).cast(pa.large_string())
    _, offsets_buffer, data_buffer = prepared.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(prepared) + 1, 8 * prepared.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = vocabulary.cuts.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), boundaries.searchsorted(offsets)


def concat_with_end_ids(
    ids_per_chunk: pa.LargeListArray, chunk_offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' flattened ids, with the end id after each text, and the text offsets."""
    offsets = ids_per_chunk.offsets.to_numpy()[chunk_offsets]
    return np.insert(
        ids_per_chunk.values.to_numpy(), offsets[1:], end_id
    ), offsets + np.arange(len(offsets))


def tokenize_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.Table:
    starts = range(0, len(chunks), _CHUNK_BATCH_SIZE)
    id_arrays = [
        vocabulary.segment(chunks.slice(i, _CHUNK_BATCH_SIZE).to_pylist())
        for i in starts
    ]
    ids = pa.chunked_array(id_arrays, ID_LIST_TYPE).combine_chunks()
    return pa.table([chunks, ids], schema=TABLE_SCHEMA)


def cut_ids(
    batches: Iterable[pa.RecordBatch],
    table: Callable[[], ChunkCache],
    size: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``text``, index its tokens from ``origin`` and split at multiples of ``size``.

    Yields each piece's ``doc_id``, the position of its first token as ``start``, and its ``ids``
    as bytes of the given NumPy dtype.
    """
    for batch in split_batches(batches):
        ids, text_offsets = table().encode(batch["text"])
        origins = batch["origin"].to_numpy()
        piece_counts = (origins % size + np.diff(text_offsets) - 1) // size + 1
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = np.arange(len(rows)) - lengths_to_offsets(piece_counts)[rows]
        piece_offsets = np.maximum(piece_indices * size - origins[rows] % size, 0)
        byte_offsets = (
            np.append(text_offsets[rows] + piece_offsets, len(ids))
            * np.dtype(dtype).itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.astype(dtype))]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": origins[rows] + piece_offsets,
                "ids": pieces,
            }
        )
