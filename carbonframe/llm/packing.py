"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its shortest piece is then swapped for the
pair of unpacked pieces that best fits the freed space, if that improves utilization.

Pieces of equal length are interchangeable, so packing depends only on the length histogram. The
histogram has one entry per token of capacity regardless of corpus size, so the whole corpus can be
packed globally, with no loss of efficiency at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from carbonframe.llm.batches import lengths_to_offsets
from carbonframe.llm.chunks import cut_ids, make_worker_cache_getter
from carbonframe.llm.columns import text_or_empty
from carbonframe.llm.tables import materialize_in_small_batches
from carbonframe.llm.vocabularies import Vocabulary
from carbonframe.operators.ordering import with_position
from carbonframe.sources.tables import create_local_df
from carbonframe.workspace import broadcast_if_small

_RUNS_SCHEMA = (
    "length bigint, first_position bigint, pieces bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's ``sequence_id`` and ``offset``.

    Pieces are contiguous within a sequence. Each document is encoded as its token ids followed by
    the end token. Only documents longer than ``capacity`` are split, into full-length pieces and a
    remainder. Each row has the ``doc_id``, the ``piece`` index, its ``start`` in the document, its
    ``length`` and ``ids_crc32``, the checksum of its token ids as little-endian 32-bit integers.
    ``with_ids`` also returns those bytes as ``ids``, for use with :func:`assemble_sequences`.

    Null or empty text produces one token. Every row is packed, even if its id is null or
    duplicated. Pieces of equal length are assigned in ``doc_id`` order. Other columns are ignored,
    and empty input produces empty output.
    """
    texts_df = documents.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        lit(0).cast("bigint").alias("origin"),
    )
    get_vocabulary = make_worker_cache_getter(documents.sparkSession, vocabulary)
    tokenize_and_split = partial(
        cut_ids, table=get_vocabulary, size=capacity, dtype="<u4"
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_and_split, "doc_id bigint, start bigint, ids binary"
    ).select(
        "doc_id",
        (col("start") / capacity).cast("int").alias("piece"),
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("length"),
        crc32("ids").alias("ids_crc32"),
        *(["ids"] if with_ids else []),
    )
    if not with_ids:
        return _assign_to_sequences(materialize_in_small_batches(pieces_df), capacity)
    # The token ids are as large as the corpus, so exclude them from the sort and join them back.
    materialized_df = materialize_in_small_batches(
        pieces_df.withColumn("row", monotonically_increasing_id())
    )
    assignments_df = _assign_to_sequences(materialized_df.drop("ids"), capacity).select(
        "row", "sequence_id", "offset"
    )
    return materialized_df.join(broadcast_if_small(assignments_df), "row").drop("row")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` as bytes, with its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Generate packing patterns for ``counts[n]`` pieces of length n.

    The last index of ``counts`` is the sequence capacity. Yields ``(pattern, repeats)``: the number
    of pieces of each length in a sequence, and the number of consecutive sequences that use that
    pattern. Each run nearly exhausts one length, so the number of runs is bounded by the capacity
    alone.
    """
    remaining = counts.copy()
    while remaining.any():
        greedy_pattern, free_space = _fill_greedily(remaining)
        shortest = np.flatnonzero(greedy_pattern)[0]
        pair = (
            _best_fit_pair(remaining - greedy_pattern, free_space + shortest)
            if free_space
            else ()
        )
        pattern = greedy_pattern.copy()
        if sum(pair) > shortest:
            np.add.at(pattern, [shortest, *pair], [-1, 1, 1])
        is_used = pattern > 0
        surplus = remaining - np.maximum(greedy_pattern, pattern)
        repeats = int((surplus[is_used] // pattern[is_used]).min()) + 1
        remaining -= repeats * pattern
        yield pattern, repeats


def _fill_greedily(remaining: np.ndarray) -> tuple[np.ndarray, int]:
    pattern = np.zeros_like(remaining)
    free_space = len(remaining) - 1
    candidate_lengths = np.flatnonzero(remaining)
    while len(candidate_lengths):
        longest = candidate_lengths[-1]
        pattern[longest] = min(remaining[longest], free_space // longest)
        free_space -= pattern[longest] * longest
        candidate_lengths = candidate_lengths[
            : candidate_lengths.searchsorted(min(free_space + 1, longest))
        ]
    return pattern, free_space


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum that fits, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later sequences.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    partner_indices = lengths.searchsorted(free_space - lengths, "right") - 1
    shorter_indices = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return ()
    best_index = shorter_indices[
        np.argmax(lengths[shorter_indices] + lengths[partner_indices[shorter_indices]])
    ]
    return lengths[best_index], lengths[partner_indices[best_index]]


def _assign_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to sequences by ranking them by length and giving each run a range of ranks."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        counts[length] = count
    runs_df = create_local_df(
        pieces_df.sparkSession,
        _generate_runs(counts, best_two_fit(counts)),
        _RUNS_SCHEMA,
    )
    rank = col("position") - col("first_position")
    sequence_id = col("first_sequence") + call_function(
        "div", rank, col("per_sequence")
    )
    offset = col("first_offset") + rank % col("per_sequence") * col("length")
    return (
        with_position(pieces_df, ["length", "doc_id", "piece", "ids_crc32"])
        .join(broadcast(runs_df), "length")
        .filter((rank >= 0) & (rank < col("pieces")))
        .select(
            *pieces_df.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def _generate_runs(
    counts: np.ndarray, patterns: Iterable[tuple[np.ndarray, int]]
) -> Iterator[tuple]:
    next_positions = (lengths_to_offsets(counts) + 1).tolist()
    sequence_id = 0
    for pattern, repeats in patterns:
        offset = 0
        for length in np.flatnonzero(pattern)[::-1].tolist():
            per_sequence = int(pattern[length])
            yield length, next_positions[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, offset
            next_positions[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
