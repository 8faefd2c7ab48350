"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType

from carbonframe.llm.columns import (
    join_findings,
    bind_once,
    document_key,
    fold_case,
    text_or_empty,
    split_words,
)
from carbonframe.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from carbonframe.llm.tables import materialize_in_small_batches
from carbonframe.operators.components import connected_components
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize, materialize_with_metrics

# Number of hashes per batch, small enough for the per-bit counts to fit in uint16.
_VOTE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_task_leaves: int = 2**20,
) -> DataFrame:
    """Return each row's key ``doc``, its ``fingerprint``, and its group's minimum key ``first``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. Texts are not truncated. Null texts and texts without words have fingerprint 0,
    which is linked like any other. Null ids sort last, and duplicate rows get the same result.
    Other columns are ignored, and empty input gives empty output. ``max_task_leaves`` bounds
    per-task memory and does not affect the result.
    """
    fingerprints = materialize_in_small_batches(
        compute_fingerprints(documents, shingle_words)
    )
    sort_key = struct(col("doc.doc_id").isNull().alias("is_nameless"), "doc")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    points = distinct.select(col("fingerprint").alias("id"), "fingerprint")
    components = connected_components(
        find_spanning_edges(points, max_distance, max_task_leaves)
    )

    linked = distinct.join(
        components.withColumnRenamed("id", "fingerprint"), "fingerprint"
    )
    min_keys = linked.groupBy("component").agg(F.min("least").alias("least_linked"))
    representatives = distinct.join(
        skew_join(components, min_keys, "component"),
        col("fingerprint") == col("id"),
        "left",
    ).select("fingerprint", coalesce("least_linked", "least")["doc"].alias("first"))
    return skew_join(fingerprints, representatives, "fingerprint").select(
        "doc", "fingerprint", "first"
    )


def keep_first_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Among rows with the same id and text, an arbitrary one is kept. Only such rows require a
    second scan.
    """
    is_first = col("doc") == col("first")
    duplicates, metrics = materialize_with_metrics(
        groups.groupBy("doc")
        .agg(bool_or(is_first).alias("stays"), count("*").alias("rows"))
        .filter(~col("stays") | (col("rows") > 1))
        .select("doc", "stays"),
        repeated=count_if("stays"),
    )
    flagged, keep_col = join_findings(documents, duplicates)
    deduplicated = flagged.filter(col(keep_col).isNull())
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(col(keep_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(keep_col)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key ``doc`` and its SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII
    letters are lowercased first. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            next_words = (
                get(words, index + offset) for offset in range(1, shingle_words)
            )
            return xxhash64(concat_ws(" ", first_word, *next_words))

        n_shingles = greatest(size(words) - (shingle_words - 1), lit(1))
        return transform(F.slice(words, 1, n_shingles), hash_shingle)

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc"]).append_column(
                "fingerprint", _majority_bits(batch["hashes"])
            )

    hashed = documents.select(
        document_key().alias("doc"),
        bind_once(split_words(fold_case(text_or_empty())), hash_shingles).alias(
            "hashes"
        ),
    )
    return hashed.mapInArrow(
        fingerprint_batches, hashed.schema[:1].add("fingerprint", LongType())
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), FINGERPRINT_BITS), dtype=np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for batch_start in range(start, end, _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hash_bytes[
                    batch_start : min(batch_start + _VOTE_BATCH_SIZE, end)
                ].ravel()
            )
            bit_counts[row] += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )
