"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
rank (the ``name`` column). Adjacent ranks are then paired and ranked again until each text has one
rank. Equality is decided by comparison alone, so two ids are grouped only if their texts are equal.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from carbonframe.llm.columns import bind_once, document_key, fold_case, text_or_empty
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.workspace import materialize, materialize_with_metrics

# Number of blocks sampled to choose the range partition bounds for the sort.
SAMPLES_PER_RANGE = 40
MAX_SAMPLES = 200_000


def exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after ASCII lowercasing, with null treated as empty. Each group of duplicates
    keeps its highest id; null ids sort lowest. Repeated rows are all counted and get the same
    result. A 64-bit hash is used only to distinguish different texts with the same id. The digest
    is of the lowercased text and is informational. Other columns are ignored, and empty input gives
    empty output. A text of n blocks takes log2(n) passes; shorter texts drop out of later passes.
    """
    range_id = _range_index(_sample_range_bounds(documents, block_bytes))
    ranks, max_width = _rank_by_content(
        _split_into_blocks(documents, block_bytes).withColumn("range", range_id)
    )
    doc_digests = ranks.filter(col("position") == 0).select("doc", "text_sha256")
    levels = [ranks]
    while max_width > 1:
        # Pairs are small enough to leave range partitioning to Spark's own shuffle.
        pairs = _pair_adjacent_ranks(ranks).repartitionByRange(
            "content", "doc", "position"
        )
        ranks, max_width = _rank_by_content(
            pairs.withColumn("range", spark_partition_id())
        )
        levels.append(ranks)
    final_ranks = union_by_name(
        ranks.filter(col("width") == 1).select("doc", lit(level).alias("level"), "name")
        for level, ranks in enumerate(levels)
    )
    ranked_docs = materialize(
        skew_join(doc_digests, final_ranks.distinct(), "doc").select(
            "doc.doc_id", "level", "name", "text_sha256"
        )
    )
    groups = ranked_docs.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return skew_join(ranked_docs, groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` blocks (at least one) with ``position`` and ``content``."""

    def split_bytes(data: Column) -> Column:
        indices = sequence(lit(0), col("width") - 1)
        return transform(
            indices, lambda i: substring(data, i * block_bytes + 1, block_bytes)
        )

    num_blocks = greatest(ceil(octet_length("data") / block_bytes), lit(1)).cast("int")
    blocks = posexplode(bind_once(col("data"), split_bytes)).alias(
        "position", "content"
    )
    return (
        documents.select(
            document_key().alias("doc"), fold_case(text_or_empty()).alias("data")
        )
        .withColumn("data", col("data").cast("binary"))
        .withColumns({"width": num_blocks, "text_sha256": sha2("data", 256)})
        .select("doc", "width", "text_sha256", blocks)
        .withColumn("text_sha256", when(col("position") == 0, col("text_sha256")))
    )


def _sample_range_bounds(
    documents: DataFrame, block_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample bounds that split the sorted blocks about evenly. They do not affect the result."""
    num_ranges = _num_shuffle_partitions(documents)
    sample_size = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES)
    sampled_docs = documents.sample(
        min(sample_size / max(documents.count(), 1), 1.0), seed=0
    )
    blocks = (
        _split_into_blocks(sampled_docs, block_bytes)
        .select("content", _tiebreaker())
        .orderBy("lot")
        .limit(sample_size)
    )
    keys = sorted(
        (bytes(content), tiebreaker) for content, tiebreaker in blocks.collect()
    )
    bounds = []
    for i in sorted(
        {len(keys) * range_id // num_ranges for range_id in range(num_ranges)} - {0}
    ):
        (prev_content, _), (content, tiebreaker) = keys[i - 1 : i + 1]
        # The common prefix plus one byte separates adjacent keys and keeps the query plan small.
        bounds.append(
            (content[: len(commonprefix([prev_content, content])) + 1], tiebreaker)
        )
    return sorted(bounds)


def _range_index(bounds: list[tuple[bytes, int]]) -> Column:
    """Count the sorted bounds at or below a block's sort key, using binary search."""
    if not bounds:
        return lit(0)
    literals = (
        f"named_struct('content', X'{prefix.hex()}', 'lot', {tiebreaker}L)"
        for prefix, tiebreaker in bounds
    )
    bound_keys = expr(f"array({', '.join(literals)})")
    sort_key = struct("content", _tiebreaker())
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bound_keys, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def _tiebreaker() -> Column:
    """Return the secondary sort key for blocks with equal content."""
    return xxhash64("doc", "position").alias("lot")


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Pair adjacent ranks of texts that still have several. An odd last rank pairs with null."""
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    return (
        ranks.filter(col("width") > 1)
        .groupBy(
            "doc",
            shiftright(col("width") + 1, 1).alias("width"),
            shiftright("position", 1).alias("position"),
        )
        .agg(struct(left.alias("left"), right.alias("right")).alias("content"))
    )


def _rank_by_content(df: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``content`` with an order-preserving rank, ``name``, and also return the max width.

    Each row specifies its ``range`` partition. A run of equal contents may span several ranges, so
    that a very common block is spread across tasks. Such a run is ranked separately in each range
    and then assigned its lowest rank.
    """
    partitioned = df.repartitionById(_num_shuffle_partitions(df), "range")
    window = Window.partitionBy("range").orderBy("content")
    rank = shiftleft(col("range").cast("bigint"), 32) + dense_rank().over(window)
    is_boundary = (
        lag("range").over(window).isNull() | lead("range").over(window).isNull()
    )
    ranked, metrics = materialize_with_metrics(
        partitioned.withColumns(
            {"name": rank, "end": when(is_boundary, col("content"))}
        ).drop("content", "range"),
        width=F.max("width"),
    )
    # Safe to broadcast: each range has at most two boundary rows, regardless of the data.
    canonical_ranks = (
        ranked.filter(col("end").isNotNull())
        .groupBy("end")
        .agg(F.min("name").alias("first_name"), collect_set("name").alias("names"))
        .select("first_name", explode("names").alias("name"))
    )
    reconciled = (
        ranked.join(broadcast(canonical_ranks), "name", "left")
        .withColumn("name", coalesce("first_name", "name"))
        .drop("first_name", "end")
    )
    return reconciled, metrics["width"] or 0
