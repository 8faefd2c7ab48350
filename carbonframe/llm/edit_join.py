"""Find lines within a small edit distance of an earlier line, using segment partitioning.

Implements Pass-Join (Li, Deng, Wang and Feng, 2011). If a line is split into k + 1 segments, k
edits leave at least one intact, and the two lengths bound its offset in the longer line. Each line
is bucketed by its segments and those candidate substrings, and only lines in the same bucket are
compared. Pairs are never materialized: a semi-join stops at the first earlier line that matches.

This holds for any choice of split points. Templated lines share whole segments and cause bucket
skew, so the lines of a skewed bucket are split again at the positions where they differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from carbonframe.llm.edit_distance import (
    banded_distance,
    bigram_hashes,
    may_be_within_distance,
    pair_parities,
)
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# Buckets that are still skewed after this many split rounds fall back to a tiled comparison.
MAX_SPLIT_ROUNDS = 16

# Approximate sample size per skewed bucket for choosing split points. Does not affect results.
PROFILE_SAMPLE_LINES = 64

_ENTRY_COLUMNS = ("key", "size", "is_segment", "place")


@dataclass(frozen=True)
class SegmentPartitioner:
    """Generates the substring keys that match a line to candidates of equal or shorter length."""

    max_edits: int
    # Two lines match only if the longer one has at least this many characters.
    min_longer: int = 0

    @property
    def min_length(self) -> int:
        return self.min_longer - self.max_edits

    @property
    def probes(self) -> list[tuple[int, int, int]]:
        """The (length difference, segment index, shift) of each probe for a candidate line.

        Some intact segment is preceded by no more edits than segments, and likewise followed.
        """
        edits = self.max_edits
        return [
            (length_diff, segment, shift)
            for length_diff in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= edits - segment
        ]

    def keys(
        self,
        text: Column,
        length: Column,
        scope: Column,
        split_points: Column | None = None,
    ) -> Column:
        """Return the bucket key of each probe. Hash collisions only cause extra comparisons.

        Segments have equal length unless ``split_points`` gives the ascending end offsets of all
        but the last segment. All lines in a ``scope`` must use the same split points.
        """

        @cache
        def segment_offset(length_diff: int, segment: int) -> Column:
            if split_points is not None and 0 < segment <= self.max_edits:
                return least(get(split_points, segment - 1), length - length_diff)
            return (
                (length - length_diff).cast("bigint") * segment / (self.max_edits + 1)
            ).cast("int")

        def bucket_key(length_diff: int, segment: int, shift: int) -> Column:
            start = segment_offset(length_diff, segment)
            end = segment_offset(length_diff, segment + 1)
            substring = text.substr(start + (shift + 1), end - start)
            return xxhash64(scope, length - length_diff, lit(segment), substring)

        return array(*starmap(bucket_key, self.probes))

    def is_segment(self, probe: Column) -> Column:
        """Return whether the probe at this index is one of the line's own segments."""
        indexed_probes = enumerate(self.probes)
        return probe.isin(
            [
                i
                for i, (length_diff, _, shift) in indexed_probes
                if length_diff == shift == 0
            ]
        )

    def surplus(self, probe: Column) -> Column:
        """Return how much shorter the candidate lines are for the probe at this index."""
        return get(lit([length_diff for length_diff, _, _ in self.probes]), probe)


def find_near_duplicate_lines(
    lines: DataFrame,
    line_keys: DataFrame,
    partitioning: SegmentPartitioner,
    max_bucket: int,
) -> DataFrame:
    """Return the ``place`` of each keyed line that is a near duplicate of an earlier one.

    ``line_keys`` has the ``place`` and ``keys`` of distinct lines, and ``lines`` has the ``line``
    at each place. Text is fetched only for the few lines that share a bucket. ``max_bucket`` limits
    how many lines one task compares with each other and does not affect the result. A place may be
    returned more than once.
    """
    probes = line_keys.select(
        "place", posexplode("keys").alias("probe", "key")
    ).withColumn("is_segment", partitioning.is_segment(col("probe")))
    entries, largest_bucket_size = _assign_to_buckets(
        probes, _find_candidate_buckets(probes, "key")
    )
    candidates = broadcast_if_small(entries.select("place").distinct())
    texts = materialize(
        lines.join(candidates, "place", "semi")
        .select("place", "line", pair_parities(col("line")).alias("parities"))
        .distinct()
    )

    if largest_bucket_size > max_bucket:
        entries = _split_skewed_buckets(entries, texts, partitioning, max_bucket)
    return _compare(
        entries.select(*_ENTRY_COLUMNS).join(texts, "place"), partitioning, max_bucket
    )


def _find_candidate_buckets(probes: DataFrame, *keys: str) -> DataFrame:
    """Return buckets with a segment and another entry, with their ``size`` and cost (``work``)."""
    return (
        probes.groupBy(*keys)
        .agg(F.count("*").alias("size"), count_if("is_segment").alias("segments"))
        .filter((col("size") > 1) & (col("segments") > 0))
        .select(
            *keys, "size", (col("size").cast("double") * col("segments")).alias("work")
        )
    )


def _assign_to_buckets(probes: DataFrame, buckets: DataFrame) -> tuple[DataFrame, int]:
    """Join probes to the given buckets and return the entries and the largest bucket size."""
    entries, metrics = materialize_with_metrics(
        probes.join(broadcast_if_small(buckets), "key"), largest=F.max("size")
    )
    return entries, metrics["largest"] or 0


def _split_skewed_buckets(
    entries: DataFrame,
    texts: DataFrame,
    partitioning: SegmentPartitioner,
    max_bucket: int,
) -> DataFrame:
    """Split skewed buckets for as long as it helps, preserving every near-duplicate pair."""
    is_skewed = col("size") > max_bucket
    skewed_lines = texts.select("place", "line").join(
        entries.filter(is_skewed), "place", "semi"
    )
    # Force a sort-merge join: similar lines compress so well that file size understates a broadcast.
    skewed_lines = materialize(skewed_lines).hint("merge")
    final_parts = []
    for _ in range(MAX_SPLIT_ROUNDS):
        final_parts.append(entries.filter(~is_skewed))
        unsplit, entries, largest_bucket_size = _split_buckets_once(
            entries.filter(is_skewed), skewed_lines, partitioning
        )
        final_parts.append(unsplit)
        if largest_bucket_size <= max_bucket:
            break
    return union_by_name(
        part.select(*_ENTRY_COLUMNS) for part in [*final_parts, entries]
    )


def _split_buckets_once(
    skewed_entries: DataFrame, texts: DataFrame, partitioning: SegmentPartitioner
) -> tuple[DataFrame, DataFrame, int]:
    """Re-segment the lines of each skewed bucket at split points chosen for that bucket.

    Returns the entries of buckets where splitting would not help, the new entries for the other
    buckets, and the size of the largest new bucket.
    """
    line, probe = col("line"), col("probe")
    bucket_lines = skewed_entries.join(texts, "place")
    split_points = broadcast_if_small(
        _choose_cuts_by_diversity(bucket_lines, partitioning.max_edits + 1)
    )
    keys = partitioning.keys(line, col("length"), col("parent"), col("cuts"))
    is_segment = col("is_segment") & partitioning.is_segment(probe)
    probes = materialize(
        bucket_lines.join(split_points, "key", "left")
        .withColumnsRenamed(
            {"key": "parent", "work": "parent_work", "probe": "parent_probe"}
        )
        .withColumn("length", F.length(line))
        .select("*", posexplode(keys).alias("probe", "key"))
        .filter(
            partitioning.surplus(probe) == partitioning.surplus(col("parent_probe"))
        )
        .select(
            "place",
            "probe",
            "key",
            is_segment.alias("is_segment"),
            "parent",
            "parent_work",
        )
    )
    buckets = materialize(
        _find_candidate_buckets(probes, "parent", "parent_work", "key")
    )
    # Allow some overhead: separating two templates may add work that the next split outweighs.
    is_wasteful = (F.sum("work") > 1.25 * col("parent_work")) | (
        F.max("work") >= col("parent_work")
    )
    rejected_parents = broadcast_if_small(
        buckets.groupBy("parent", "parent_work")
        .agg(is_wasteful.alias("is_wasteful"))
        .filter("is_wasteful")
        .select("parent")
    )
    accepted_buckets = buckets.join(rejected_parents, "parent", "anti").select(
        "key", "size", "work"
    )
    unsplit = skewed_entries.join(rejected_parents, col("key") == col("parent"), "semi")
    return unsplit, *_assign_to_buckets(
        probes.drop("parent", "parent_work"), accepted_buckets
    )


def _choose_cuts_by_diversity(bucket_lines: DataFrame, num_segments: int) -> DataFrame:
    """Choose split points (``cuts``) per ``key`` that spread diversity evenly across segments.

    Diversity at a position is the inverse Simpson index: the reciprocal of the probability that two
    lines have the same bigram there. A template's variable fields score high, while a few outliers
    add almost nothing. Lines from different probes are misaligned, so they are counted separately.
    """
    count, weight = col("count"), col("weight")
    diversity = F.sum(count) ** 2 / F.sum(count**2)
    is_sampled = pmod(xxhash64("key", "place"), "size") < PROFILE_SAMPLE_LINES
    bucket_window = Window.partitionBy("key")
    running_total = F.sum(weight).over(bucket_window.orderBy("at"))
    total = F.sum(weight).over(bucket_window)
    split_points = (
        F.min(when(col("share") >= n / num_segments, col("at")))
        for n in range(1, num_segments)
    )
    return (
        bucket_lines.filter(is_sampled)
        .repartition("key")
        .select(
            "key", "probe", posexplode(bigram_hashes(col("line"))).alias("at", "pair")
        )
        .groupBy("key", "probe", "at", "pair")
        .count()
        .groupBy("key", "probe", "at")
        # Squaring lets a short variable field outweigh a long span where a few templates differ.
        .agg((F.sum(count) * (diversity - 1) ** 2).alias("weight"))
        .select(
            "key",
            (col("at") + 1).alias("at"),
            try_divide(running_total, total).alias("share"),
        )
        .groupBy("key")
        .agg(array(*split_points).alias("cuts"))
    )


def _compare(
    entries: DataFrame, partitioning: SegmentPartitioner, max_bucket: int
) -> DataFrame:
    """Verify candidates within each bucket, salting skewed buckets into one tile per salt pair."""
    max_edits = partitioning.max_edits
    num_salts = ceil(col("size") / max_bucket)
    salted = entries.withColumn(
        "stripe", pmod(xxhash64("place"), num_salts)
    ).withColumn("facing", explode(sequence(lit(0), num_salts - 1)))
    earlier = salted.toDF(*(f"other_{name}" for name in salted.columns))
    is_near_duplicate = (
        (col("key") == col("other_key"))
        & (col("stripe") == col("other_facing"))
        & (col("facing") == col("other_stripe"))
        & (col("is_segment") | col("other_is_segment"))
        & may_be_within_distance(col("parities"), col("other_parities"), max_edits)
        & (col("other_place") < col("place"))
        & (
            greatest(F.length("line"), F.length("other_line"))
            >= partitioning.min_longer
        )
        & (banded_distance(col("line"), col("other_line"), max_edits) <= max_edits)
    )
    return skew_join(salted, earlier, is_near_duplicate, "semi").select("place")
