"""Fuzzy name matching by Levenshtein distance, without comparing all pairs within a block.

An edit inserts, deletes or substitutes one code point. Names are expanded into signatures such that
any two matching names share at least one, so an equi-join finds every match at any block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    sequence,
    sha2,
    substr,
    when,
    xxhash64,
)

from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.workspace import materialize_with_metrics

MAX_EDIT_DISTANCE = 2

# Strings up to this length are matched by deletion signatures, whose count is quadratic in length.
MAX_SHORT_TEXT_LENGTH = 24
# Buckets with at most this many names on one side are verified without further splitting.
MAX_SMALL_BUCKET_SIZE = 8

_DIGEST_LENGTH = 64


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build ``(id, linked_id)`` edges that connect names one edit apart within each block.

    ``names`` has ``block``, ``name`` and ``id``, and names must be unique per block. A signature is
    the prefix and suffix around one position, with or without the character at that position. Names
    that share a signature are all within one edit of each other, so each is linked only to the
    lowest id among them. They also differ in that one character, so the number of names per
    signature is bounded by the alphabet size.
    """
    name = col("name")
    split_index = col("cut")
    delete_length = col("dropped")
    signatures = (
        _prefilter_by_half_keys(names)
        .withColumn("cut", explode(sequence(lit(0), F.length(name))))
        .withColumn("dropped", explode(array(lit(0), lit(1))))
        .filter(split_index + delete_length <= F.length(name))
        .select(
            "block",
            "cut",
            _hash_if_long(_delete_substring(name, split_index, delete_length)).alias(
                "rest"
            ),
            "id",
        )
    )
    min_id = F.min("id").over(Window.partitionBy("rest", "cut", "block"))
    return signatures.select("id", min_id.alias("linked_id")).filter(
        col("id") != col("linked_id")
    )


def fuzzy_join_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join left and right names in the same block that are at most two edits apart.

    Both inputs have ``block`` and ``name``. Returns ``block``, ``left_name``, ``right_name`` and
    ``edits``, with one row per distinct pair.
    """
    all_names = union_by_name(
        df.select("block", "name", lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    entries = all_names.distinct().withColumns(
        {"bucket": xxhash64("block"), "rest": col("name")}
    )
    signatures = _deletion_signatures(_reduce_to_short_texts(entries))

    def select_side(is_left: bool, alias: str) -> DataFrame:
        side_df = signatures.filter(col("is_left") == is_left)
        return side_df.select("signature", "block", col("name").alias(alias))

    # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    return (
        select_side(True, "left_name")
        .join(select_side(False, "right_name").hint("merge"), ["signature", "block"])
        .drop("signature")
        .withColumn("edits", levenshtein("left_name", "right_name", MAX_EDIT_DISTANCE))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _prefilter_by_half_keys(names: DataFrame) -> DataFrame:
    """Keep names that may have a match, using four keys per name instead of two per character.

    A single edit leaves either the first or the second half of the shorter name unchanged.
    """
    shorter_length = col("shorter")
    half_length = (shorter_length / 2).cast("int")
    halves = enumerate(
        [F.left("name", half_length), F.right("name", shorter_length - half_length)]
    )
    keys = (
        xxhash64("block", shorter_length, lit(index), text) for index, text in halves
    )
    name_keys = names.withColumn(
        "shorter", explode(array(F.length("name"), F.length("name") - 1))
    ).select("id", explode(array(*keys)).alias("key"))
    shared_keys = name_keys.groupBy("key").count().filter(col("count") > 1)
    # Force a sort-merge join: size estimates ignore the explode and could trigger a broadcast.
    return names.join(
        skew_join(name_keys, shared_keys, "key", "semi").hint("merge"), "id", "semi"
    )


def _reduce_to_short_texts(entries: DataFrame) -> DataFrame:
    """Split buckets until every matching pair shares one with only a short ``rest`` to compare.

    The right string determines whether a pair is short or long, so left strings near the length
    limit are treated as both.
    """
    length_tolerance = when(col("is_left"), MAX_EDIT_DISTANCE).otherwise(0)
    is_short = F.length("rest") - length_tolerance <= MAX_SHORT_TEXT_LENGTH
    is_long = F.length("rest") + length_tolerance > MAX_SHORT_TEXT_LENGTH
    short_dfs = []
    while True:
        refined, long_counts = materialize_with_metrics(
            _drop_one_sided_buckets(_bucket_by_segment(entries)),
            left=count_if(is_long & col("is_left")),
            right=count_if(is_long & ~col("is_left")),
        )
        short_dfs.append(refined.filter(is_short))
        if not all(long_counts.values()):
            return union_by_name(short_dfs)
        entries = refined.filter(is_long)


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Hash each of a string's three segments into a bucket key and remove it from ``rest``.

    Two edits leave one of a right string's three segments unchanged, with no more edits on either
    side of it than there are segments on that side (Li et al., "Pass-Join", 2011). For a left
    string, the length change ``before`` and ``after`` the segment is unknown, so every combination
    is generated.
    """
    num_segments = MAX_EDIT_DISTANCE + 1
    rest, segment, before, after = (
        col(name) for name in ("rest", "segment", "before", "after")
    )
    right_length = F.length(rest) - before - after
    right_start, right_end = (
        floor(right_length * index / num_segments).cast("int")
        for index in (segment, segment + 1)
    )
    start = right_start + before
    length = right_end - right_start

    def explode_shifts(max_edits: Column) -> Column:
        max_shift = when(col("is_left"), max_edits).otherwise(0)
        return explode(sequence(-max_shift, max_shift))

    return (
        entries.withColumn("segment", explode(sequence(lit(0), lit(MAX_EDIT_DISTANCE))))
        .withColumn("before", explode_shifts(segment))
        .withColumn("after", explode_shifts(MAX_EDIT_DISTANCE - segment))
        .filter((right_length >= 0) & (start >= 0) & (start + length <= F.length(rest)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", right_length, segment, rest.substr(start + 1, length)
                ),
                "rest": _delete_substring(rest, start, length),
            }
        )
        .select(*entries.columns)
    )


def _drop_one_sided_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with names from both sides. Clear ``rest`` in small ones to stop splitting."""
    min_side_count = least(count_if("is_left"), count_if(~col("is_left")))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(min_side_count.alias("names"))
        .filter(col("names") > 0)
    )
    rest = when(col("names") > MAX_SMALL_BUCKET_SIZE, col("rest")).otherwise("")
    return (
        skew_join(entries, shared_buckets, "bucket")
        .withColumn("rest", rest)
        .drop("names")
        .distinct()
    )


def _deletion_signatures(entries: DataFrame) -> DataFrame:
    """Generate a ``signature`` for every way of deleting up to two characters from ``rest``.

    Deleting just past the end of the string is a no-op. Hash collisions only add extra candidates.
    """
    rest, delete_length = col("rest"), lit(1)
    return (
        entries.withColumn("first", explode(sequence(lit(0), F.length(rest))))
        .withColumn("rest", _delete_substring(rest, col("first"), delete_length))
        .withColumn(
            "second", explode(sequence(least("first", F.length(rest)), F.length(rest)))
        )
        .withColumn(
            "signature",
            xxhash64("bucket", _delete_substring(rest, col("second"), delete_length)),
        )
    )


def _delete_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove ``length`` characters from ``text``, beginning at the 0-based offset ``start``."""
    return concat(substr(text, lit(1), start), substr(text, start + length + 1))


def _hash_if_long(text: Column) -> Column:
    """Replace a long string with its SHA-256 digest to reduce the shuffle size of its signatures."""
    return when(F.length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)
