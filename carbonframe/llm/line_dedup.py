"""Exact and near-duplicate line deduplication across a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    posexplode,
    sha2,
    sort_array,
    split,
    substring,
    unhex,
    when,
)

from carbonframe.llm.columns import (
    WORD_PATTERN,
    join_findings,
    document_key,
    replace_text,
    remove_at_positions,
)
from carbonframe.llm.edit_join import SegmentPartitioner, find_near_duplicate_lines
from carbonframe.operators.joins import union_by_name
from carbonframe.workspace import broadcast_if_small, materialize


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 10,
    max_bucket: int = 2000,
    spared: str | None = None,
) -> DataFrame:
    """Return the ``doc`` key and zero-based duplicate ``line_numbers`` of each affected document.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then position. A line is a duplicate if it
    matches any earlier line, even one that is itself removed. Two lines match if their Levenshtein
    distance in code points is at most one per full ``chars_per_edit`` of the longer line, capped at
    ``max_edits``. Blank lines and lines matching the ``spared`` regex are excluded from comparison
    and always kept. Lines are compared in full regardless of length.

    Null texts have no lines. Null ids sort first, and different texts with the same id are ordered
    by hash. Rows with the same id and text count as one document. Other columns are ignored, and
    empty input produces empty output.
    """
    lines_df = _explode_lines(documents)
    length = col("length")
    if spared:
        lines_df = lines_df.filter(~col("line").rlike(spared))
    # Use a separate join per edit distance so short lines are not split into more segments than
    # necessary.
    *short_partitioners, long_partitioner = (
        SegmentPartitioner(edits, edits * chars_per_edit)
        for edits in range(1, max_edits + 1) or [0]
    )
    is_long = length >= long_partitioner.min_length
    segment_keys = long_partitioner.keys(col("line"), length, lit(0))
    # Deduplicate identical lines by 128-bit digest, keeping the first, to avoid shuffling text.
    hashed_df = materialize(
        lines_df.select(
            "place",
            unhex(substring(sha2("line", 256), 1, 32)).alias("digest"),
            when(is_long, segment_keys).alias("keys"),
            when(length < long_partitioner.min_longer, col("line")).alias("line"),
        )
    )
    first_occurrences_df = (
        hashed_df.groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    exact_duplicates_df = materialize(
        hashed_df.join(broadcast_if_small(first_occurrences_df), "digest")
        .filter(col("place") != col("first"))
        .select("place")
    )
    distinct_df = hashed_df.join(
        broadcast_if_small(exact_duplicates_df), "place", "anti"
    )

    def find_short_near_duplicates(partitioner: SegmentPartitioner) -> DataFrame:
        in_length_range = length.between(
            partitioner.min_length, partitioner.min_longer + chars_per_edit - 1
        )
        with_length_df = distinct_df.select(
            "place", "line", F.length("line").alias("length")
        )
        short_lines_df = materialize(with_length_df.filter(in_length_range))
        keyed_df = short_lines_df.withColumn(
            "keys", partitioner.keys(col("line"), length, lit(0))
        )
        return find_near_duplicate_lines(
            short_lines_df, keyed_df, partitioner, max_bucket
        )

    long_near_duplicates_df = find_near_duplicate_lines(
        lines_df.filter(is_long), distinct_df, long_partitioner, max_bucket
    )
    duplicates_df = union_by_name(
        [
            exact_duplicates_df,
            long_near_duplicates_df,
            *map(find_short_near_duplicates, short_partitioners),
        ]
    )
    return duplicates_df.groupBy(
        col("place").dropFields("line_number").alias("doc")
    ).agg(sort_array(collect_set("place.line_number")).alias("line_numbers"))


def remove_lines(
    documents: DataFrame,
    duplicates_df: DataFrame,
    report: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines identified by :func:`find_duplicate_lines` from the documents.

    All columns are preserved. ``n_chars`` is updated when the text changes, and null text stays
    null. If ``report`` is set, the removed line numbers are written to that column, which may be
    new or existing. All rows are kept unless ``drop_emptied`` is set, which drops documents that
    have no words left after their lines are removed.
    """
    joined_df, line_numbers_col = join_findings(documents, duplicates_df)
    line_numbers = col(line_numbers_col)
    cleaned_text = concat_ws(
        "\n", remove_at_positions(split("text", "\n"), line_numbers)
    )
    cleaned_df = replace_text(joined_df, line_numbers.isNotNull(), cleaned_text)
    if drop_emptied:
        cleaned_df = cleaned_df.filter(
            line_numbers.isNull() | col("text").rlike(WORD_PATTERN)
        )
    if report:
        cleaned_df = cleaned_df.withColumn(report, coalesce(line_numbers, array()))
    return cleaned_df.drop(line_numbers_col)


def _explode_lines(documents: DataFrame) -> DataFrame:
    line_key = col("doc").withField("line_number", col("line_number"))
    return (
        documents.select(document_key().alias("doc"), "text")
        .select("doc", posexplode(split("text", "\n")).alias("line_number", "line"))
        .select(line_key.alias("place"), "line", F.length("line").alias("length"))
        .filter(btrim("line", lit(" \t\v\f\r")) != "")
    )
