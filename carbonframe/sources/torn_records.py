"""Reassemble CSV records with quoted line breaks, shuffling only the lines of those records.

Only a few *boundary* lines can open or close a quoted field. Their serial numbers are enough to
determine which lines fall inside one. Those lines are shuffled and grouped, and all others stay in
the task that reads them. No file has to be parsed sequentially by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    raise_error,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
)

from carbonframe.functions.parsing import has_unclosed_quote
from carbonframe.operators.ordering import preceding_max
from carbonframe.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_BLOCK_KEYS = ["_file", "_block"]


def merge_multiline_records(lines: DataFrame, is_header: Column | None) -> DataFrame:
    """Merge lines into records, each with its first line's position and a ``_lines`` count.

    ``lines`` has ``_file``, ``_block``, ``_serial`` and ``value``, and is scanned several times.
    If ``is_header`` is given, the first line of each file must satisfy it and is dropped.
    """
    value = col("value")
    matches_header = lit(False) if is_header is None else is_header
    opens = _opens_quote()
    closes = ~_stays_in_quotes()
    has_odd_quotes = regexp_count(value, lit('"')) % 2 == 1
    # Any line with a quoted field would close an open quote, but in a well-formed file such lines
    # never start inside one. Treat them as boundaries only if one is found inside a record.
    result = _find_multiline_fragments(
        lines, matches_header | opens | has_odd_quotes, is_header, is_guess=True
    )
    line_mapping, fragments = result or _find_multiline_fragments(
        lines, matches_header | opens | closes, is_header, is_guess=False
    )

    sorted_fragments = sort_array(collect_list(struct("_block", "_serial", value)))
    merged_records = fragments.groupBy("_file", "record").agg(
        *(sorted_fragments[0][name].alias(name) for name in ("_block", "_serial")),
        concat_ws("\n", sorted_fragments["value"]).alias("value"),
        count("*").alias("_lines"),
    )
    file_changed_error = raise_error(
        format_string("%s changed while it was read.", "_file")
    )
    # Use a left join: with an anti join, Spark would push this check below the join.
    is_single_line = col("is_torn").isNull()
    validated_value = when(is_single_line & opens, file_changed_error).otherwise(value)
    single_line_records = lines.join(line_mapping, "_serial", "left").filter(
        is_single_line
    )
    return single_line_records.select(
        *_BLOCK_KEYS, "_serial", validated_value.alias("value"), lit(1).alias("_lines")
    ).union(merged_records.drop("record"))


def _opens_quote() -> Column:
    """Check whether a line that starts outside quotes ends inside them."""
    return has_unclosed_quote(col("value"))


def _stays_in_quotes() -> Column:
    """Check whether a line that starts inside quotes ends inside them."""
    return ~col("value").contains('"') | has_unclosed_quote(concat(lit('"'), "value"))


def _find_multiline_fragments(
    lines: DataFrame, is_boundary: Column, is_header: Column | None, is_guess: bool
) -> tuple[DataFrame, DataFrame] | None:
    """Return the line-to-record mapping for fragments and headers, and the fragment lines.

    Return None if ``is_boundary`` is a heuristic (``is_guess``) that missed a relevant boundary.
    """
    segments = materialize(_split_into_segments(lines, is_boundary))
    block_states, metrics = materialize_with_metrics(
        _resolve_block_quote_state(segments, must_close=not is_guess),
        unclosed=count_if("never_closed"),
    )
    if metrics["unclosed"]:
        return None
    line_mapping = broadcast_if_small(
        _assign_lines_to_records(
            segments.join(block_states, _BLOCK_KEYS), is_header is not None
        )
    )
    fragments, metrics = materialize_with_metrics(
        lines.join(line_mapping, "_serial").filter("is_torn"),
        missed=count_if(~is_boundary & ~_stays_in_quotes()),
    )
    return None if metrics["missed"] else (line_mapping, fragments)


def _split_into_segments(lines: DataFrame, is_boundary: Column) -> DataFrame:
    """Split each block before its boundary lines, into segments covering ``[first, until)``.

    A block's initial quote state is not yet known, so both cases are tracked. ``opens`` is whether
    a segment ends inside quotes if the block starts outside them, and ``stays`` if it starts inside.
    """
    boundary = col("edge")
    block_window = Window.partitionBy(*_BLOCK_KEYS)
    ordered_block_window = block_window.orderBy(boundary)
    block_start = F.min("least").over(block_window)
    block_end = F.max("greatest").over(block_window) + 1
    boundaries = (
        lines.withColumn("edge", when(is_boundary, col("_serial")))
        .groupBy(*_BLOCK_KEYS, boundary)
        .agg(
            F.min("_serial").alias("least"),
            F.max("_serial").alias("greatest"),
            bool_or(boundary.isNotNull() & _opens_quote()).alias("opens"),
            bool_and(boundary.isNull() | _stays_in_quotes()).alias("stays"),
        )
    )
    return _propagate_quote_state(boundaries, ordered_block_window).select(
        *_BLOCK_KEYS,
        boundary,
        "opens",
        "stays",
        coalesce(boundary, block_start).alias("first"),
        coalesce(lead(boundary).over(ordered_block_window), block_end).alias("until"),
        ((col("_block") == 0) & boundary.eqNullSafe(block_start)).alias("heads_file"),
    )


def _resolve_block_quote_state(segments: DataFrame, must_close: bool) -> DataFrame:
    """Compute each block's initial quote state and the end of the last record before it."""
    file_window = Window.partitionBy("_file").orderBy("_block")
    block_summaries = segments.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(name, "until").alias(name) for name in ("opens", "stays")),
        F.max(when(~col("opens"), _segment_end())).alias("end_if_closed"),
        F.max(when(~col("stays"), _segment_end())).alias("end_if_open"),
    )
    last_record_end = when(col("starts_open"), col("end_if_open")).otherwise(
        col("end_if_closed")
    )
    never_closed = col("opens") & lead("_block").over(file_window).isNull()
    if must_close:
        error_message = format_string("A quote in %s is never closed.", "_file")
        never_closed = when(never_closed, raise_error(error_message)).otherwise(False)
    return (
        _propagate_quote_state(block_summaries, file_window)
        .withColumn("starts_open", lag("opens", default=False).over(file_window))
        .select(
            *_BLOCK_KEYS,
            "starts_open",
            preceding_max(last_record_end, file_window).alias("earlier_end"),
            never_closed.alias("never_closed"),
        )
    )


def _assign_lines_to_records(segments: DataFrame, include_headers: bool) -> DataFrame:
    """Map each fragment's ``_serial`` to a ``record`` key: the previous record's end position."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("edge")
    starts_open = col("starts_open")
    first_serial = col("first")
    ends_open = when(starts_open, col("stays")).otherwise(col("opens"))
    prev_end_in_block = preceding_max(when(~ends_open, _segment_end()), block_window)
    line_ranges = segments.select(
        first_serial,
        "heads_file",
        when(ends_open, col("until") - 1).otherwise(first_serial).alias("last"),
        (ends_open | coalesce(lag(ends_open).over(block_window), starts_open)).alias(
            "is_torn"
        ),
        greatest(prev_end_in_block, "earlier_end").alias("record"),
    )
    is_fragment_or_header = col("is_torn") | (col("heads_file") & lit(include_headers))
    return line_ranges.filter(
        is_fragment_or_header & (first_serial <= col("last"))
    ).select(
        explode(sequence(first_serial, "last")).alias("_serial"), "record", "is_torn"
    )


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``opens`` and ``stays`` cumulative over the window, up to and including each segment.

    They indicate whether a segment ends inside quotes when it starts outside or inside them,
    respectively. A segment therefore preserves the quote state, toggles it or resets it to a
    constant, and only the toggles since the last reset matter.
    """
    opens, stays = col("opens"), col("stays")
    toggle_count = col("swaps")
    reset_offset = last(
        when(opens == stays, opens.cast("int") - toggle_count), ignorenulls=True
    ).over(window)
    ends_in_quotes = (
        (coalesce(reset_offset, lit(initial_state)) + toggle_count) % 2 == 1
        for initial_state in (0, 1)
    )
    return (
        segments.withColumn("swaps", count_if(opens & ~stays).over(window))
        .withColumns(dict(zip(("opens", "stays"), ends_in_quotes)))
        .drop("swaps")
    )


def _segment_end() -> Column:
    return struct("_block", "until")
