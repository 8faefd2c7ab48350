"""Read text files as lines or CSV records, tracking their position in the file.

LF and CRLF always terminate a line, regardless of position or file size. Files are always split
across tasks and read in place, even if quoted fields contain line breaks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    format_string,
    lit,
    pmod,
    raise_error,
    when,
)

from carbonframe.functions.parsing import has_unclosed_quote
from carbonframe.session import run_concurrently
from carbonframe.sources.parts import FILE_PATH, DataSets
from carbonframe.sources.torn_records import merge_multiline_records

# Composite sort key for file order. The serial number alone is not enough, because Spark assigns
# blocks to tasks by size.
POSITION_COLUMNS = ("_data_set", "_part", "_block", "_serial")

# Part files that need multiline handling are tracked by hash bucket, to bound the collected list.
NUM_PART_BUCKETS = 4096

_LINE_TEXT_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
)
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def scan_lines(
    spark: SparkSession, data_sets: DataSets, encoding: str = "UTF-8"
) -> DataFrame:
    """Read each line's position and ``line_text``. ``_data_set`` is 1-based, ``_part`` 0-based."""

    def read_lines() -> DataFrame:
        return _decode_lines(_scan_text(spark, data_sets), encoding)

    return _read_with_file_order(spark, data_sets, read_lines).selectExpr(
        *POSITION_COLUMNS, _LINE_TEXT_EXPR
    )


def scan_records(
    spark: SparkSession,
    data_sets: DataSets,
    encoding: str = "UTF-8",
    header: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Like :func:`scan_lines`, but merge multiline records, with their line count in ``_lines``.

    An initial pass detects multiline quoted fields. Part files without any are simply scanned; in
    the others, only the lines of multiline records are shuffled. An unclosed quote is an error.
    If ``header`` is given, every part file must start with it, and that line is dropped. The
    position columns are omitted when ``ordered`` is false.
    """
    read_fn = partial(_scan_records, spark, data_sets, encoding, header)
    if not ordered:
        return read_fn().selectExpr("_lines", _LINE_TEXT_EXPR)
    return _read_with_file_order(spark, data_sets, read_fn).selectExpr(
        *POSITION_COLUMNS, "_lines", _LINE_TEXT_EXPR
    )


def scan_single_line_records(
    spark: SparkSession, data_sets: DataSets, header: str | None
) -> DataFrame:
    """Read unordered records in one pass. No record may span lines or equal the header."""
    lines = _parse_single_line_records(
        _scan_text(spark, data_sets), "UTF-8", _is_header(header)
    )
    return lines.selectExpr("_lines", _LINE_TEXT_EXPR)


def _read_with_file_order(
    spark: SparkSession, data_sets: DataSets, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    df, part_index = run_concurrently(
        spark, [read_fn, partial(data_sets.numbered_parts, spark)]
    )
    unlisted_file_error = raise_error(
        concat(lit("A file appeared during the scan: "), "_file")
    )
    return df.join(part_index, "_file", "left").withColumn(
        "_part", coalesce("_part", unlisted_file_error)
    )


def _scan_records(
    spark: SparkSession, data_sets: DataSets, encoding: str, header: str | None
) -> DataFrame:
    scan = _scan_text(spark, data_sets)
    is_header = _is_header(header)
    parse_single_line = partial(
        _parse_single_line_records, encoding=encoding, is_header=is_header
    )
    irregular_buckets = _find_irregular_buckets(
        _decode_lines(scan, encoding), is_header
    )
    if not irregular_buckets:
        return parse_single_line(scan)
    # Spark prunes its file list with filters on the path, so each scan opens only matching files.
    is_irregular = _part_bucket(FILE_PATH).isin(irregular_buckets)
    irregular_scan = _scan_text(_session_with_fixed_splits(spark), data_sets).filter(
        is_irregular
    )
    # A union uses the session of its first input, while a scan keeps the session that created it.
    irregular_lines = _decode_lines(scan.filter(lit(False)), encoding).union(
        _decode_lines(irregular_scan, encoding)
    )
    return parse_single_line(scan.filter(~is_irregular)).unionByName(
        merge_multiline_records(irregular_lines, is_header)
    )


def _parse_single_line_records(
    scan: DataFrame, encoding: str, is_header: Column | None
) -> DataFrame:
    lines = _decode_lines(scan, encoding).selectExpr("*", "1L AS _lines")
    return lines if is_header is None else lines.filter(~is_header)


def _is_header(header: str | None) -> Column | None:
    return None if header is None else col("value").isin(header, f"{header}\r")


def _find_irregular_buckets(lines: DataFrame, is_header: Column | None) -> list[int]:
    """Return the hash buckets of part files in which a record spans lines or equals the header."""
    opens_quote = has_unclosed_quote(col("value"))
    bucket = _part_bucket("_file")
    if is_header is None:
        return [
            row.group
            for row in lines.filter(opens_quote).select(bucket).distinct().collect()
        ]

    first_block_serial = when(col("_block") == 0, col("_serial"))
    lacks_header = ~F.min(first_block_serial).eqNullSafe(
        F.min(when(is_header & ~opens_quote, first_block_serial))
    )
    error_message = format_string("%s differs in header, or ends lines by CR.", "_file")
    is_irregular = bool_or(opens_quote) | (count_if(is_header) > 1)
    irregular_bucket = when(lacks_header, raise_error(error_message)).when(
        is_irregular, bucket
    )
    buckets = (
        lines.groupBy("_file")
        .agg(irregular_bucket.alias("group"))
        .select("group")
        .dropna()
    )
    return [row.group for row in buckets.distinct().collect()]


def _part_bucket(path_col: str) -> Column:
    return pmod(F.hash(path_col), NUM_PART_BUCKETS).alias("group")


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session with fixed input splits, so line serial numbers are stable across passes.

    Spark derives the split size from the current configuration and executors, and both can change.
    """
    session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave application-level configs on a running session. Scans need none.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _scan_text(spark: SparkSession, data_sets: DataSets) -> DataFrame:
    return data_sets.load(spark, "text", lineSep="\n")


def _decode_lines(scan: DataFrame, encoding: str) -> DataFrame:
    lines = scan.selectExpr(
        f"{FILE_PATH} AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
        "value",
    )
    return (
        lines
        if encoding == "UTF-8"
        else lines.withColumn("value", decode("value", encoding))
    )
