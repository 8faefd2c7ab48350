"""Row numbers, lag/lead values and medians for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize, materialize_counted

# Groups with more rows than this are distributed across tasks instead of using a window function.
MAX_WINDOW_ROWS = 50_000


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``order`` must not contain ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected, to convert the local row numbers to global ones. The result is materialized.
    """
    numbered = materialize(
        df.orderBy(*order).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, _, min_id), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    position = col("_serial") + get(expr(f"array({offsets_sql})"), "_slice")
    return numbered.select(*df.columns, position.alias("position"))


def compute_group_medians(
    numbered_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the exact ``median`` per key from rows whose ``position`` is ordered by key and value.

    Spark's built-in ``median`` collects all of a group's values in one task. Here each group is a
    contiguous range of positions, so its one or two middle rows can be looked up directly.
    """
    midpoint = (F.min("position") + F.max("position")) / 2
    median_positions = (
        numbered_df.groupBy(*keys)
        .agg(array(floor(midpoint), ceil(midpoint)).alias("positions"))
        .select(explode("positions").alias("position"))
    )
    return (
        numbered_df.join(median_positions, "position", "semi")
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_WINDOW_ROWS,
    counted: float = 1.0,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` and larger groups (None if there are none).

    ``counted`` is the sampling fraction used to estimate group sizes. When it is below 1, a group
    close to ``max_rows`` may end up in either result, but all of its rows stay in exactly one.
    """
    hashed = df.withColumn("_group", xxhash64(*keys))
    group_sizes = (
        (hashed.sample(counted, seed=0) if counted < 1 else hashed)
        .groupBy("_group")
        .count()
    )
    large_groups, large_group_count = materialize_counted(
        group_sizes.filter(col("count") > max_rows * counted).select("_group")
    )
    if not large_group_count:
        return df, None
    small_df, large_df = (
        hashed.join(large_groups, "_group", how) for how in ("anti", "semi")
    )
    return small_df.drop("_group"), large_df.drop("_group")


def preceding_max(value: Column, window: WindowSpec) -> Column:
    """Return the maximum over the preceding rows of an ordered window, or null for the first row."""
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def neighbours_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each row's ``rank`` in its group and ``columns`` of its ``previous`` and ``next`` row."""
    window = Window.partitionBy(*keys).orderBy(*order)
    row_struct = struct(*columns)
    return df.withColumns(
        {
            "rank": row_number().over(window).cast("bigint"),
            "previous": lag(row_struct).over(window),
            "next": lead(row_struct).over(window),
        }
    )


def neighbours_by_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like :func:`neighbours_by_window`, but scales to any group size at the cost of self-joins."""
    numbered = with_position(df, [*keys, *order])
    position = col("position")

    def shift_rows(name: str, offset: int) -> DataFrame:
        row_struct = struct(*columns).alias(name)
        return numbered.select(*keys, (position + offset).alias("position"), row_struct)

    group_offsets = numbered.groupBy(*keys).agg(F.min(position).alias("_start"))
    return (
        skew_join(numbered, group_offsets, keys)
        .join(shift_rows("previous", 1), [*keys, "position"], "left")
        .join(shift_rows("next", -1), [*keys, "position"], "left")
        .select(
            *df.columns,
            (position - col("_start") + 1).alias("rank"),
            "previous",
            "next",
        )
    )
