"""Helpers for skewed joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

# Exceeds the partition count of any stage, so coalescing to it moves no data.
_UNLIMITED_PARTITIONS = 2**24


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup`` so that Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if no adjacent operator shares the
    join's partitioning. Grouping by the join key, either on the lookup just before the join or on
    the result just after it, would skip a shuffle and pin each hot key to one task. ``coalesce``
    hides the partitioning from the planner in both places. Spark still decides whether to broadcast.
    """
    condition = on if isinstance(on, (str, Column)) else list(on)
    joined = df.join(lookup.coalesce(_UNLIMITED_PARTITIONS), condition, how)
    return joined.coalesce(_UNLIMITED_PARTITIONS)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
