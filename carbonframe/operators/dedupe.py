"""Deduplicate rows by key using an explicit sort order.

``dropDuplicates`` keeps an arbitrary row, and a ranking window shuffles all rows of a key to one
task. Aggregating avoids both problems: each map task first reduces its rows to one per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Tables are append-only, so later rows supersede earlier ones. The id breaks ties in load time.
LOAD_ORDER_COLUMNS = ("created_at", "id")


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), along with any ``aggregates``.

    All columns of ``df`` are shuffled, so select only the required ones beforehand.
    """
    return _deduplicate(F.min, df, keys, order, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LOAD_ORDER_COLUMNS,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order``; by default, the most recently loaded row."""
    return _deduplicate(F.max, df, keys, order, aggregates)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in order
    ]
    return (
        df.groupBy(*keys)
        .agg(
            agg_func(struct(*order, *value_columns)).alias("_chosen"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_chosen.*", *aggregates)
    )
