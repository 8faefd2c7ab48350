"""Point lookups by id in large Parquet tables, using Bloom filters to skip row groups.

Each row group stores a Bloom filter of its ids. Parquet checks the values of a pushed-down ``IN``
predicate against these filters, which works even for random ids, where min/max statistics do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_PUSHED_IDS = 2000

# A full row group gets a 1 MiB filter, or 42 bits per id. Even with MAX_PUSHED_IDS ids, only a few
# percent of row groups are read due to false positives. Smaller row groups get smaller filters.
BLOOM_FILTER_ON_ID = {
    "parquet.block.row.count.limit": "200000",
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.000001",
    "parquet.bloom.filter.max.bytes": str(2**20),
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def filter_by_ids(table: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter a ``table`` scan to rows whose ``id`` is in ``ids_df``, which may be evaluated twice.

    Up to ``MAX_PUSHED_IDS`` ids are pushed down to the scan. Larger sets fall back to a semi join.
    """
    ids = [row["id"] for row in ids_df.select("id").take(MAX_PUSHED_IDS + 1)]
    if len(ids) > MAX_PUSHED_IDS:
        return table.join(ids_df.select("id"), "id", "semi").select(*table.columns)
    return table.filter(
        col("id").isin([row_id for row_id in ids if row_id is not None])
    )
