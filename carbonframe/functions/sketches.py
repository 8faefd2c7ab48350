"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, theta_sketch_agg, when, xxhash64

# 2**14 buckets give a standard error of about 0.8 %.
SKETCH_LG_K = 14


def hll_sketch(value: Column) -> Column:
    """Aggregate into a HyperLogLog sketch. Values are hashed first, as it skips empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_LG_K)


def theta_sketch(*columns: Column | str) -> Column:
    """Aggregate into a theta sketch, which is larger than HyperLogLog but supports intersection."""
    return theta_sketch_agg(xxhash64(*columns), SKETCH_LG_K)
