"""Numeric expressions for values that may be NaN, infinite or extreme."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    get,
    log,
    percentile_approx,
    size,
    sort_array,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def all_positive(*columns: str) -> Column:
    return reduce(operator.and_, (col(name) > 0 for name in columns))


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_median(values: Column) -> Column:
    """Return the median of a short numeric array, or null if it is empty."""
    sorted_values = sort_array(values)
    count = size(values)
    lower, upper = (
        get(sorted_values, (index / 2).cast("int")) for index in (count - 1, count)
    )
    return (lower + upper) / 2


def safe_exp(exponent: Column) -> Column:
    """Return the exponential, clamping the exponent to avoid overflow and underflow to zero."""
    return exp(clamp(exponent, -700.0, 700.0))


def median_log_error(estimate: Column, actual: Column) -> Column:
    """Aggregate the approximate median absolute log error of positive estimates."""
    return percentile_approx(F.abs(log(estimate) - log(actual)), 0.5)
