"""Per-group ordinary least squares (OLS), computed from moments aggregated in a single pass."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, when

# Variances and correlation matrix determinants below these thresholds are treated as rounding error.
MIN_VARIANCE = 1e-24
MIN_DETERMINANT = 1e-12


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], response: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``response`` on a few ``predictors`` of moderate magnitude (e.g. logarithms) per key.

    Returns the keys, ``observations``, ``intercept``, one ``b_<predictor>`` per predictor and
    ``r2``. Estimates are null if the predictors are collinear or the response is constant. Central
    moments merge across tasks without catastrophic cancellation, and the normal equations are small
    enough to solve with Cramer's rule on the aggregated row.
    """
    variables = [*predictors, response]
    moments = df.groupBy(*keys).agg(
        count("*").alias("observations"),
        (F.min(response) < F.max(response)).alias("varies"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            covar_pop(first, second).alias(f"cov_{first}_{second}")
            for first, second in combinations_with_replacement(sorted(variables), 2)
        ),
    )

    def covariance(*names: str) -> Column:
        return col("cov_" + "_".join(sorted(names)))

    def covariance_determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [[covariance(row, name) for name in columns] for row in predictors]
        )

    variances = [covariance(name, name) for name in predictors]
    determinant = covariance_determinant(predictors)
    is_full_rank = reduce(
        operator.and_, (variance > MIN_VARIANCE for variance in variances)
    ) & (determinant > MIN_DETERMINANT * reduce(operator.mul, variances))
    slopes = {
        f"b_{name}": try_divide(
            covariance_determinant(
                [response if other == name else other for other in predictors]
            ),
            col("determinant"),
        )
        for name in predictors
    }
    mean_effect = sum(col(f"b_{name}") * col(f"mean_{name}") for name in predictors)
    explained_variance = sum(
        col(f"b_{name}") * covariance(name, response) for name in predictors
    )
    return (
        moments.withColumn(
            "determinant", when(is_full_rank & col("varies"), determinant)
        )
        .withColumns(slopes)
        .select(
            *keys,
            "observations",
            (col(f"mean_{response}") - mean_effect).alias("intercept"),
            *slopes,
            try_divide(explained_variance, covariance(response, response)).alias("r2"),
        )
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    minors = (
        [row[:index] + row[index + 1 :] for row in other_rows]
        for index in range(len(first_row))
    )
    terms = [entry * _determinant(minor) for entry, minor in zip(first_row, minors)]
    return reduce(operator.add, terms[::2]) - reduce(operator.add, terms[1::2])
