"""Estimate emissions totals from population, GDP and energy use for places that report none."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from carbonframe.functions.numbers import all_positive, safe_exp, median_log_error
from carbonframe.functions.units import to_tonnes_co2e
from carbonframe.plans.series.timelines import (
    ACTOR_YEAR_KEYS,
    CONTEXT_SERIES,
    current_context,
)
from carbonframe.schemas import TOTALS

# Log residuals above this threshold are penalized linearly, not quadratically, as in Huber loss.
OUTLIER_RESIDUAL_THRESHOLD = 0.3
# Minimal ridge penalty that keeps the solution unique when the features are collinear.
RIDGE_PENALTY = 1e-6


def build_examples(annual_series: DataFrame) -> DataFrame:
    """Return each actor-year with all three features, its ``actual`` total in tonnes and ``role``.

    The train/test split is by actor, based on the last character of the id. Holding out single
    years would leak information, since an actor's years are correlated.
    """
    amount = col("amount")
    is_total = col("series") == TOTALS.name
    converted_amount = when(is_total, to_tonnes_co2e(amount, col("units"))).otherwise(
        amount
    )
    converted_series = annual_series.withColumn("amount", converted_amount)
    actual = when(col(TOTALS.name) > 0, col(TOTALS.name))
    role = (
        when(actual.isNull(), "estimate")
        .when(col("actor_id").rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )
    return (
        current_context(converted_series, [TOTALS.name, *CONTEXT_SERIES])
        .filter(all_positive(*CONTEXT_SERIES))
        .select(
            *ACTOR_YEAR_KEYS,
            role.alias("role"),
            actual.alias("actual"),
            *CONTEXT_SERIES,
        )
    )


def train(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a log-linear model on the training rows, or return None if there are none.

    A second, weighted fit downweights outliers (unit errors) based on the first fit's residuals.
    """
    labelled = examples.filter(col("role") == "train").withColumn(
        "label", log("actual")
    )
    if labelled.isEmpty():
        return None
    train_df = _with_features(labelled)
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    residual = F.abs(col("label") - col("prediction"))
    weight = OUTLIER_RESIDUAL_THRESHOLD / greatest(
        residual, lit(OUTLIER_RESIDUAL_THRESHOLD)
    )
    weighted_df = (
        regression.fit(train_df).transform(train_df).withColumn("weight", weight)
    )
    return regression.setWeightCol("weight").fit(weighted_df.drop("prediction"))


def predict(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add the ``predicted`` total in tonnes, which is null if ``model`` is None."""
    if model is None:
        return examples.withColumn("predicted", lit(None).cast("double"))
    scored = model.transform(_with_features(examples))
    return scored.select(
        *examples.columns, safe_exp(col("prediction")).alias("predicted")
    )


def error_report(scored: DataFrame) -> DataFrame:
    """Compare the model's median log error on the test set with a constant per-capita baseline."""
    per_capita_agg = percentile_approx(col("actual") / col("population"), 0.5)
    median_per_capita = (
        scored.filter(col("role") == "train").agg(per_capita_agg).first()[0]
    )
    baseline = col("population") * lit(median_per_capita).cast("double")
    return scored.filter(col("role") == "test").agg(
        count("*").alias("test_rows"),
        median_log_error(col("predicted"), col("actual")).alias("model_error"),
        median_log_error(baseline, col("actual")).alias("simple_guess_error"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*map(log, CONTEXT_SERIES))))
