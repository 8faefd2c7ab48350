"""Predict the probability that an open pledge is met, using past-due pledges as training data.

Features for a past-due pledge are computed as of several years before its deadline to avoid target
leakage. Features for open pledges are computed as of the current year. A fallback model uses only
the pledge's own terms and scores the pledges whose emissions cannot be tracked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from carbonframe.functions.numbers import clamp
from carbonframe.operators.dedupe import keep_last
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.plans.hierarchy.structure import is_national
from carbonframe.plans.models.forecast import collect_timelines, with_robust_trend
from carbonframe.plans.targets.tracking import has_valid_span, is_valid_reduction

# Years before the deadline at which a past-due pledge's features are computed. The lead time varies
# per pledge because open pledges also have both near and distant deadlines.
LEAD_YEARS = range(2, 9)
# One in this many actors is held out as the test set.
TEST_SPLIT_MODULUS = 5
RIDGE_PENALTY = 0.01

# Feature column for each model, in order of preference.
FEATURE_COLUMNS = {"trend": "signals", "terms": "terms"}

# To avoid log(0), a 100% reduction is treated as leaving this fraction of the baseline.
_RESIDUAL_FRACTION = 0.005

_PLEDGE_COLUMNS = [
    "target_id",
    "actor_id",
    "baseline_year",
    "target_year",
    "target_value",
]


def build_pledge_features(
    targets: DataFrame, totals: DataFrame, actors: DataFrame, current_year: int
) -> DataFrame:
    """Return one row per valid pledge with its ``role``, ``met`` label and features.

    The role is ``train`` or ``test`` if the outcome is known, ``open`` if the deadline is after
    ``current_year``, and otherwise ``unverified``. Totals for later years are ignored. ``lead`` is
    the number of years from the feature cutoff to the deadline. ``signals`` needs a baseline total.
    """
    pledges = (
        targets.filter(is_valid_reduction() & has_valid_span())
        .withColumnRenamed("id", "target_id")
        .select(*_PLEDGE_COLUMNS)
    )
    actor_types = actors.select(col("id").alias("actor_id"), "type")
    timelines = collect_timelines(totals.filter(col("year") <= current_year))
    timelines = timelines.join(actor_types, "actor_id", "left")
    # Keep one timeline per pledge, preferring a known outcome and then the longest history.
    best_signals = keep_last(
        _compute_timeline_signals(pledges, timelines, current_year),
        ["target_id"],
        ["has_outcome", "history", "datasource_id", "units"],
    )
    is_holdout = pmod(xxhash64("actor_id"), TEST_SPLIT_MODULUS) == 0
    role = (
        when(col("has_outcome"), when(is_holdout, "test").otherwise("train"))
        .when(col("target_year") <= lit(current_year), "unverified")
        .otherwise("open")
    )
    span = col("target_year") - col("baseline_year")
    terms = array(
        col("target_value") / 100,
        clamp(col("target_value") / 100 / span, 0.0, 0.2),
        when(is_national(), 1.0).otherwise(0.0),
        when(col("type") == "city", 1.0).otherwise(0.0),
    )
    lead = coalesce("lead", greatest(col("target_year") - current_year, lit(0)))
    return (
        skew_join(pledges, actor_types, "actor_id", "left")
        .join(best_signals, "target_id", "left")
        .withColumns({"role": role, "lead": lead, "terms": terms})
        .select(*_PLEDGE_COLUMNS, "role", "met", "lead", *FEATURE_COLUMNS.values())
    )


def train(pledges: DataFrame) -> tuple[dict[str, LogisticRegressionModel], float]:
    """Return the logistic models and the base rate. No model is fit unless both classes occur."""
    train_df = pledges.filter(col("role") == "train")
    met_count, missed_count = train_df.agg(
        count_if("met"), count_if(~col("met"))
    ).first()

    def fit(feature_column: str) -> LogisticRegressionModel:
        examples = train_df.select(
            array_to_vector(col(feature_column)), col("met").cast("double")
        )
        return LogisticRegression(regParam=RIDGE_PENALTY).fit(
            examples.toDF("features", "label")
        )

    models = {
        basis: fit(feature_column)
        for basis, feature_column in FEATURE_COLUMNS.items()
        if met_count and missed_count
    }
    return models, (met_count + 1) / (met_count + missed_count + 2)


def predict(
    pledges: DataFrame, models: Mapping[str, LogisticRegressionModel], base_rate: float
) -> DataFrame:
    """Replace the features with a ``probability`` and its ``basis`` (model name or base rate).

    ``extrapolated`` flags pledges whose lead time is outside the range the models were tested on.
    """
    passthrough_columns = pledges.drop(*FEATURE_COLUMNS.values()).columns
    scored_dfs = []
    for basis, model in models.items():
        features = col(FEATURE_COLUMNS[basis])
        scorable = pledges.filter(features.isNotNull())
        predictions = model.transform(
            scorable.withColumn("features", array_to_vector(features))
        )
        scored_dfs.append(
            predictions.select(
                *passthrough_columns, vector_to_array(col("probability"))[1], lit(basis)
            )
        )
        pledges = pledges.filter(features.isNull())
    scored_dfs.append(
        pledges.select(*passthrough_columns, lit(base_rate), lit("base_rate"))
    )
    is_in_lead_range = col("lead").between(min(LEAD_YEARS), max(LEAD_YEARS))
    renamed_dfs = (
        df.toDF(*passthrough_columns, "probability", "basis") for df in scored_dfs
    )
    return union_by_name(renamed_dfs).withColumn("extrapolated", ~is_in_lead_range)


def build_error_report(
    pledges: DataFrame, models: Mapping[str, LogisticRegressionModel], base_rate: float
) -> DataFrame:
    """Compute each basis's test set Brier score, per ``lead`` and overall (null ``lead``)."""
    test_df = pledges.filter(col("role") == "test")
    model_sets = [{}, *({basis: model} for basis, model in models.items())]
    squared_error = (col("probability") - col("met").cast("double")) ** 2
    return (
        union_by_name(
            predict(test_df, model_set, base_rate) for model_set in model_sets
        )
        .groupingSets([["basis", "lead"], ["basis"]], "basis", "lead")
        .agg(count("*").alias("test_rows"), avg(squared_error).alias("brier_score"))
    )


def _compute_timeline_signals(
    pledges: DataFrame, timelines: DataFrame, current_year: int
) -> DataFrame:
    """Compute each pledge's outcome and trend features for every timeline with its baseline."""
    deadline = col("target_year")
    remaining_fraction = 1 - col("target_value") / 100
    baseline = try_element_at("amounts", "baseline_year")
    actual = try_element_at("amounts", deadline)
    lead = LEAD_YEARS.start + pmod(F.hash("target_id"), len(LEAD_YEARS))
    cutoff_year = when(actual.isNull(), least(lit(current_year), deadline - 1))
    tracked = (
        skew_join(pledges, timelines, "actor_id")
        .filter(baseline > 0)
        .withColumn(
            "origin", greatest(cutoff_year.otherwise(deadline - lead), "baseline_year")
        )
    )
    years_left = deadline - col("origin")
    growth = coalesce("growth", lit(0.0))
    log_gap = (
        col("level")
        - log(baseline)
        - log(greatest(remaining_fraction, lit(_RESIDUAL_FRACTION)))
    )
    signals = array(
        # Projected gap to the target at the current trend, scaled by sqrt(years) as a random walk.
        clamp((log_gap + growth * years_left) / sqrt(years_left), -0.3, 0.3),
        # Annual reduction rate required to reach the target.
        clamp(log_gap / years_left, -0.2, 0.2),
        clamp(growth, -0.1, 0.1),
        remaining_fraction,
        when(is_national(), 1.0).otherwise(0.0),
    )
    return with_robust_trend(tracked, col("origin")).select(
        "target_id",
        actual.isNotNull().alias("has_outcome"),
        "history",
        "datasource_id",
        "units",
        (actual <= baseline * remaining_fraction).alias("met"),
        years_left.alias("lead"),
        signals.alias("signals"),
    )
