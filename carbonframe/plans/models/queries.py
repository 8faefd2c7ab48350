"""Train and apply the models on a directory of Parquet tables."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from carbonframe.plans import defaults
from carbonframe.plans.models import (
    attainment,
    elasticities,
    estimation,
    forecast,
    trajectories,
)
from carbonframe.plans.series import kaya
from carbonframe.plans.series.timelines import (
    ACTOR_YEAR_KEYS,
    SERIES_KEYS,
    TOTAL_KEYS,
    current_totals,
)
from carbonframe.sources import files
from carbonframe.sources.tables import read_table, read_tables
from carbonframe.workspace import materialize, new_scratch_path, publish

Model = TypeVar("Model")


def fit_driver_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elasticities of emissions with respect to population, wealth and energy intensity."""
    series, actors = read_tables(spark, data_dir, "annual_series", "actor")
    return elasticities.fit_elasticities(kaya.compute_kaya_factors(series), actors)


def estimate_missing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate totals for places that report none.

    Saves ``totals_model``, scores with the reloaded model and writes the table ``estimate_errors``.
    """
    artifact_dir = output_dir or new_scratch_path(spark, "totals_model")
    examples = materialize(
        estimation.build_examples(read_table(spark, data_dir, "annual_series"))
    )
    model = _save_and_reload(
        estimation.train(examples), files.join(artifact_dir, "totals_model")
    )
    scored = estimation.predict(examples, model)
    publish(artifact_dir, estimate_errors=estimation.error_report(scored))
    return scored.select(*ACTOR_YEAR_KEYS, "role", "actual", "predicted")


def forecast_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: int = defaults.LAST_TRAINING_YEAR,
) -> DataFrame:
    """Forecast totals three years past ``origin``. Writes the table ``forecast_errors``."""
    totals = current_totals(read_table(spark, data_dir, "annual_series"))
    forecasts = materialize(forecast.forecast(totals, origin))
    publish(output_dir, forecast_errors=forecast.error_report(forecasts))
    return forecasts.select(*TOTAL_KEYS, "actual", "forecast")


def cluster_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = defaults.LAST_TRAINING_YEAR,
) -> DataFrame:
    """Cluster time series by their ten-year shape. Writes the table ``trajectory_clusters``."""
    totals = current_totals(read_table(spark, data_dir, "annual_series"))
    clustered = trajectories.cluster_shapes(
        trajectories.build_shape_vectors(totals, last_year)
    )
    publish(output_dir, trajectory_clusters=trajectories.summarize_clusters(clustered))
    return clustered.select(*SERIES_KEYS, "cluster", "distance")


def predict_target_attainment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = defaults.LAST_INVENTORY_YEAR,
) -> DataFrame:
    """Predict the probability that each pledge will be met, as of ``as_of_year``.

    Saves ``attainment_models`` and writes the table ``attainment_errors``.
    """
    artifact_dir = output_dir or new_scratch_path(spark, "attainment_models")
    targets, series, actors = read_tables(
        spark, data_dir, "targets", "annual_series", "actor"
    )
    features = attainment.build_pledge_features(
        targets, current_totals(series), actors, as_of_year
    )
    pledges = materialize(features)
    trained_models, base_rate = attainment.train(pledges)
    models = {
        basis: _save_and_reload(
            model, files.join(artifact_dir, "attainment_models", basis)
        )
        for basis, model in trained_models.items()
    }
    publish(
        artifact_dir,
        attainment_errors=attainment.build_error_report(pledges, models, base_rate),
    )
    return attainment.predict(pledges, models, base_rate)


def _save_and_reload(model: Model | None, path: str) -> Model | None:
    """Save and reload the model, which verifies the saved copy and drops the training summary."""
    if model is None:
        return None
    model.write().overwrite().save(path)
    return type(model).load(path)
