"""Test the models against NumPy reference results and on held-out data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from carbonframe import equivalent_sql
from carbonframe.operators.regression import fit_least_squares
from carbonframe.plans.models import attainment, estimation, forecast, queries
from carbonframe.plans.series.timelines import current_totals
from carbonframe.sources.tables import create_local_df, read_table, read_tables
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.odd_tables import read_rows

TOTALS_SCHEMA = (
    "actor_id string, year int, units string, datasource_id string, amount double"
)


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, equivalent_sql.load(name)).to_pylist()


def load_time_series(data_dir: str) -> dict[tuple, dict[int, float]]:
    amounts = defaultdict(dict)
    for row in run_reference_sql(data_dir, "current_totals"):
        amounts[row["actor_id"], row["units"], row["datasource_id"]][row["year"]] = row[
            "amount"
        ]
    return amounts


def median_abs_log_error(pairs) -> float:
    return np.median([abs(np.log(estimate / actual)) for estimate, actual in pairs])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_elasticities_match_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actor_types = {actor["id"]: actor["type"] for actor in read_rows(data_dir, "actor")}
    groups = defaultdict(list)
    for row in run_reference_sql(data_dir, "kaya_factors"):
        values = (
            row["amount"],
            row["population"],
            row["gdp_per_person"],
            row["energy_per_gdp"],
        )
        groups[actor_types.get(row["actor_id"]), row["units"]].append(np.log(values))

    expected = []
    for (actor_type, units), rows in groups.items():
        if actor_type and len(rows) >= 30:
            response, *predictors = np.transpose(rows)
            design_matrix = np.column_stack([np.ones(len(rows)), *predictors])
            coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, response)
            r_squared = 1 - residual / (len(rows) * response.var())
            expected.append((actor_type, units, len(rows), *coefficients, r_squared))
    assert expected
    assert_rows(queries.fit_driver_elasticities(spark, data_dir), expected)


def test_degenerate_fits_have_null_coefficients(spark):
    points = [(0.1 * i, 0.3 * (i * i % 7)) for i in range(40)]
    rows = [("collinear", a, 3 * a + 1, b) for a, b in points]
    rows += [("constant", a, 0.7, b) for a, b in points] + [
        ("flat", a, b, 0.1) for a, b in points
    ]
    rows += [("exact", a, b, 1 + 2 * a - b) for a, b in points]
    df = create_local_df(spark, rows, "name string, a double, b double, y double")
    expected = [
        (name, 40, None, None, None, None) for name in ("collinear", "constant", "flat")
    ]
    fits_df = fit_least_squares(df, ["name"], "y", ["a", "b"])
    assert_rows(fits_df, [*expected, ("exact", 40, 1.0, 2.0, -1.0, 1.0)])


def test_estimates_beat_per_capita_baseline_on_held_out_actors(
    spark, medium_dir, tmp_path
):
    rows = queries.estimate_missing_totals(spark, medium_dir, str(tmp_path)).collect()
    population = {
        (row["actor_id"], row["year"]): row["population"]
        for row in run_reference_sql(medium_dir, "current_context")
        if all((row[name] or 0) > 0 for name in ("population", "gdp", "energy"))
    }
    assert sorted(row[:2] for row in rows) == sorted(population)
    assert all(0 < row.predicted < np.inf for row in rows)

    per_capita = np.median(
        [row.actual / population[row[:2]] for row in rows if row.role == "train"]
    )
    test_rows = [row for row in rows if row.role == "test"]
    error = median_abs_log_error((row.predicted, row.actual) for row in test_rows)
    assert error < 0.85 * median_abs_log_error(
        (per_capita * population[row[:2]], row.actual) for row in test_rows
    )
    (report,) = read_rows(tmp_path, "estimate_errors")
    assert report["model_error"] == pytest.approx(error, rel=0.02)


@pytest.mark.parametrize("training_rows", [0, 1, 3])
def test_estimates_with_few_training_rows_do_not_leak_test_data(spark, training_rows):
    schema = "role string, actual double, population double, gdp double, energyconsumption double"
    rows = [
        ("train", 5.0 * size, size, size, 1.0)
        for size in (1.0, 2.0, 4.0)[:training_rows]
    ]
    examples_df = create_local_df(spark, [*rows, ("test", 1e9, 1.0, 1.0, 1.0)], schema)
    scored_df = estimation.predict(examples_df, estimation.train(examples_df)).filter(
        "role = 'test'"
    )
    assert scored_df.first().predicted == (
        pytest.approx(5, rel=1e-3) if training_rows else None
    )


def test_forecasts_beat_naive_last_value_baseline(spark, medium_dir, tmp_path):
    amounts = load_time_series(medium_dir)
    rows = queries.forecast_totals(spark, medium_dir, str(tmp_path)).collect()
    expected = [
        (actor, year, units, source, by_year.get(year))
        for (actor, units, source), by_year in amounts.items()
        if by_year.get(2020, 0) > 0
        and sum(year <= 2020 and amount > 0 for year, amount in by_year.items()) >= 6
        for year in (2021, 2022, 2023)
    ]
    assert_rows([row[:5] for row in rows], expected)
    test_rows = [row for row in rows if (row.actual or 0) > 0]
    baseline_pairs = (
        (amounts[r.actor_id, r.units, r.datasource_id][2020], r.actual)
        for r in test_rows
    )
    assert median_abs_log_error(
        (row.forecast, row.actual) for row in test_rows
    ) < median_abs_log_error(baseline_pairs)
    assert len(read_rows(tmp_path, "forecast_errors")) == 3


def test_forecast_ignores_unit_error_outlier_and_data_after_cutoff(spark):
    amounts = {year: 100 * 1.1 ** (year - 2020) for year in range(2010, 2020)}
    amounts |= {2020: 100_000.0, 2021: 1.0}
    rows = [("A", year, "t", "s", amount) for year, amount in amounts.items()]
    forecasts_df = forecast.forecast(create_local_df(spark, rows, TOTALS_SCHEMA), 2020)
    assert_rows(
        forecasts_df.select("year", "forecast"),
        [(2021, 110.0), (2022, 121.0), (2023, 133.1)],
    )


def test_clusters_converge_and_improve_on_initialization(spark, medium_dir, tmp_path):
    trajectories = {}
    for key, by_year in load_time_series(medium_dir).items():
        decade = np.array([by_year.get(year, 0) for year in range(2011, 2021)])
        if 0 < decade.min() and decade.max() <= 10 * decade.min():
            trajectories[key] = decade / decade.mean()
    rows = collect_rows(queries.cluster_trajectories(spark, medium_dir, str(tmp_path)))
    assert sorted(row[:3] for row in rows) == sorted(trajectories)

    points = np.array([trajectories[row[:3]] for row in rows])
    labels = np.array([row[3] for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[4] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    quartiles = np.array_split(points[np.argsort(points[:, -1] / points[:, 0])], 4)
    assert (assigned_distances**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )
    for cluster in read_rows(tmp_path, "trajectory_clusters"):
        assert cluster["mean_shape"] == pytest.approx(centroids[cluster["cluster"]])
    assert_rows(queries.cluster_trajectories(spark, medium_dir), rows)


def test_attainment_model_beats_base_rate_on_held_out_actors(
    spark, large_dir, tmp_path
):
    rows = queries.predict_target_attainment(spark, large_dir, str(tmp_path)).collect()
    assert len({row.target_id for row in rows}) == len(rows)
    assert all(0 < row.probability < 1 for row in rows)
    assert {row.basis for row in rows if row.role == "open"} == {"trend", "terms"}
    assert len({row.probability for row in rows if row.basis == "terms"}) > 10
    assert all(row.extrapolated for row in rows if row.target_year > 2031)

    train_rows, test_rows = (
        [row for row in rows if row.role == role] for role in ("train", "test")
    )
    assert not {row.actor_id for row in train_rows} & {
        row.actor_id for row in test_rows
    }
    base_rate = np.mean([row.met for row in train_rows])
    brier_score = np.mean([(row.probability - row.met) ** 2 for row in test_rows])
    assert brier_score < 0.8 * np.mean(
        [(base_rate - row.met) ** 2 for row in test_rows]
    )
    errors = read_rows(tmp_path, "attainment_errors")
    brier_by_lead = {
        row["lead"]: row["brier_score"] for row in errors if row["basis"] == "trend"
    }
    assert brier_by_lead.keys() == {None, *(row.lead for row in test_rows)}
    assert brier_by_lead[None] == pytest.approx(brier_score)


def test_attainment_model_trains_on_one_example_per_class(spark):
    rows = [("train", True, 2, [0.0], [0.0]), ("train", False, 2, [1.0], [1.0])]
    schema = (
        "role string, met boolean, lead int, signals array<double>, terms array<double>"
    )
    pledges_df = create_local_df(spark, rows, schema)
    scored_df = attainment.predict(pledges_df, *attainment.train(pledges_df))
    assert_rows(
        scored_df.select("met", col("probability") > 0.5),
        [(True, True), (False, False)],
    )


def test_attainment_features_have_no_label_leakage(spark, odd_dir):
    targets_df, actors_df = read_tables(spark, odd_dir, "targets", "actor")
    due_targets_df = targets_df.filter("target_year = 2020")
    totals_df = current_totals(read_table(spark, odd_dir, "annual_series"))
    perturbed_totals_df = totals_df.withColumn(
        "amount", expr("if(year >= 2019, 1e12, amount)")
    )
    features_df = attainment.build_pledge_features(
        due_targets_df, totals_df, actors_df, 2023
    )
    perturbed_features_df = attainment.build_pledge_features(
        due_targets_df, perturbed_totals_df, actors_df, 2023
    )
    has_label = col("met").isNotNull()
    expected = collect_rows(
        features_df.filter(has_label).select("target_id", "signals")
    )
    assert expected
    assert_rows(
        perturbed_features_df.filter(has_label).select("target_id", "signals"), expected
    )
