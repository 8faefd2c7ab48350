"""Test k-nearest-neighbour search against brute-force pairwise distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, randn, when

from carbonframe.operators import neighbours
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.costs import counting_costs


def brute_force_knn(group: str, points: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbour_ids = [
            int(i)
            for i in np.argsort(distances, kind="stable")[: k + 1]
            if i != point_id
        ]
        ranked = enumerate(neighbour_ids[:k], start=1)
        rows += [
            (group, point_id, rank, neighbour, float(distances[neighbour]))
            for rank, neighbour in ranked
        ]
    return rows


@pytest.mark.parametrize("k, stretch_bits", [(5, 12), (11, 3)])
def test_neighbours_match_brute_force(spark, monkeypatch, k, stretch_bits):
    monkeypatch.setattr(neighbours, "STRETCH_BITS", stretch_bits)
    rng = np.random.default_rng(k)
    groups = {
        "all scales": rng.normal(size=(900, 3)) * 10.0 ** rng.integers(-9, 4, (900, 1)),
        "ties": rng.integers(0, 6, (500, 3)).astype(float),
        "one crowded spot": np.vstack([rng.normal(size=(9, 3)), np.zeros((300, 3))]),
        "few": rng.normal(size=(3, 3)),
        "alone": np.ones((1, 3)),
    }
    rows = [
        (name, *row)
        for name, coords in groups.items()
        for row in zip(range(len(coords)), *coords.T)
    ]
    points_df = create_local_df(
        spark, rows, "group string, id int, x double, y double, z double"
    )
    expected = [
        row
        for name, coords in groups.items()
        for row in brute_force_knn(name, coords, k)
    ]
    assert_rows(
        neighbours.find_nearest_neighbours(points_df, ["group"], ["x", "y", "z"], k),
        expected,
    )


def test_shuffled_rows_per_point_are_bounded_in_one_large_group(spark):
    num_points = 40_000
    # One point in fifty is an outlier, far from the main cluster.
    scale = when(col("id") % 50 == 0, 30).otherwise(1)
    axes = {
        axis: randn(seed) * scale for seed, axis in ((10, "x"), (20, "y"), (30, "z"))
    }
    points_df = spark.range(num_points).withColumns({"group": lit("all"), **axes})
    with counting_costs(spark) as costs:
        assert (
            neighbours.find_nearest_neighbours(
                points_df, ["group"], list(axes), 5
            ).count()
            == 5 * num_points
        )
    assert costs.shuffled_rows < 100 * num_points


def test_points_are_not_shuffled_once_per_tree_level(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_points = 40_000
    axes = {axis: randn(seed) for seed, axis in ((10, "x"), (20, "y"), (30, "z"))}
    points_df = spark.range(num_points).withColumns({"group": lit("all"), **axes})
    with counting_costs(spark) as costs:
        result = neighbours.find_nearest_neighbours(
            points_df, ["group"], list(axes), 5
        ).toArrow()
    assert costs.shuffled_rows < 30 * num_points

    coords = points_df.toArrow().to_pandas()[list(axes)].to_numpy()
    sorted_result = result.sort_by([("id", "ascending"), ("rank", "ascending")])
    neighbour_ids = sorted_result["neighbour"].to_numpy().reshape(num_points, 5)
    for point_id in range(0, num_points, 100):
        squared_distances = ((coords - coords[point_id]) ** 2).sum(axis=1)
        assert list(neighbour_ids[point_id]) == list(np.argsort(squared_distances)[1:6])
