"""Exact nearest-neighbour search by great-circle distance, without a per-group cross join.

Sites are indexed in a hierarchical grid. Each point traverses it from coarse to fine, pruning the
cells that cannot contain a site at least as close as the best candidate found so far.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
)

from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize

EARTH_RADIUS = 6_371_000

# A cell is 2**level arcminutes wide and high. A cell covers the whole globe at the first level and
# a single position at the last.
_GRID_LEVELS = (15, 12, 9, 6, 3, 0)
_POSITION_COLUMNS = ("north", "east")
_AXES = ("x", "y", "z")
# Distances are rounded to metres, so a slightly more distant site may still tie.
_DISTANCE_TOLERANCE = 2 / EARTH_RADIUS


def find_nearest_sites(points: DataFrame, sites: DataFrame, group: str) -> DataFrame:
    """Find the nearest ``site`` and its distance in ``metres`` per distinct group and position.

    Positions are integer arcminutes ``north`` and ``east``. Only sites in the same ``group`` are
    considered, and ties are broken by the lowest ``site``. Groups without sites produce no rows.
    """
    point_keys = [group, *_POSITION_COLUMNS]
    cartesian_sites = materialize(
        keep_first(sites, point_keys, ["site"]).select("*", *_to_cartesian())
    )
    frontier = (
        points.select(*point_keys)
        .distinct()
        .select("*", *_to_cartesian(), _grid_cell(_GRID_LEVELS[0]))
    )
    for parent_level, level in pairwise(_GRID_LEVELS):
        # 3D bounding boxes need no special handling at the poles or the antimeridian.
        cells = cartesian_sites.groupBy(
            group, _grid_cell(parent_level), _grid_cell(level).alias("inner")
        ).agg(
            struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(struct("site", *_AXES)).alias("sample"),
        )
        sample_distance = _euclidean_norm(
            col(axis) - col("sample")[axis] for axis in _AXES
        )
        box_distance = _euclidean_norm(
            col(axis) - greatest(col("low")[axis], least(col("high")[axis], axis))
            for axis in _AXES
        )
        candidate_cells = (
            skew_join(frontier, cells, [group, "cell"])
            .withColumn(
                "best", F.min(sample_distance).over(Window.partitionBy(*point_keys))
            )
            .filter(box_distance <= col("best") + _DISTANCE_TOLERANCE)
        )
        frontier = candidate_cells.select(
            *point_keys, *_AXES, col("inner").alias("cell")
        )
    metres = F.round(
        2 * EARTH_RADIUS * asin(least(sample_distance / 2, lit(1.0)))
    ).cast("bigint")
    candidate_sites = candidate_cells.select(
        *point_keys, metres.alias("metres"), "sample.site"
    )
    return keep_first(candidate_sites, point_keys, ["metres", "site"])


def _to_cartesian() -> list[Column]:
    latitude, longitude = (radians(col(name) / 60) for name in _POSITION_COLUMNS)
    components = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return [component.alias(axis) for component, axis in zip(components, _AXES)]


def _grid_cell(level: int) -> Column:
    row, column = (
        shiftright(col(name) + 180 * 60, level) for name in _POSITION_COLUMNS
    )
    return (shiftleft(row, _GRID_LEVELS[0]) + column).alias("cell")


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
