"""Exact k-nearest-neighbour (kNN) search within groups, without a per-group cross join.

Points are sorted along a Z-order curve. Adjacent points on the curve give each point an initial
search radius, and each contiguous run has a compact bounding box. Nested runs form a balanced tree
regardless of the data distribution. All points traverse the tree together, pruning boxes outside
their search radius. The upper levels are small enough to broadcast. The lower levels are packed
into bundles, so each point is shuffled only once, to the few bundles near it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from carbonframe.operators.joins import skew_join
from carbonframe.operators.ordering import with_position
from carbonframe.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

# A box at level l contains up to 2 ** (l * BRANCH_BITS) sites, so level 0 is the individual sites.
BRANCH_BITS = 3
# Each box at this level is stored as a bundle: a single row containing all of its sites.
BUNDLE_LEVEL = 3
# Initial search radii are computed over curve segments of at most 2 ** STRETCH_BITS sites.
STRETCH_BITS = 12


def find_nearest_neighbours(
    points: DataFrame, groups: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its group, or all of them if there are fewer.

    Each point must have finite ``axes`` and an ``id`` (which may be a struct) unique in its group.
    Returns ``groups``, ``id``, a 1-based ``rank``, ``neighbour`` and the Euclidean ``distance``.
    Ties are broken by the lowest id. Any number of points may share a position. Points with a null
    group produce no rows.
    """
    position_keys = [*groups, *axes]
    points = materialize(points.select("id", *position_keys))
    # Search for k + 1 because a point matches itself. Only that many ids per position are needed.
    search_k = k + 1
    duplicate_rank = row_number().over(Window.partitionBy(*position_keys).orderBy("id"))
    capped_points = points.withColumn("copy", duplicate_rank).filter(
        col("copy") <= search_k
    )
    sites, metrics = materialize_with_metrics(
        _with_initial_bounds(
            _with_z_order(capped_points, groups, axes), groups, axes, search_k
        ),
        last=F.max("number"),
    )

    root_level = -(-(metrics["last"] or 0).bit_length() // BRANCH_BITS)
    bundles = materialize(_build_bundles(sites, groups, axes))
    query_keys = [*groups, "number"]
    frontier = sites.filter(col("copy") == 1).selectExpr(
        *query_keys, *axes, "bound", "0 AS box"
    )
    for boxes in _build_upper_levels(bundles, root_level, groups, axes):
        frontier = _expand_frontier(frontier, boxes, groups, axes, search_k)

    candidate = struct(_distance_to_site(col("site"), axes).alias("distance"), "id")
    nearest = (
        frontier.join(bundles.select(*groups, "box", "runs"), [*groups, "box"])
        .select(*query_keys, *axes, "bound", inline("runs"))
        .filter(_distance_to_box(axes) <= col("bound"))
        .select(*query_keys, *axes, "bound", inline("members"))
        .select(*query_keys, *axes, "bound", candidate.alias("found"))
        .filter(col("found.distance") <= col("bound"))
        .withColumn(
            "place", row_number().over(Window.partitionBy(*query_keys).orderBy("found"))
        )
        .filter(col("place") <= search_k)
        .groupBy(*query_keys)
        .agg(
            *(first(axis).alias(axis) for axis in axes),
            sort_array(collect_list("found")).alias("nearest"),
        )
    )
    neighbours = F.slice(F.filter("nearest", lambda x: x["id"] != col("id")), 1, k)
    return (
        skew_join(points, nearest, position_keys)
        .select(*groups, "id", posexplode(neighbours))
        .selectExpr(
            *groups, "id", "pos + 1 AS rank", "col.id AS neighbour", "col.distance"
        )
    )


def _with_z_order(
    sites: DataFrame, groups: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Add each site's Morton code (``curve``) and 0-based Z-order index per group (``number``)."""
    bits_per_axis = min(62 // len(axes), 52)
    extents = sites.groupBy(*groups).agg(
        struct(*(F.min(axis).alias(axis) for axis in axes)).alias("corner"),
        array_max(array(*(F.max(axis) - F.min(axis) for axis in axes))).alias("width"),
    )
    grid_coords = {
        f"step_{index}": floor(
            try_divide(col(axis) - col("corner")[axis], "width") * 2**bits_per_axis
        )
        for index, axis in enumerate(axes)
    }
    quantized = skew_join(sites, extents, groups).withColumns(
        {
            name: least(coord, lit(2**bits_per_axis - 1))
            for name, coord in grid_coords.items()
        }
    )
    morton_code_sql = " + ".join(
        f"aggregate(sequence(0, {bits_per_axis - 1}), 0L, (code, bit) ->"
        f" code + shiftleft(bigint(getbit({name}, bit)), bit * {len(axes)} + {index}))"
        for index, name in enumerate(grid_coords)
    )
    encoded = materialize(
        quantized.select(*sites.columns, expr(morton_code_sql).alias("curve"))
    )
    ordered = with_position(encoded, [*groups, "curve", *axes, "copy"])
    group_offsets = ordered.groupBy(*groups).agg(F.min("position").alias("start"))
    index_in_group = (col("position") - col("start")).alias("number")
    return skew_join(ordered, group_offsets, groups).select(
        *encoded.columns, index_in_group
    )


def _with_initial_bounds(
    sites: DataFrame, groups: Sequence[str], axes: Sequence[str], search_k: int
) -> DataFrame:
    """Add ``bound``, a radius containing ``search_k`` sites; infinite if the window has fewer."""
    segment_window = Window.partitionBy(
        *groups, shiftright("number", STRETCH_BITS)
    ).orderBy("number")
    adjacent_sites = collect_list(struct(*axes)).over(
        segment_window.rowsBetween(-2 * search_k, 2 * search_k)
    )
    distances = sort_array(
        transform("beside", lambda site: _distance_to_site(site, axes))
    )
    bound = coalesce(get(distances, search_k - 1), lit(float("inf")))
    return sites.withColumn("beside", adjacent_sites).select(
        *sites.columns, bound.alias("bound")
    )


def _build_bundles(
    sites: DataFrame, groups: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Build the boxes at ``BUNDLE_LEVEL``, nesting their leaf boxes and sites in ``runs``."""
    site = struct(*axes)
    site_boxes = sites.withColumns({"low": site, "high": site, "size": lit(1)})
    return (
        _assign_bounding_box(site_boxes, BUNDLE_LEVEL, groups)
        .groupBy(*groups, "run", "box", shiftright("number", BRANCH_BITS))
        .agg(
            *_bounding_box_aggregates(axes),
            collect_list(struct("id", site.alias("site"))).alias("members"),
        )
        .groupBy(*groups, "run", "box")
        .agg(
            *_bounding_box_aggregates(axes),
            collect_list(struct("low", "high", "members")).alias("runs"),
        )
    )


def _build_upper_levels(
    bundles: DataFrame, top: int, groups: Sequence[str], axes: Sequence[str]
) -> list[DataFrame]:
    """Build the tree levels, ordered from the root (box 0) down to the bundles.

    Each level maps a child box (``inner``) to its parent (``box``).
    """
    levels, boxes = [], bundles.drop("runs")
    for level in range(BUNDLE_LEVEL + 1, top):
        children = _assign_bounding_box(
            boxes.withColumnRenamed("box", "inner"), level, groups
        )
        levels.append(broadcast_if_small(children))
        boxes = levels[-1].groupBy(*groups, "box").agg(*_bounding_box_aggregates(axes))
    root_children = boxes.withColumnRenamed("box", "inner").withColumn("box", lit(0))
    return [broadcast_if_small(root_children), *reversed(levels)]


def _assign_bounding_box(
    children: DataFrame, level: int, groups: Sequence[str]
) -> DataFrame:
    """Assign each site or child box to a ``run`` and a parent ``box`` at the given level.

    Each run is split into two boxes at its largest Z-order discontinuity. A single box would span
    the discontinuity, so none of the points near it could prune that box.
    """
    run_window = Window.partitionBy(*groups, "run")
    morton_code = col("curve")
    is_after_split = morton_code.bitwiseXOR(
        F.min(morton_code).over(run_window)
    ) > morton_code.bitwiseXOR(F.max(morton_code).over(run_window))
    with_runs = children.withColumn("run", shiftright("number", level * BRANCH_BITS))
    return with_runs.withColumn("box", 2 * col("run") + is_after_split.cast("int"))


def _bounding_box_aggregates(axes: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions that merge child boxes into their parent box."""
    return [
        struct(*(F.min(col("low")[axis]).alias(axis) for axis in axes)).alias("low"),
        struct(*(F.max(col("high")[axis]).alias(axis) for axis in axes)).alias("high"),
        F.sum("size").alias("size"),
        F.min("number").alias("number"),
        F.min("curve").alias("curve"),
    ]


def _expand_frontier(
    frontier: DataFrame,
    boxes: DataFrame,
    groups: Sequence[str],
    axes: Sequence[str],
    search_k: int,
) -> DataFrame:
    """Replace each query point's boxes with the child boxes that may contain a nearest neighbour."""
    min_distance = _distance_to_box(axes)
    # The farthest corner of a box with at least search_k sites is an upper bound on the search
    # radius, which keeps the search small for outliers.
    max_distance = when(
        col("size") >= search_k,
        _euclidean_norm(least(*gaps) for gaps in _axis_gaps(axes)),
    )
    new_bound = least(
        "bound", F.min(max_distance).over(Window.partitionBy(*groups, "number"))
    )
    return (
        frontier.join(boxes.drop("number"), [*groups, "box"])
        .filter(min_distance <= col("bound"))
        .withColumn("to_box", min_distance)
        .withColumn("bound", new_bound)
        .filter(col("to_box") <= col("bound"))
        .select(*groups, "number", *axes, "bound", col("inner").alias("box"))
    )


def _axis_gaps(axes: Sequence[str]) -> list[tuple[Column, Column]]:
    return [
        (col("low")[axis] - col(axis), col(axis) - col("high")[axis]) for axis in axes
    ]


def _distance_to_box(axes: Sequence[str]) -> Column:
    return _euclidean_norm(greatest(*gaps, lit(0.0)) for gaps in _axis_gaps(axes))


def _distance_to_site(site: Column, axes: Sequence[str]) -> Column:
    return _euclidean_norm(site[axis] - col(axis) for axis in axes)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    """Return the L2 norm. Rounding is monotonic, so box and site distances need no tolerance."""
    return sqrt(sum(component * component for component in components))
