"""Tree traversal over a table of ``id`` and ``parent`` that may have missing parents or cycles.

Two optimizations keep traversal cheap. Only inner nodes (nodes with children) take part in the
iteration; the leaves, nearly all rows of a place table, are joined once at the end. Each iteration
also self-joins the previous result (pointer jumping), so a chain of length n takes log4(n)
iterations. Ids must be unique and non-null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    count,
    element_at,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    some,
    struct,
    when,
    zeroifnull,
)

from carbonframe.operators.dedupe import keep_first
from carbonframe.operators.joins import skew_join, union_by_name
from carbonframe.session import run_concurrently
from carbonframe.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# Combines the value accumulated on the lower segment of a path with that of the segment above it.
Fold = Callable[[Column, Column], Column]

# The factor by which each iteration multiplies the path length.
GROWTH_FACTOR = 4

# Ancestor paths of up to this many nodes are cheaper to list in full than to traverse per key.
SHORT_PATH_LENGTH = GROWTH_FACTOR**2


def topmost(lower: Column, upper: Column) -> Column:
    """Fold function that keeps the value of the highest node reached."""
    return upper


def get_inner_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have at least one child."""
    return nodes.join(_parent_ids(nodes), "id", "semi")


def get_leaf_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have no children."""
    return nodes.join(_parent_ids(nodes), "id", "anti")


def walk_to_root(
    nodes: DataFrame, folds: Mapping[str, Fold] | None = None
) -> DataFrame:
    """Traverse upward from every node until the parent is null or unknown.

    Returns one row per node with ``id``, ``top`` (the last node reached), ``steps`` and ``looped``.
    Each column named in ``folds`` is aggregated along the path by its function, which must be
    associative. If the path enters a cycle, ``top``, ``steps`` and the folded columns are null.
    Any other columns of ``nodes`` pass through.
    """
    folds = folds or {}
    is_unfinished = col("next").isNotNull()
    walker = _TreeWalker(folds)
    inner_walks = walker.walk_inner_nodes(nodes, _has_unfinished_acyclic_walks)
    result_cols = {
        name: when(~is_unfinished, col(name)) for name in ("top", "steps", *folds)
    }
    return (
        walker.extend(walker.start(nodes), inner_walks)
        .withColumns({**result_cols, "looped": is_unfinished})
        .drop("next")
    )


def assign_cycle_ids(cyclic_nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``on_loop`` and ``loop_id`` for nodes whose paths all enter a cycle.

    ``loop_id`` is the smallest id in the cycle.
    """
    walks = _TreeWalker({"loop_id": least}).walk_inner_nodes(
        cyclic_nodes.withColumn("loop_id", col("id")), lambda reach: count("*") > reach
    )
    # Walks this long all end on a cycle, and those that started on one have visited all its nodes.
    end_ids = walks.select(col("top").alias("id")).distinct()
    members = walks.select("id", "loop_id").join(end_ids, "id", "semi")
    with_top = cyclic_nodes.join(
        walks.select(col("id").alias("parent"), "top"), "parent"
    )
    return (
        skew_join(with_top, members.withColumnRenamed("id", "top"), "top")
        .join(members.select("id", lit(True).alias("member")), "id", "left")
        .select("id", col("member").isNotNull().alias("on_loop"), "loop_id")
    )


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return the ``id`` and ``loop_id`` of every node that is its own ancestor."""
    walks = walk_to_root(
        nodes.select("id", "parent", col("parent").alias("own_parent"))
    )
    cyclic_nodes = materialize(
        walks.filter("looped").select("id", col("own_parent").alias("parent"))
    )
    return materialize(
        assign_cycle_ids(cyclic_nodes).filter("on_loop").select("id", "loop_id")
    )


def aggregate_subtrees(
    nodes: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its sum, minimum or maximum over the subtree.

    Adds the subtree's ``height`` and the node's ``depth``, which is null on and below cycles.
    Aggregates are undefined for nodes on a cycle. After each iteration, a node has aggregated all
    descendants within ``reach`` levels; the next iteration propagates that partial result to the
    ancestors one, two and three times ``reach`` levels above.
    """
    is_inner = col("is_inner")
    is_self = col("hops") == 0
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    state = materialize(
        nodes.join(_parent_ids(nodes).withColumn("is_inner", lit(True)), "id", "left")
        .groupBy(when(is_inner, col("id")).otherwise(col("parent")).alias("id"))
        .agg(
            *agg_exprs,
            F.max(is_inner.isNull().cast("int")).alias("height"),
            F.max(when(is_inner, col("parent"))).alias("next"),
            F.max(when(is_inner, 0)).alias("steps"),
        )
        .dropna(subset="steps")
    )
    walker = _TreeWalker({"stops": concat})
    reach = 1
    should_continue = True
    while should_continue:
        walks = state.withColumns({"top": col("id"), "stops": array("id")})
        aggregated = (
            walker.extend(
                walks, walks.drop("height", *agg_funcs), times=GROWTH_FACTOR - 1
            )
            .select(
                posexplode_outer("stops").alias("hops", "id"), *state.drop("id").columns
            )
            .groupBy("id")
            .agg(
                *agg_exprs,
                F.max(col("height") + col("hops") * reach).alias("height"),
                *(
                    F.max(when(is_self, col(name))).alias(name)
                    for name in ("next", "steps")
                ),
            )
        )
        reach *= GROWTH_FACTOR
        state, metrics = materialize_with_metrics(
            aggregated, goes_on=_has_unfinished_acyclic_walks(reach)
        )
        should_continue = metrics["goes_on"]

    subtree = col("_own")
    return (
        nodes.join(
            state.select("id", struct("height", *agg_funcs).alias("_own")), "id", "left"
        )
        .join(
            state.select(col("id").alias("parent"), "next", "steps"), "parent", "left"
        )
        .withColumns({name: coalesce(subtree[name], name) for name in agg_funcs})
        .select(
            *nodes.columns,
            zeroifnull(subtree["height"]).alias("height"),
            when(col("next").isNull(), zeroifnull(col("steps") + 1)).alias("depth"),
        )
    )


def build_ancestor_forest(
    nodes: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the nodes at or above any ``parent`` in ``df``, for each combination of ``keys``.

    The result is a single forest whose ``id`` and ``parent`` are structs of the keys and a node id.
    """
    edges = get_inner_nodes(nodes).select("id", "parent")
    start_nodes = df.select(*keys, col("parent").alias("id"))
    reachable = _propagate_along_edges(edges, start_nodes, keys).join(edges, "id")
    return reachable.select(
        composite_node_key(keys, "id").alias("id"),
        composite_node_key(keys, "parent").alias("parent"),
    )


def composite_node_key(keys: Sequence[str], node_col: str) -> Column:
    """Return the struct that identifies ``node_col`` in :func:`build_ancestor_forest`."""
    return struct(*keys, col(node_col).alias("id"))


def find_nearest_marked_ancestor(
    nodes: DataFrame, df: DataFrame, marked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the nearest marked ``ancestor_id`` at or above each ``parent``, and its ``distance``.

    A node is marked if ``marked`` contains its ``id`` under the row's ``keys``; such entries must
    be unique. Both columns are null if there is no marked ancestor.

    Short ancestor paths are computed once for all keys and joined. Only longer paths are traversed
    per key.
    """
    lineages = _TreeWalker({"lineage": _concat_lineages}).walk_inner_nodes(
        nodes.withColumn("lineage", array("id")),
        lambda reach: some(_is_lineage_incomplete(reach))
        & lit(reach < SHORT_PATH_LENGTH),
    )
    lineages = lineages.withColumnRenamed("id", "parent")
    is_long = _is_lineage_incomplete(SHORT_PATH_LENGTH)
    ancestors = lineages.filter(~is_long).select(
        "parent", posexplode("lineage").alias("steps", "id")
    )
    start_nodes = df.select(*keys, "parent").distinct()
    candidates = (
        start_nodes.join(ancestors, "parent")
        .join(marked, [*keys, "id"], "semi")
        .selectExpr(*keys, "parent", "steps + 1 AS distance", "id AS ancestor_id")
    )
    nearest = keep_first(candidates, [*keys, "parent"], ["distance"])
    if not lineages.filter(is_long).isEmpty():
        deep_nodes = start_nodes.join(lineages.filter(is_long), "parent", "semi")
        nearest = nearest.unionByName(_walk_to_marked(nodes, deep_nodes, marked, keys))
    nearest = nearest.select(*keys, "parent", "ancestor_id", "distance")
    return skew_join(df, nearest, [*keys, "parent"], "left")


def propagate_to_descendants(
    nodes: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Copy to each node the row of the nearest ``id`` at or above it, per combination of ``keys``.

    ``id`` is replaced with the receiving node's id, and ``distance`` is the number of edges between
    the two nodes.
    """
    return _propagate_along_edges(nodes.select("parent", "id"), df, keys)


def build_ancestor_table(nodes: DataFrame) -> DataFrame:
    """Build the closure table: ``id``, ``ancestor_id`` and ``distance`` (0 for the node itself).

    Its size is quadratic in the chain length, so prefer the other traversals where they suffice.
    """
    nodes = nodes.select("id", "parent")
    lineages = _TreeWalker({"lineage": _concat_lineages}).walk_inner_nodes(
        nodes.withColumn("lineage", array("id")),
        lambda reach: some(_is_lineage_incomplete(reach)),
    )
    ancestor_pairs = (
        nodes.join(lineages.select(col("id").alias("parent"), "lineage"), "parent")
        .select("id", posexplode("lineage").alias("position", "ancestor_id"))
        .filter(col("ancestor_id") != col("id"))
        .select("id", "ancestor_id", col("position") + 1)
    )
    self_pairs = nodes.select(
        "id", col("id").alias("ancestor_id"), lit(0).alias("distance")
    )
    return self_pairs.union(ancestor_pairs)


def _walk_to_marked(
    nodes: DataFrame, start_nodes: DataFrame, marked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``start_nodes`` that reach a marked node at any distance, with the nearest one."""
    forest = build_ancestor_forest(nodes, start_nodes, keys)
    targets = marked.select(
        composite_node_key(keys, "id").alias("id"), col("id").alias("ancestor_id")
    )
    parent_if_unmarked = when(col("ancestor_id").isNull(), col("parent"))
    truncated = materialize(
        forest.join(targets, "id", "left").withColumn("parent", parent_if_unmarked)
    )
    return (
        walk_to_root(truncated, {"ancestor_id": topmost})
        .dropna(subset="ancestor_id")
        .select("id.*", "ancestor_id", (col("steps") + 1).alias("distance"))
        .withColumnRenamed("id", "parent")
        .join(start_nodes, [*keys, "parent"], "semi")
    )


def _is_lineage_incomplete(reach: int) -> Column:
    # A lineage shorter than its walk has revisited a node and is therefore complete.
    return col("next").isNotNull() & (size("lineage") == reach)


def _has_unfinished_acyclic_walks(reach: int) -> Column:
    # Every acyclic walk of fewer than ``reach`` nodes has finished. A longer one would contain a
    # walk of exactly ``reach - 1`` nodes, so if there is no such walk, only cycles remain.
    is_unfinished = col("next").isNotNull()
    return some(is_unfinished) & some(~is_unfinished & (col("steps") >= reach - 2))


def _propagate_along_edges(
    edges: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Copy rows from their ``id`` along ``edges``, keeping the nearest per node and ``keys``."""
    jumps, n_jumps = materialize_counted(edges.toDF("origin", "id").dropna())
    seeds = keep_first(df.withColumn("distance", lit(0)), [*keys, "id"], ["distance"])
    (df, n_rows), reach, prev_n_rows = materialize_counted(seeds), 1, None

    def apply_jump(frontier: DataFrame) -> DataFrame:
        joined = frontier.join(jumps.toDF("id", "_landing"), "id")
        return joined.drop("id").withColumnRenamed("_landing", "id")

    while n_jumps and n_rows != prev_n_rows:
        frontiers, next_jumps = [df], jumps
        for _ in range(GROWTH_FACTOR - 1):
            frontiers.append(
                apply_jump(frontiers[-1]).withColumn(
                    "distance", col("distance") + reach
                )
            )
            next_jumps = apply_jump(next_jumps)
        nearest, prev_n_rows = (
            keep_first(union_by_name(frontiers), [*keys, "id"], ["distance"]),
            n_rows,
        )
        (df, n_rows), (jumps, n_jumps) = run_concurrently(
            edges.sparkSession,
            [partial(materialize_counted, table) for table in (nearest, next_jumps)],
        )
        reach *= GROWTH_FACTOR
    return df


def _concat_lineages(lower: Column, upper: Column) -> Column:
    # After revisiting a node, a walk finds no new ones, so checking the last node detects repeats.
    has_duplicates = array_contains(lower, element_at(upper, -1))
    return when(has_duplicates, array_union(lower, upper)).otherwise(
        concat(lower, upper)
    )


def _parent_ids(nodes: DataFrame) -> DataFrame:
    return nodes.select(col("parent").alias("id")).distinct()


class _TreeWalker:
    """Extends walks stored as rows of ``id``, ``top``, ``steps``, folded columns and ``next``."""

    def __init__(self, folds: Mapping[str, Fold]):
        self._folded = list(folds)
        upper, next_id = col("_upper"), col("next")
        is_matched = upper["id"].isNotNull()
        # Finished walks use their own id as the join key to avoid skew on null.
        self._leads_on = (coalesce(next_id, "id") == upper["id"]) & next_id.isNotNull()
        combined = {
            "top": upper["top"],
            "steps": col("steps") + 1 + upper["steps"],
            **{name: fold(col(name), upper[name]) for name, fold in folds.items()},
        }
        self._updates = {
            "next": upper["next"],
            **{
                name: when(is_matched, expr).otherwise(col(name))
                for name, expr in combined.items()
            },
        }

    def start(self, nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr("*", "id AS top", "0 AS steps").withColumnRenamed(
            "parent", "next"
        )

    def extend(
        self, walks: DataFrame, extensions: DataFrame, times: int = 1
    ) -> DataFrame:
        """Append to each walk the one in ``extensions`` that starts at its next node."""
        upper = extensions.selectExpr("struct(*) AS _upper")
        for _ in range(times):
            joined = walks.join(upper, self._leads_on, "left")
            walks = joined.withColumns(self._updates).drop("_upper")
        return walks

    def walk_inner_nodes(
        self, nodes: DataFrame, should_continue: Callable[[int], Column]
    ) -> DataFrame:
        """Extend the walks while the aggregate expression ``should_continue(reach)`` is true.

        ``reach`` is the number of nodes that an unfinished walk has visited.
        """
        walks = self.start(get_inner_nodes(nodes.select("id", "parent", *self._folded)))
        reach = 1
        while True:
            reach *= GROWTH_FACTOR
            extended = self.extend(walks, walks, times=GROWTH_FACTOR - 1)
            walks, metrics = materialize_with_metrics(
                extended, goes_on=should_continue(reach)
            )
            if not metrics["goes_on"]:
                return walks
