"""Self-join of 64-bit fingerprints within a Hamming distance, using a binary trie.

The trie is traversed in pairs of nodes, and a pair is pruned once the distance between its prefixes
exceeds the budget. One half of a matching pair holds at most half of its differing bits, so the
trie is traversed twice, once with each half as the high bits, and the high bits get half the
budget. This prunes early, where the trie is dense, without missing any edge.

Spark traverses the top of the trie with joins, going deeper wherever nodes are too large for one
task. Each remaining node pair is then traversed down to the leaves within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from carbonframe.operators.joins import union_by_name
from carbonframe.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

FINGERPRINT_BITS = 64
HALF_BITS = FINGERPRINT_BITS // 2
# Number of trie levels Spark descends per iteration. Must divide HALF_BITS.
STRIDE_BITS = 4
# Maximum number of node pairs a task expands at once.
FRONTIER_PAIRS = 2**16

_TASK_COLUMNS = ("turn", "depth", "left", "right")


def find_spanning_edges(
    points: DataFrame, max_distance: int, max_task_leaves: int = 2**20
) -> DataFrame:
    """Return id pairs with the same connected components as all edges within ``max_distance``.

    ``points`` has an ``id`` and a distinct ``fingerprint``, both bigint. Every edge is found, but
    each task emits only a spanning forest, so a dense cluster yields no more pairs than leaves.
    """
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, HALF_BITS).bitwiseOR(
        shiftrightunsigned(fingerprint, HALF_BITS)
    )
    leaves = points.select(
        "id", posexplode(array(fingerprint, swapped)).alias("turn", "path")
    )
    pairs = points.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS turn", "0L AS `left`", "0L AS `right`", "0 AS errors"
    )
    fits_in_task = col("leaves") <= max(max_task_leaves, 2)
    task_inputs = []
    for depth in range(STRIDE_BITS, FINGERPRINT_BITS + 1, STRIDE_BITS):
        leaves_with_node = leaves.withColumn(
            "node", shiftrightunsigned("path", FINGERPRINT_BITS - depth)
        )
        nodes = materialize(leaves_with_node.groupBy("turn", "node").count())
        pairs, metrics = materialize_with_metrics(
            _expand_child_pairs(pairs, nodes, _distance_budget(depth, max_distance)),
            too_large=count_if(~fits_in_task),
        )
        tasks = _explode_by_node(
            pairs.filter(fits_in_task).withColumn("depth", lit(depth)), *_TASK_COLUMNS
        )
        task_inputs.append(
            leaves_with_node.join(tasks, ["turn", "node"]).select(
                *_TASK_COLUMNS, "id", "path"
            )
        )
        if not metrics["too_large"]:
            break
        pairs = pairs.filter(~fits_in_task)
        leaves = materialize(
            leaves_with_node.join(
                _explode_by_node(pairs, "turn"), ["turn", "node"], "semi"
            )
        )

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.select(["depth", "id", "path"])
        paths = table["path"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(paths)
        parents = np.arange(len(paths))
        for left, right in find_close_leaf_pairs(
            paths[sort_indices], table["depth"][0].as_py(), max_distance
        ):
            _union_edges(parents, left, right)
        roots = _roots(parents, np.arange(len(paths)))
        non_roots = np.flatnonzero(roots != np.arange(len(paths)))
        ids = table["id"].take(sort_indices)
        return pa.table(
            {"id": ids.take(non_roots), "linked_id": ids.take(roots[non_roots])}
        )

    return (
        union_by_name(task_inputs)
        .groupBy(*_TASK_COLUMNS)
        .applyInArrow(build_spanning_forest, "id bigint, linked_id bigint")
    )


def find_close_leaf_pairs(
    paths: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching leaf pairs under one node, or across two nodes, at ``depth``.

    ``paths`` is sorted, so each node is a contiguous range. Each frontier column holds the ranges
    of two nodes and their prefix distance. Expansion is depth-first and batched to bound memory.
    """
    prefixes = paths >> np.uint64(FINGERPRINT_BITS - depth)
    left_end = np.searchsorted(prefixes, prefixes[0], "right")
    right_start = np.searchsorted(prefixes, prefixes[-1])
    initial_pair = [
        0,
        left_end,
        right_start,
        len(paths),
        int(prefixes[0] ^ prefixes[-1]).bit_count(),
    ]
    stack = [(depth, np.array(initial_pair, dtype=np.int32)[:, None])]
    while stack:
        depth, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        # Nodes with a single leaf no longer branch, so one popcount replaces further traversal.
        left = frontier[0, is_leaf_pair]
        right = frontier[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            next_frontier = _expand_frontier(
                paths, frontier[:, ~is_leaf_pair], depth + 1, max_distance
            )
            for offset in range(0, next_frontier.shape[1], FRONTIER_PAIRS):
                stack.append(
                    (depth + 1, next_frontier[:, offset : offset + FRONTIER_PAIRS])
                )


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HALF_BITS else max_distance


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame, budget: int) -> DataFrame:
    """Expand node pairs by one stride, keeping the child pairs within the distance budget."""

    def select_children(side: str) -> DataFrame:
        return nodes.select(
            "turn",
            shiftrightunsigned("node", STRIDE_BITS).alias(side),
            col("node").alias(f"{side}_child"),
            col("count").alias(f"{side}_leaves"),
        )

    def last_stride_bits(node: Column) -> Column:
        return node.bitwiseAND(2**STRIDE_BITS - 1)

    left = col("left_child")
    right = col("right_child")
    distance = col("errors") + bit_count(last_stride_bits(left.bitwiseXOR(right)))
    leaf_count = col("left_leaves") + when(
        left != right, col("right_leaves")
    ).otherwise(0)
    return (
        pairs.join(select_children("left"), ["turn", "left"])
        .join(select_children("right"), ["turn", "right"])
        .filter(
            ((col("left") != col("right")) | (left <= right)) & (distance <= budget)
        )
        .select("turn", left, right, distance, leaf_count)
        .toDF("turn", "left", "right", "errors", "leaves")
    )


def _explode_by_node(pairs: DataFrame, *columns: str) -> DataFrame:
    """Explode each pair into one row per distinct ``node``, for joining to the leaves."""
    nodes = explode(array_distinct(array("left", "right")))
    return broadcast_if_small(pairs.select(*columns, nodes.alias("node")))


def _expand_frontier(
    paths: np.ndarray, frontier: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    """Return the child pairs at ``depth`` that are within the distance budget."""
    shift = np.uint64(FINGERPRINT_BITS - depth)

    def child_ranges(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_path = (paths[start] >> shift | np.uint64(1)) << shift
        split_index = np.searchsorted(paths, split_path).astype(np.int32)
        return [(start, split_index), (split_index, end)]

    child_pairs = []
    right_children = child_ranges(frontier[2], frontier[3])
    for left_bit, (left_start, left_end) in enumerate(
        child_ranges(frontier[0], frontier[1])
    ):
        for right_bit, (right_start, right_end) in enumerate(right_children):
            distance = frontier[4] + (left_bit ^ right_bit)
            both_nonempty = (left_start < left_end) & (right_start < right_end)
            keep_mask = (
                both_nonempty
                & (left_start <= right_start)
                & (distance <= _distance_budget(depth, max_distance))
            )
            child_pairs.append(
                np.stack([left_start, left_end, right_start, right_end, distance])[
                    :, keep_mask
                ]
            )
    return np.concatenate(child_pairs, axis=1)


def _union_edges(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of a union-find forest in place for a batch of edges."""
    while len(left):
        left, right = np.split(_roots(parents, np.concatenate([left, right])), 2)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _roots(parents: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    while True:
        ancestors = parents[leaves]
        if np.array_equal(parents[ancestors], ancestors):
            return ancestors
        parents[leaves] = parents[ancestors]
