"""Tests for tree traversal, topological ordering and connected components against sequential code."""

from __future__ import annotations

import math
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws

from carbonframe import workspace
from carbonframe.operators import trees
from carbonframe.operators.components import connected_components
from carbonframe.plans.hierarchy import structure
from carbonframe.plans.places.harmonize import with_topological_position
from carbonframe.sources.tables import create_local_df
from tests import brute_force
from tests.comparison import assert_rows


def build_chain(
    prefix: str, length: int, last_parent: str | None
) -> dict[str, str | None]:
    names = [f"{prefix}{i}" for i in range(length)]
    return dict(zip(names, [*names[1:], last_parent]))


def build_cyclic_graph() -> dict[str, str | None]:
    rng = Random(1)
    candidate_parents = [f"r{i}" for i in range(210)] + [None] * 5
    return {
        **{f"r{i}": rng.choice(candidate_parents) for i in range(200)},
        **build_chain("long", 300, None),
        **build_chain("ring", 70, "ring0"),
        **build_chain("tail", 90, "ring5"),
        "self": "self",
    }


def create_nodes_df(spark, parents):
    return create_local_df(spark, parents.items(), "id string, parent string")


def assert_ancestor_paths(spark, parents):
    nodes_df = create_nodes_df(spark, parents).withColumn("path", col("id"))
    paths_df = trees.walk_to_root(
        nodes_df, {"path": lambda lower, upper: concat_ws("/", lower, upper)}
    )
    expected = []
    for node in parents:
        path, has_cycle = brute_force.walk_ancestors(parents, node)
        path_fields = (
            (None, None, None)
            if has_cycle
            else (path[-1], len(path) - 1, "/".join(path))
        )
        expected.append((node, *path_fields, has_cycle))
    assert_rows(paths_df.select("id", "top", "steps", "path", "looped"), expected)


def test_walk_to_root_handles_long_chains_and_cycles(spark):
    assert_ancestor_paths(spark, build_cyclic_graph())


@pytest.mark.parametrize("length", [3, 4, 5, 6, 16, 17, 18])
def test_chain_ending_at_iteration_boundary_is_not_a_cycle(spark, length):
    assert_ancestor_paths(
        spark, {**build_chain("c", length, "missing"), "a": "b", "b": "a"}
    )


def test_ancestor_table_lists_each_ancestor_once_at_min_distance(spark):
    parents = build_cyclic_graph()
    expected = [
        (node, ancestor, distance)
        for node in parents
        for distance, ancestor in enumerate(
            brute_force.walk_ancestors(parents, node)[0]
        )
    ]
    assert_rows(trees.build_ancestor_table(create_nodes_df(spark, parents)), expected)


def test_cycle_id_is_min_member_id(spark):
    parents = {**build_cyclic_graph(), "a-below": "tail0"}
    expected = []
    for node in parents:
        path, has_cycle = brute_force.walk_ancestors(parents, node)
        if has_cycle:
            cycle = path[path.index(parents[path[-1]]) :]
            expected.append((node, node in cycle, min(cycle)))
    cyclic_nodes_df = create_nodes_df(
        spark, {node: parents[node] for node, _, _ in expected}
    )
    assert_rows(trees.assign_cycle_ids(cyclic_nodes_df), expected)


@pytest.mark.parametrize("max_window_rows", [1000, 4])
def test_descendants_are_counted_once_in_cyclic_graph(spark, max_window_rows):
    parents = build_cyclic_graph()
    descendant_distances = {node: [] for node in parents}
    for node in parents:
        for distance, ancestor in enumerate(
            brute_force.walk_ancestors(parents, node)[0][1:], start=1
        ):
            descendant_distances[ancestor].append(distance)
    actors_df = create_nodes_df(spark, parents).selectExpr(
        "id", "parent AS is_part_of", "'city' AS type"
    )
    expected = [
        (node, distances.count(1), 0, len(distances), max(distances, default=0))
        for node, distances in descendant_distances.items()
    ]
    assert_rows(structure.count_descendants(actors_df, max_window_rows), expected)


def test_finds_nearest_marked_ancestor_top_down_and_bottom_up(spark):
    parents, rng = build_cyclic_graph(), Random(4)
    marks = {
        (key, node) for key in (3, 40) for node in rng.sample(sorted(parents), key)
    }

    def find_nearest(key: int, start: str | None) -> tuple:
        ancestors = enumerate(brute_force.walk_ancestors(parents, start)[0])
        return next(
            ((node, distance) for distance, node in ancestors if (key, node) in marks),
            (None, None),
        )

    nodes_df = create_nodes_df(spark, parents)
    marked_df = create_local_df(spark, marks, "key int, id string")
    propagated_df = trees.propagate_to_descendants(
        nodes_df, marked_df.withColumn("holder", col("id")), ["key"]
    )
    all_nearest = [
        (key, node, *find_nearest(key, node)) for key in (3, 40) for node in parents
    ]
    assert_rows(
        propagated_df.select("key", "id", "holder", "distance"),
        [r for r in all_nearest if r[2]],
    )

    lookups = [(key, parents[node]) for key, node, *_ in rng.sample(all_nearest, 60)]
    lookups_df = create_local_df(spark, lookups, "key int, parent string")
    actual_df = trees.find_nearest_marked_ancestor(
        nodes_df, lookups_df, marked_df, ["key"]
    )
    expected = [(*row, *find_nearest(*row)) for row in lookups]
    assert_rows(actual_df.withColumn("distance", col("distance") - 1), expected)


def test_long_chain_writes_at_most_n_log_n_intermediate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    length = 20_000
    nodes_df = create_nodes_df(spark, build_chain("c", length, None))
    ordered_df = with_topological_position(
        nodes_df.selectExpr("id", "parent AS is_part_of", "'adm2' AS type")
    )
    assert_rows(
        ordered_df.select("id", "position"),
        [(f"c{n}", length - n) for n in range(length)],
    )
    written_tables = [pq.read_table(part) for part in tmp_path.rglob("part-*.parquet")]
    assert sum(table.num_rows for table in written_tables) < length * math.log2(length)
    assert sum(table.nbytes for table in written_tables) < 100 * length * math.log2(
        length
    )


def test_actor_in_cycle_is_not_its_own_descendant(spark):
    rows = [("P", "p", "adm1", "B"), ("A", "a", "adm2", "P"), ("B", "b", "city", "A")]
    rows.append(("C", "c", "city", "GONE"))
    actors_df = create_local_df(
        spark, rows, "id string, name string, type string, is_part_of string"
    )
    expected = [("A", "a", "adm2", 1, "A"), ("B", "b", "city", 2, "A")]
    assert_rows(structure.get_descendants(actors_df, "P"), expected)
    assert_rows(structure.get_descendants(actors_df, "GONE"), [])


def test_connected_components_of_paths_and_random_edges(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(1_000, 1_060), 60)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(2_000, 2_040)),
    ]
    edges = [(src, dst) for src, dst in edges if src != dst]
    actual_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert_rows(actual_df, brute_force.components(edges).items())
