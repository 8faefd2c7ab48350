"""Tests that compare fuzzy name matching with a brute-force pairwise search. All names are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest

from carbonframe.operators.similarity import fuzzy_join_names, build_one_edit_edges
from carbonframe.plans.places import queries
from carbonframe.sources.tables import create_local_df
from tests.brute_force import (
    components,
    edit_distance,
    normalize_name,
    is_within_edit_distance,
)
from tests.comparison import assert_rows, collect_rows
from tests.odd_tables import read_rows

LETTERS = "abé\N{DECIDUOUS TREE}"


def generate_name_variants(rng: Random, count: int) -> list[tuple[str, str]]:
    """Generate (block, name) pairs within three edits of base names ranging from empty to long."""
    names = set()
    for length in (0, 3, 9, 24, 36, 39, 66):
        base_letters = Random(length).choices(LETTERS, k=length)
        for _ in range(count):
            letters = list(base_letters)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(letters) + 1)
                letters[pos : pos + rng.randrange(2)] = rng.choice(["", *LETTERS])
            names.add((rng.choice("PPPQ"), "".join(letters)))
    return sorted(names)


def test_one_edit_edges_match_brute_force_components(spark):
    names = dict(enumerate(generate_name_variants(Random(1), 25)))
    rows = [(*entry, name_id) for name_id, entry in names.items()]
    edges_df = build_one_edit_edges(
        create_local_df(spark, rows, "block string, name string, id int")
    )
    expected = [
        (a, b)
        for a, b in combinations(names, 2)
        if names[a][0] == names[b][0]
        and is_within_edit_distance(names[a][1], names[b][1], 1)
    ]
    assert components(collect_rows(edges_df)) == components(expected)


def test_fuzzy_join_finds_all_pairs_at_any_name_length(spark):
    left = generate_name_variants(Random(2), 35)
    right = generate_name_variants(Random(3), 35)
    input_dfs = (
        create_local_df(spark, rows, "block string, name string")
        for rows in (left, right)
    )
    expected = [
        (left_block, a, b, edit_distance(a, b))
        for (left_block, a), (right_block, b) in product(left, right)
        if left_block == right_block and is_within_edit_distance(a, b, 2)
    ]
    assert_rows(fuzzy_join_names(*input_dfs), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_duplicate_city_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cities_by_parent, parents = defaultdict(list), {}
    for actor in read_rows(data_dir, "actor"):
        if actor["type"] == "city" and actor["is_part_of"] is not None:
            cities_by_parent[actor["is_part_of"]].append(
                (actor["id"], normalize_name(actor["name"]))
            )
            parents[actor["id"]] = actor["is_part_of"]
    pairs = (
        pair
        for siblings in cities_by_parent.values()
        for pair in combinations(siblings, 2)
    )
    clusters = components(
        (a, b)
        for (a, name_a), (b, name_b) in pairs
        if is_within_edit_distance(name_a, name_b, 1)
    )
    sizes = Counter(clusters.values())
    expected = [
        (city, parents[city], cluster_id, sizes[cluster_id])
        for city, cluster_id in clusters.items()
    ]
    assert_rows(queries.duplicate_city_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_recoded_cities_to_new_ids(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actors = {actor["id"]: actor for actor in read_rows(data_dir, "actor")}
    lines = read_rows(data_dir, "locations_raw")
    locations_by_id = {}
    for line in sorted(lines, key=lambda line: (line["file_no"], line["line_id"])):
        if line["country_code"] and line["location_code"]:
            parent = "-".join(filter(None, (line["country_code"], line["subdiv"])))
            entry = parent, normalize_name(line["name_wo_diacritics"] or "")
            locations_by_id.setdefault(
                line["country_code"] + line["location_code"], entry
            )

    expected = []
    for old_id, actor in actors.items():
        if actor["type"] == "city" and old_id not in locations_by_id:
            candidates = [
                (edit_distance(name, normalize_name(actor["name"])), new_id)
                for new_id, (parent, name) in locations_by_id.items()
                if new_id not in actors
                and parent == actor["is_part_of"]
                and is_within_edit_distance(name, normalize_name(actor["name"]), 2)
            ]
            distance, new_id = min(candidates, default=(None, None))
            expected.append((old_id, new_id, distance, len(candidates)))
    assert_rows(queries.match_recoded_cities(spark, data_dir), expected)
