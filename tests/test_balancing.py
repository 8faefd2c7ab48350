"""Test inventory balancing against a slow reference solver and check its constraints."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from statistics import harmonic_mean

import numpy as np
import pytest

from carbonframe.operators.trees import find_nearest_marked_ancestor
from carbonframe.plans.inventory.balance import balance_figures
from carbonframe.plans.inventory.queries import balance_inventories
from carbonframe.sources.tables import create_local_df
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.costs import counting_costs
from tests.odd_tables import read_rows


def solve_hildreth(
    reported: np.ndarray, constraints: list[tuple[np.ndarray, bool]]
) -> np.ndarray:
    """Solve the weighted least-squares adjustment with Hildreth's method.

    Each ``(row, is_equality)`` constraint requires ``row @ x <= 0``, or ``== 0`` for an equality.
    """
    values = reported.copy()
    multipliers = np.zeros(len(constraints))
    for _ in range(5_000):
        for index, (row, is_equality) in enumerate(constraints):
            step = row @ values / (row**2 @ reported)
            step = step if is_equality else max(step, -multipliers[index])
            multipliers[index] += step
            values -= step * row * reported
    return values


def run_balance(spark, parents, emissions):
    rows = [
        (actor, 2020, sector, "t", "s", value)
        for (actor, sector), value in emissions.items()
    ]
    schema = (
        "actor_id string, year int, sector string, units string, datasource_id string"
    )
    df = create_local_df(spark, rows, f"{schema}, emissions double")
    balanced_df = balance_figures(
        df.filter("sector IS NOT NULL"),
        df.filter("sector IS NULL").withColumnRenamed("emissions", "amount"),
        create_local_df(spark, parents.items(), "id string, is_part_of string"),
    )
    return {
        row[:2]: row[2]
        for row in collect_rows(balanced_df.select("actor_id", "sector", "balanced"))
    }


def test_adjustment_is_minimal(spark):
    rng = Random(4)
    parents = {
        f"a{n}": f"a{rng.randrange(max(n - 4, 0), n)}" if n else None for n in range(16)
    }
    emissions = {(actor, None): rng.uniform(20, 100) for actor in parents}
    for actor in rng.sample(sorted(parents), 8):
        emissions |= {(actor, sector): rng.uniform(5, 60) for sector in ("S1", "S2")}

    constraints = []
    for node in parents:
        total_mask = np.array([key == (node, None) for key in emissions], dtype=float)
        sector_mask = np.array(
            [actor == node and bool(sector) for actor, sector in emissions]
        )
        child_mask = np.array(
            [parents[actor] == node and not sector for actor, sector in emissions]
        )
        constraints.append((child_mask - total_mask, False))
        if sector_mask.any():
            constraints.append((sector_mask - total_mask, True))
    expected = dict(
        zip(emissions, solve_hildreth(np.array(list(emissions.values())), constraints))
    )
    assert run_balance(spark, parents, emissions) == pytest.approx(expected, abs=1e-5)


def test_preserves_consistent_values_and_adjusts_zero_total(spark):
    parents = {"top": None, "blank": "top", "town": "blank", "ring": "ring"}
    emissions = {("top", None): 100.0, ("blank", None): 0.0, ("town", None): 30.0}
    emissions |= {("town", "S1"): 40.0, ("town", "S2"): -10.0, ("ring", "S1"): 5.0}
    expected = emissions | {("blank", None): 30.0, ("ring", None): 5.0}
    assert run_balance(spark, parents, emissions) == pytest.approx(expected)


def test_skips_levels_without_data_and_preserves_signs(spark):
    parents = {
        "top": None,
        "silent": "top",
        "town": "silent",
        "tiny": None,
        "mixed": "tiny",
    }
    emissions = {("top", None): 20.0, ("town", None): 60.0, ("mixed", None): -900.0}
    emissions |= {("mixed", "S1"): 100.0, ("mixed", "S2"): -100.0, ("mixed", "S3"): 0.0}
    # The total (-900) and sector sum (0) are adjusted in proportion to their gross magnitudes,
    # 900 and 200.
    net = -900 * 200 / 1100
    expected = {
        ("top", None): 30.0,
        ("town", None): 30.0,
        ("mixed", None): net,
        ("mixed", "S3"): 0,
    }
    expected |= {("mixed", "S1"): 100 + net / 2, ("mixed", "S2"): -100 + net / 2}
    # Two nested descendants force the total up: removals are clamped at zero, and positive
    # emissions absorb the remaining adjustment.
    parents |= {"wood": None, "mill": "wood", "kiln": "mill"}
    emissions |= {
        ("wood", "S1"): 1.0,
        ("wood", "S2"): -1.0,
        ("mill", None): 8.0,
        ("kiln", None): 8.0,
    }
    expected |= {(actor, None): 8 / 3 for actor in ("wood", "mill", "kiln")}
    expected |= {("wood", "S1"): 8 / 3, ("wood", "S2"): 0}
    assert run_balance(spark, parents, emissions) == pytest.approx(expected)


def test_chain_of_increasing_totals_balances_to_harmonic_mean(spark):
    parents = {f"a{level}": f"a{level - 1}" for level in range(20)}
    emissions = {(actor, None): 10.0 + level for level, actor in enumerate(parents)}
    expected = dict.fromkeys(emissions, harmonic_mean(emissions.values()))
    assert run_balance(spark, parents, emissions) == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_balanced_output_satisfies_constraints(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parents = {
        actor["id"]: actor["is_part_of"] for actor in read_rows(data_dir, "actor")
    }
    totals = {}
    sector_sums = defaultdict(float)
    child_sums = defaultdict(float)
    for row in balance_inventories(spark, data_dir).toArrow().to_pylist():
        actor, group_key = row["actor_id"], (
            row["year"],
            row["units"],
            row["datasource_id"],
        )
        if row["sector"]:
            sector_sums[actor, group_key] += row["balanced"]
            assert row["balanced"] >= 0 or row["reported"] <= 0
            continue
        totals[actor, group_key] = row["balanced"]
    acyclic_parents = {
        actor: (
            None if actor in brute_force.walk_ancestors(parents, parent)[0] else parent
        )
        for actor, parent in parents.items()
    }
    for (actor, group_key), total in totals.items():
        ancestor_keys = (
            (ancestor, group_key)
            for ancestor in brute_force.walk_ancestors(acyclic_parents, actor)[0][1:]
        )
        child_sums[next((key for key in ancestor_keys if key in totals), None)] += total

    assert sector_sums == pytest.approx(
        {key: totals[key] for key in sector_sums}, abs=1e-6
    )
    for key in child_sums.keys() & totals.keys():
        assert child_sums[key] <= totals[key] + 1e-8 * abs(totals[key]) + 1e-6


def test_ancestor_lookup_does_not_replicate_tree_per_year(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    parents = {
        "planet": None,
        "land": "planet",
        "state": "land",
        "county": "state",
        "town": "county",
    }
    nodes_df = create_local_df(spark, parents.items(), "id string, parent string")
    num_years = 5_000
    years_df = spark.range(num_years).toDF("year")
    towns_df = years_df.selectExpr("year", "'town' AS id", "'county' AS parent")
    marked_df = years_df.selectExpr("year", "'land' AS id")
    with counting_costs(spark) as costs:
        ancestors_df = find_nearest_marked_ancestor(
            nodes_df, towns_df, marked_df, ["year"]
        )
        expected = [(year, "land", 3) for year in range(num_years)]
        assert_rows(ancestors_df.select("year", "ancestor_id", "distance"), expected)
    assert costs.written_rows < num_years
    assert costs.shuffled_rows < 12 * num_years
