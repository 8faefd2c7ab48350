"""Minimally adjust the values in a forest so that no node is less than the sum of its children.

The problem is to minimize the sum of ``(value - estimate)**2 / leeway`` subject to
``value >= sum of the children's values`` and ``value >= min(estimate, 0)``.

It is solved with Lagrange multipliers. A node whose sum constraint is binding has a positive
multiplier, ``pressure``. Given its parent's multiplier p, a child takes the value
``level - give * p``, where the intercept ``level`` and sensitivity ``give`` already account for the
child's subtree. In each iteration, children send these two coefficients to their parents, which
send back updated multipliers. This is Newton's method on convex, piecewise linear response
functions: the multipliers increase monotonically and converge to the exact optimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from carbonframe.operators.joins import union_by_name
from carbonframe.workspace import (
    broadcast_if_small,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

RELATIVE_TOLERANCE = 1e-11


def balance_forest(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``balanced`` to rows of ``id``, ``parent``, ``estimate`` and a positive ``leeway``.

    Each combination of ``keys`` is a separate forest and must be acyclic. A node whose parent has
    no row in that forest is a root. A forest needs about two iterations per level of a chain of
    binding constraints, and is excluded from further iterations once it has converged.
    """
    node_keys = [*keys, "id"]
    parents = nodes.select(
        *keys, col("parent").alias("id"), lit(True).alias("is_inner")
    )
    flagged = materialize(
        nodes.join(parents.distinct(), node_keys, "left").withColumn(
            "floor", least("estimate", lit(0.0))
        )
    )
    state = _iterate_to_convergence(_initial_state(flagged, keys), keys)
    responses = state.dropna(subset="id").select(*node_keys, "level", "give")
    intercept = coalesce("level", "estimate")
    sensitivity = coalesce("give", "leeway")
    balanced = greatest("floor", intercept - sensitivity * coalesce("outer", lit(0.0)))
    inner_nodes = flagged.filter("is_inner").join(responses, node_keys, "left")
    all_nodes = union_by_name([inner_nodes, flagged.filter(col("is_inner").isNull())])
    with_multipliers = _with_parent_pressure(all_nodes, state, keys)
    return with_multipliers.select(*nodes.columns, balanced.alias("balanced"))


def _initial_state(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inner nodes, plus their leaves grouped by the multiplier at which they hit ``floor``."""
    value_cols = ("estimate", "leeway", "floor")
    inner_nodes = nodes.filter("is_inner").select(*keys, "id", "parent", *value_cols)
    floor_multiplier = F.round((col("estimate") - col("floor")) / col("leeway"), 12)
    leaf_groups = (
        nodes.filter(col("is_inner").isNull())
        .groupBy(*keys, "parent", floor_multiplier)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .join(
            inner_nodes.select(*keys, col("id").alias("parent")),
            [*keys, "parent"],
            "semi",
        )
        .select(*keys, "parent", *value_cols)
    )
    is_above_floor = col("estimate") > col("floor")
    return union_by_name([inner_nodes, leaf_groups]).withColumns(
        {
            "level": col("estimate"),
            "give": when(is_above_floor, col("leeway")).otherwise(0.0),
            "pressure": lit(0.0),
            "moving": lit(True),
        }
    )


def _iterate_to_convergence(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Iterate until every forest has converged and return the final state."""
    response, updates = _update_rules()
    active, n_active = materialize_counted(state)
    converged_dfs = []
    previous = active
    inactive = active.filter(lit(False))
    while True:
        with_messages = _exchange_messages(active, keys).withColumn(
            "response", response
        )
        state, metrics = materialize_with_metrics(
            with_messages.withColumns(updates).selectExpr(*active.columns),
            rows=count("*"),
            moving=count_if("moving"),
        )
        if metrics["rows"] < n_active:
            converged_dfs.append(materialize(inactive))
        release(previous)
        if not metrics["moving"]:
            return union_by_name([*converged_dfs, state])
        active_keys = broadcast_if_small(
            state.filter("moving").select(*keys).distinct()
        )
        active, inactive = (
            state.join(active_keys, list(keys), how) for how in ("semi", "anti")
        )
        previous, n_active = state, metrics["rows"]


def _with_parent_pressure(
    nodes: DataFrame, state: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each node's parent multiplier from ``state`` as ``outer``; null unless it is positive."""
    binding = state.filter(col("pressure") > 0)
    multipliers = binding.select(
        *keys, col("id").alias("parent"), col("pressure").alias("outer")
    )
    return nodes.join(multipliers, [*keys, "parent"], "left")


def _exchange_messages(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each node with its children's summed coefficients and its parent's multiplier."""
    child_totals = state.groupBy(*keys, col("parent").alias("id")).agg(
        F.sum("level").alias("inner_level"), F.sum("give").alias("inner_give")
    )
    inner_nodes = state.dropna(subset="id").join(child_totals, [*keys, "id"], "left")
    return _with_parent_pressure(
        union_by_name([inner_nodes, state.filter(col("id").isNull())]), state, keys
    )


def _update_rules() -> tuple[Column, dict[str, Column]]:
    """Return expressions for a node's ``response`` to its messages and for its next state."""
    estimate = col("estimate")
    leeway = col("leeway")
    floor = col("floor")
    child_intercept = col("inner_level")
    child_sensitivity = col("inner_give")
    parent_multiplier = coalesce("outer", lit(0.0))

    # A node is unconstrained, at its floor, or equal to its children's sum, whichever is highest.
    weight = leeway / (leeway + child_sensitivity)
    unconstrained = _linear_response(estimate, leeway, parent_multiplier)
    at_floor = _linear_response(floor, lit(0.0), parent_multiplier)
    at_child_sum = _linear_response(
        estimate + weight * (child_intercept - estimate),
        weight * child_sensitivity,
        parent_multiplier,
    )
    # The smallest multiplier at which the children's sum does not exceed the node's value.
    min_multiplier = least(
        (child_intercept - estimate + leeway * parent_multiplier)
        / (leeway + child_sensitivity),
        when(child_intercept <= floor, 0.0).otherwise(
            try_divide(child_intercept - floor, child_sensitivity)
        ),
    )
    updates = {
        "level": col("response.level"),
        "give": -col("response.slope"),
        "pressure": greatest("pressure", min_multiplier),
    }
    has_changed = greatest(
        *(_exceeds_tolerance(col(name), value) for name, value in updates.items())
    )
    return greatest(unconstrained, at_floor, at_child_sum), {
        **updates,
        "moving": has_changed,
    }


def _linear_response(
    intercept: Column, sensitivity: Column, multiplier: Column
) -> Column:
    """Return a linear response as a struct that sorts by its value at ``multiplier``, then slope."""
    return struct(
        (intercept - sensitivity * multiplier).alias("value"),
        (-sensitivity).alias("slope"),
        intercept.alias("level"),
    )


def _exceeds_tolerance(old: Column, new: Column) -> Column:
    return F.abs(new - old) > RELATIVE_TOLERANCE * (1 + F.abs(old))
