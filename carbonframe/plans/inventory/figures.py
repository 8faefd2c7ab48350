"""Current values and version history of the figures in the append-only emissions table.

A figure is identified by actor, year, sector, unit and source. Units are free text and sources
overlap, so nothing in this package aggregates across either unless documented.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carbonframe.functions.numbers import is_finite
from carbonframe.functions.text import namespaced_id
from carbonframe.operators import ordering
from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS, keep_last

FIGURE_KEY = ("actor_id", "year", "sector", "units", "datasource_id")
# An inventory comprises all sectors of one actor, year, unit and source.
INVENTORY_KEY = ("actor_id", "year", "units", "datasource_id")

# Target number of rows for each task to sort or aggregate, regardless of table size.
ROWS_PER_TASK = 1_000_000


def figure_id() -> Column:
    """Return a readable id, namespaced by source, that all versions of a figure share."""
    return namespaced_id("datasource_id", "actor_id", "year", "sector", "units")


def filter_finite_rows(emissions: DataFrame) -> DataFrame:
    return emissions.filter(is_finite("emissions")).select(
        *FIGURE_KEY, "id", "emissions", "created_at"
    )


def get_current_figures(emissions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest finite row for each figure. A NaN never overwrites a number."""
    rows = filter_finite_rows(emissions)
    return keep_last(rows, FIGURE_KEY, **aggregates).select(*rows.columns, *aggregates)


def get_current_figures_by_inventory(
    emissions: DataFrame, copies: int = 1
) -> DataFrame:
    """Like :func:`get_current_figures`, but partitioned by inventory to group without a shuffle.

    The partition count scales with the table size and the number of ``copies`` that the caller
    makes of each figure. A figure with too many rows for one task is first deduplicated across the
    cluster.
    """
    parallelism = emissions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-emissions.count() * copies // ROWS_PER_TASK))
    rows, oversized = ordering.split_large_groups(
        filter_finite_rows(emissions), FIGURE_KEY, counted=0.001
    )
    if oversized is not None:
        rows = rows.union(get_current_figures(oversized))
    return get_current_figures(rows.repartition(num_partitions, *INVENTORY_KEY))


def build_figure_history(
    emissions: DataFrame, max_window_rows: int = ordering.MAX_WINDOW_ROWS
) -> DataFrame:
    """Return the versions of each figure with their validity intervals (SCD Type 2).

    An unchanged value does not start a new version. A figure with too many rows for one window
    partition is ordered with a distributed sort.
    """
    rows = filter_finite_rows(emissions)
    regular, oversized = ordering.split_large_groups(rows, FIGURE_KEY, max_window_rows)
    versions = _build_versions(regular, ordering.neighbours_by_window)
    if oversized is None:
        return versions
    return versions.union(_build_versions(oversized, ordering.neighbours_by_position))


def _build_versions(
    rows: DataFrame, with_neighbours: Callable[..., DataFrame]
) -> DataFrame:
    changes = (
        with_neighbours(rows, FIGURE_KEY, LOAD_ORDER_COLUMNS, ["emissions"])
        .filter(~col("emissions").eqNullSafe(col("previous.emissions")))
        .select(*rows.columns)
    )
    return with_neighbours(
        changes, FIGURE_KEY, LOAD_ORDER_COLUMNS, ["id", "emissions", "created_at"]
    ).select(
        "id",
        col("rank").cast("int").alias("version"),
        "emissions",
        col("created_at").alias("valid_from"),
        col("next.created_at").alias("valid_to"),
        col("previous.id").alias("previous_id"),
        (col("emissions") - col("previous.emissions")).alias("revision"),
    )
