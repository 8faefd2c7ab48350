"""Reduction target queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonframe.plans import defaults
from carbonframe.plans.hierarchy.structure import is_national
from carbonframe.plans.series.competing import select_preferred_series
from carbonframe.plans.series.timelines import current_totals
from carbonframe.plans.targets import planet, pledges, tracking
from carbonframe.sources.tables import read_table, read_tables
from carbonframe.workspace import broadcast_if_small


def target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each actor's progress from its baseline towards its target."""
    return tracking.compute_progress(*_read_targets_and_totals(spark, data_dir))


def target_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each target into an annual pathway with a budget, alongside reported emissions."""
    return tracking.build_pathways(*_read_targets_and_totals(spark, data_dir))


def target_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each actor's recent trend to its target year and compare it with the goal."""
    return tracking.project_outlook(*_read_targets_and_totals(spark, data_dir))


def target_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that are invalid, untrackable, superseded or backsliding."""
    return pledges.find_implausible_targets(
        *read_tables(spark, data_dir, "targets", "annual_series")
    )


def inherited_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the targets that apply to each actor, whether its own or inherited."""
    return pledges.resolve_inherited_targets(
        *read_tables(spark, data_dir, "targets", "actor")
    )


def pledged_cuts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pledged subnational reductions per country without double counting nested actors."""
    actors = read_table(spark, data_dir, "actor")
    return pledges.aggregate_reductions_by_country(
        *_read_targets_and_totals(spark, data_dir), actors
    )


def planet_pledge_path(
    spark: SparkSession,
    data_dir: str,
    current_year: int = defaults.LAST_INVENTORY_YEAR,
    horizon_year: int = defaults.TARGET_HORIZON_YEAR,
) -> DataFrame:
    """Project annual global emissions assuming every national target is met."""
    table_names = ("annual_series", "datasource", "targets", "actor")
    series, sources, targets, actors = read_tables(spark, data_dir, *table_names)
    national_ids = broadcast_if_small(
        actors.filter(is_national()).selectExpr("id AS actor_id")
    )
    totals = select_preferred_series(
        current_totals(series.join(national_ids, "actor_id", "semi")), sources
    )
    return planet.project_global_emissions(
        totals,
        targets.join(national_ids, "actor_id", "semi"),
        current_year,
        horizon_year,
    )


def _read_targets_and_totals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    targets, series = read_tables(spark, data_dir, "targets", "annual_series")
    return targets, current_totals(series)
