"""Harmonization jobs. Each reads a raw list from a data directory and writes its source package."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from carbonframe.operators.joins import union_by_name
from carbonframe.plans.places import harmonize, lists
from carbonframe.plans.places.lists import Source
from carbonframe.schemas import ACTOR, DATASOURCE
from carbonframe.session import run_concurrently
from carbonframe.sources import files
from carbonframe.sources.delimited import read_csv, write_and_read_csv, write_csv
from carbonframe.sources.packages import table_file_path
from carbonframe.workspace import materialize

PLANET_FOLDER = "planet"

_log = logging.getLogger(__name__)


def write_planet_package(spark: SparkSession, data_dir: str) -> None:
    write_csv(
        harmonize.build_planet_actor(spark),
        table_file_path(data_dir, PLANET_FOLDER, ACTOR),
    )


def harmonize_countries(
    spark: SparkSession,
    data_dir: str,
    root_id: str | None = None,
    only: Sequence[str] = (),
    name_overrides: DataFrame | None = None,
) -> DataFrame:
    """Write the package of countries and territories, and return its actors as written.

    Sorting by type puts countries before the territories that reference them as sovereign.
    Optionally, ``root_id`` sets every actor's parent, ``only`` filters to the given codes, and
    ``name_overrides`` replaces official names with common ones.
    """
    source = lists.read_sources(spark, data_dir).countries
    countries, sovereignty = lists.read_countries(spark, data_dir, source)
    actors = harmonize.build_country_actors(countries, sovereignty, source.id, root_id)
    if only:
        actors = harmonize.filter_allowed_countries(actors, "id", only)
    if name_overrides is not None:
        actors = harmonize.override_names(actors, name_overrides).drop("changed")
    sorted_actors = harmonize.require_known_types(actors).orderBy("type", "id")
    return _write_package(data_dir, source, sorted_actors, write_and_read_csv)


def harmonize_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the package of subdivisions, parents first, and return its actors with ``position``.

    Subdivisions on or below a parent cycle come last and are listed in ``reports/cycles.csv``.
    """
    source = lists.read_sources(spark, data_dir).subdivisions
    lines = lists.read_subdivisions(spark, data_dir, source)
    subdivisions = harmonize.require_known_types(
        harmonize.build_subdivision_actors(lines, source.id)
    )
    actors = harmonize.with_topological_position(materialize(subdivisions))
    sorted_actors = actors.orderBy(asc_nulls_last("position"), "id").drop("position")
    report_path = files.join(data_dir, source.dataset, "reports", "cycles.csv")
    cyclic = actors.filter(col("position").isNull()).select("id", "is_part_of")
    write_task = partial(_write_package, data_dir, source, sorted_actors)
    run_concurrently(spark, [write_task, partial(_report_cycles, cyclic, report_path)])
    return actors


def harmonize_cities(
    spark: SparkSession,
    data_dir: str,
    across_files: bool = False,
    only: Sequence[str] = (),
) -> DataFrame:
    """Write the package of cities and return its actors with their source ``file_no``.

    The country and subdivision jobs must run first, as their output defines the valid parents.
    """
    sources = lists.read_sources(spark, data_dir)
    parent_read_tasks = (
        partial(
            read_csv,
            spark,
            table_file_path(data_dir, source.dataset, ACTOR),
            ordered=False,
        )
        for source in (sources.countries, sources.subdivisions)
    )
    lines, *parents = run_concurrently(
        spark,
        [
            partial(lists.read_locations, spark, data_dir, sources.locations),
            *parent_read_tasks,
        ],
    )
    if only:
        lines = harmonize.filter_allowed_countries(lines, "country_code", only)
    cities = harmonize.build_city_actors(
        lines, union_by_name(parents), sources.locations.id, across_files
    )
    actors = materialize(harmonize.require_known_types(cities))
    _write_package(
        data_dir, sources.locations, actors.orderBy("file_no", "id").drop("file_no")
    )
    return actors


def _write_package[T](
    data_dir: str,
    source: Source,
    actors: DataFrame,
    write_actors: Callable[[DataFrame, str], T] = write_csv,
) -> T:
    spark = actors.sparkSession
    get_table_path = partial(table_file_path, data_dir, source.dataset)
    write_result, _ = run_concurrently(
        spark,
        [
            lambda: write_actors(actors, get_table_path(ACTOR)),
            lambda: write_csv(source.record(spark), get_table_path(DATASOURCE)),
        ],
    )
    return write_result


def _report_cycles(cyclic: DataFrame, path: str) -> None:
    write_csv(cyclic, path)
    if not cyclic.isEmpty():
        _log.warning("Some subdivisions lie on or below a parent cycle; see %s", path)
