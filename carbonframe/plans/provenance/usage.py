"""Source usage and place coverage of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    some,
    sort_array,
    struct,
    when,
)

from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS
from carbonframe.operators.joins import union_by_name
from carbonframe.plans.hierarchy.structure import resolve_countries
from carbonframe.plans.series.timelines import (
    ACTOR_YEAR_KEYS,
    CONTEXT_SERIES,
    filter_finite_series,
)
from carbonframe.schemas import POPULATION, TOTALS
from carbonframe.sources.tables import source_table_name


def summarize_usage_by_source(
    sources: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts, actor counts and load times per source and table.

    Unused and unregistered sources are included.
    """
    aggregations = {
        "row_count": count("*"),
        "actors": count_distinct("actor_id"),
        "first_loaded": F.min("created_at"),
        "last_loaded": F.max("created_at"),
    }
    registered_sources = sources.select(
        col("id").alias("datasource_id"), lit(True).alias("registered"), "publisher"
    )
    return (
        union_by_name(
            df.withColumn("table_name", source_table_name(name))
            for name, df in tables.items()
        )
        .groupBy("datasource_id", "table_name")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(registered_sources, "datasource_id", "full")
        .select("datasource_id", "table_name", "registered", "publisher", *aggregations)
        .fillna({"registered": False, "row_count": 0, "actors": 0})
    )


def compute_coverage_by_country(
    actors: DataFrame,
    emissions: DataFrame,
    annual_series: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Count the actors that have each kind of data, per country and actor type.

    Facts are aggregated to one row of flags per actor before the join with the hierarchy.
    """

    def has_series(series: str) -> Column:
        return some(col("series") == series)

    fact_flags = union_by_name(
        [
            emissions.select("actor_id", lit(True).alias("with_emissions")),
            annual_series.groupBy(*ACTOR_YEAR_KEYS).agg(
                has_series(TOTALS.name).alias("with_totals"),
                least(*map(has_series, CONTEXT_SERIES)).alias("with_drivers"),
            ),
            targets.select("actor_id", lit(True).alias("with_targets")),
        ]
    )
    flag_columns = ("with_emissions", "with_totals", "with_targets", "with_drivers")
    actor_flags = fact_flags.groupBy(col("actor_id").alias("id")).agg(
        *(some(flag).alias(flag) for flag in flag_columns)
    )
    return (
        resolve_countries(actors, "type")
        .join(actor_flags, "id", "left")
        .groupBy("country_id", "type")
        .agg(
            count("*").alias("actors"),
            *(count_if(flag).alias(flag) for flag in flag_columns),
        )
    )


def build_actor_documents(
    actors: DataFrame, annual_series: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build one row per actor with its parent name, latest total and population, and targets."""

    def latest_record(series: str) -> Column:
        record = struct("year", *LOAD_ORDER_COLUMNS, "amount", "units", "datasource_id")
        return F.max(when(col("series") == series, record))

    latest_total = latest_record(TOTALS.name)
    latest_values = (
        filter_finite_series(annual_series, TOTALS.name, POPULATION.name)
        .groupBy("actor_id")
        .agg(
            latest_total["year"].alias("total_year"),
            latest_total["amount"].alias("total"),
            latest_total["units"].alias("total_units"),
            latest_total["datasource_id"].alias("total_source"),
            latest_record(POPULATION.name)["amount"].alias("population"),
        )
    )
    target = struct("target_year", "id", "baseline_year", "target_value")
    actor_targets = targets.groupBy("actor_id").agg(
        sort_array(collect_list(target)).alias("targets")
    )
    parents = actors.select(
        col("id").alias("is_part_of"), col("name").alias("parent_name")
    )
    return (
        actors.join(parents, "is_part_of", "left")
        .select("id", "name", "type", "parent_name")
        .join(latest_values.withColumnRenamed("actor_id", "id"), "id", "left")
        .join(actor_targets.withColumnRenamed("actor_id", "id"), "id", "left")
        .withColumn("targets", coalesce("targets", array()))
    )
