"""Convert inventories to and from the published wide format (row per series, column per year)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, get, lit, posexplode, when

from carbonframe.functions.parsing import parse_value
from carbonframe.functions.text import safe_folder_name
from carbonframe.plans.inventory.figures import FIGURE_KEY, figure_id
from carbonframe.schemas import EMISSIONS
from carbonframe.session import run_concurrently
from carbonframe.sources import files
from carbonframe.sources.delimited import read_csv, read_written_csv, write_csv
from carbonframe.sources.packages import table_file_path
from carbonframe.workspace import materialize

WIDE_ROW_KEY = tuple(name for name in FIGURE_KEY if name != "year")

# Publishers name year columns either ``1990`` or ``y1990``.
_YEAR_COLUMN_PATTERN = re.compile(r"y?(-?[0-9]+)")


def pivot_years(figures: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot current figures to ``y<year>`` columns, counting unlisted years in ``other_years``."""
    year_exprs = (
        f"max(if(year = {year}, emissions, null)) AS `y{year}`"
        for year in map(int, years)
    )
    other_years = count_if(~col("year").isin(list(years))).alias("other_years")
    # Repartition first to shuffle narrow rows; partial aggregation would widen them beforehand.
    return (
        figures.repartition(*WIDE_ROW_KEY)
        .groupBy(*WIDE_ROW_KEY)
        .agg(*map(expr, year_exprs), other_years)
    )


def export_wide(wide_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the CSV dataset ``wide_inventory``, partitioned by source, and read it back."""
    path = files.join(output_dir, "wide_inventory")
    output_df = wide_df.withColumn("source", safe_folder_name(col("datasource_id")))
    write_csv(output_df, path, partition_by=["source"])
    return read_written_csv(wide_df.sparkSession, path, wide_df.schema)


def unpivot_years(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one emissions row per non-null ``cell``, parsing years from the column names."""
    year_by_column = _parse_year_columns(wide_df)
    cells = array(*year_by_column).cast("array<string>")
    return (
        wide_df.select(*WIDE_ROW_KEY, posexplode(cells).alias("slot", "cell"))
        .filter(col("cell").isNotNull())
        .withColumn(
            "year", get(lit(list(year_by_column.values())).cast("array<int>"), "slot")
        )
        .withColumns({"id": figure_id(), "emissions": parse_value("cell", "double")})
        .select(*EMISSIONS.data_columns, "cell")
    )


def harmonize_wide(
    spark: SparkSession,
    wide_path: str,
    actors: DataFrame,
    sectors: DataFrame,
    packages_dir: str,
    folder: str,
) -> DataFrame:
    """Convert wide CSV files into the package ``folder`` and return its emissions rows.

    Rows with an unknown actor or sector are written to ``quarantine/lines.csv`` in the package, and
    non-numeric cells, such as notation keys, to ``quarantine/cells.csv``.
    """
    wide_df = read_csv(spark, wide_path, ordered=False)
    columns = [*WIDE_ROW_KEY, *_parse_year_columns(wide_df)]
    for join_key, lookup_df in (("actor_id", actors), ("sector", sectors)):
        known_ids = lookup_df.select(
            col("id").alias(join_key), lit(True).alias(f"known_{join_key}")
        )
        wide_df = wide_df.join(known_ids, join_key, "left")
    reason = when(col("known_actor_id").isNull(), "unknown_actor").when(
        col("known_sector").isNull(), "unknown_sector"
    )
    validated_df = materialize(wide_df.select(*columns, reason.alias("reason")))

    long_df = unpivot_years(validated_df.filter(col("reason").isNull()))
    is_numeric = col("emissions").isNotNull()
    emissions = long_df.filter(is_numeric).drop("cell")
    quarantine_dir = files.join(packages_dir, folder, "quarantine")
    outputs = {
        table_file_path(packages_dir, folder, EMISSIONS): emissions,
        files.join(quarantine_dir, "lines.csv"): validated_df.filter(
            col("reason").isNotNull()
        ),
        files.join(quarantine_dir, "cells.csv"): long_df.filter(~is_numeric).select(
            *FIGURE_KEY, "cell"
        ),
    }
    run_concurrently(
        spark, [partial(write_csv, df, path) for path, df in outputs.items()]
    )
    return emissions


def _parse_year_columns(wide_df: DataFrame) -> dict[str, int]:
    matches = filter(None, map(_YEAR_COLUMN_PATTERN.fullmatch, wide_df.columns))
    return {match.group(): int(match.group(1)) for match in matches}
