"""Annual time series queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonframe.plans.series import competing, kaya, peers, places, timelines, trends
from carbonframe.sources.tables import read_table
from carbonframe.workspace import publish


def preferred_source_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the preferred source's total per actor and year. Writes the table ``preferred_totals``."""
    sources = read_table(spark, data_dir, "datasource")
    preferred = competing.select_preferred_series(
        _read_latest_totals(spark, data_dir), sources
    )
    return publish(output_dir, preferred_totals=preferred)["preferred_totals"]


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the disagreement between each pair of sources on the totals that both report."""
    return competing.compute_source_disagreement(_read_latest_totals(spark, data_dir))


def annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth, a five-year rolling mean and a cumulative sum of totals."""
    return trends.compute_yearly_change(_read_latest_totals(spark, data_dir))


def peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak emissions year, the decline since then and the current streak of declining years."""
    return trends.find_peaks(_read_latest_totals(spark, data_dir))


def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate short gaps in all annual series and flag the filled rows."""
    return trends.interpolate(
        timelines.get_latest_points(_read_annual_series(spark, data_dir))
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each annual series, such as unit errors and spurious zeros."""
    return trends.find_outliers(
        timelines.get_latest_points(_read_annual_series(spark, data_dir))
    )


def emissions_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita emissions using the latest population known as of each year."""
    return kaya.compute_per_capita(_read_annual_series(spark, data_dir))


def find_peer_actors(
    spark: SparkSession, data_dir: str, num_peers: int = 5
) -> DataFrame:
    """Compare each actor's per-capita emissions with those of its most similar peers."""
    sources, actors = (
        read_table(spark, data_dir, name) for name in ("datasource", "actor")
    )
    preferred = competing.select_preferred_series(
        _read_latest_totals(spark, data_dir), sources
    )
    context = timelines.current_context(_read_annual_series(spark, data_dir))
    return peers.find_nearest_peers(preferred, context, actors, num_peers)


def kaya_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor each total into population, GDP per capita, energy intensity and carbon intensity."""
    return kaya.compute_kaya_factors(_read_annual_series(spark, data_dir))


def kaya_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in emissions to the four factors of the Kaya identity."""
    return kaya.decompose_changes(kaya_factors(spark, data_dir))


def decoupling_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify actors whose GDP grew while their emissions fell or grew more slowly."""
    return kaya.compute_decoupling(_read_annual_series(spark, data_dir))


def bottom_up_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing totals by rolling up each actor's nearest reporting descendants."""
    return places.aggregate_bottom_up(
        _read_latest_totals(spark, data_dir), read_table(spark, data_dir, "actor")
    )


def subnational_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each actor's total covered by its children, which may exceed 1."""
    actors = read_table(spark, data_dir, "actor")
    return places.compute_child_coverage(_read_latest_totals(spark, data_dir), actors)


def sovereign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's emissions with and without its territories."""
    return places.with_territory_totals(
        _read_latest_totals(spark, data_dir), read_table(spark, data_dir, "actor")
    )


def top_emitting_cities(
    spark: SparkSession, data_dir: str, count: int = places.NUM_TOP_CITIES
) -> DataFrame:
    """Rank the top-emitting cities in each country and year."""
    return places.rank_top_cities(
        _read_latest_totals(spark, data_dir),
        read_table(spark, data_dir, "actor"),
        count,
    )


def downscale_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing totals from the nearest reporting ancestor, in proportion to population."""
    return places.downscale(
        _read_annual_series(spark, data_dir), read_table(spark, data_dir, "actor")
    )


def _read_annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_series")


def _read_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.current_totals(_read_annual_series(spark, data_dir))
