"""Statistics on how sources restate previously published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS
from carbonframe.plans.inventory.figures import FIGURE_KEY, filter_finite_rows


def summarize_restatements(emissions: DataFrame) -> DataFrame:
    """Count and measure changes between each figure's first and latest version, by source and year.

    ``mean_revision`` averages each restated figure's change relative to the mean magnitude of its
    two versions. This metric is unitless, and a single 1000x correction cannot dominate it.
    """
    version = struct(*LOAD_ORDER_COLUMNS, "emissions")
    first, last = col("first"), col("last")
    relative_change = when(
        first != last, 2 * (last - first) / (F.abs(first) + F.abs(last))
    )
    return (
        filter_finite_rows(emissions)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.min(version)["emissions"].alias("first"),
            F.max(version)["emissions"].alias("last"),
        )
        .groupBy("datasource_id", "year")
        .agg(
            count("*").alias("figures"),
            count_if(last > first).alias("raised"),
            count_if(last < first).alias("lowered"),
            avg(relative_change).alias("mean_revision"),
        )
    )
