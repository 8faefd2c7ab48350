"""Streaming annual totals per actor, updated as sector emissions and restatements arrive."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    lit,
    size,
    struct,
    when,
)

from carbonframe.operators.dedupe import LOAD_ORDER_COLUMNS
from carbonframe.plans.inventory.figures import INVENTORY_KEY, filter_finite_rows
from carbonframe.plans.inventory.sectors import get_leaf_sectors
from carbonframe.sources import files
from carbonframe.streaming.runner import ResultTable, StreamJob

ACTOR_TOTALS = ResultTable("actor_totals", INVENTORY_KEY)

_LEAVES_FILE = "leaf_sectors.json"


def start_actor_totals(
    emissions: DataFrame, sectors: DataFrame, job: StreamJob
) -> StreamJob:
    """Maintain :data:`ACTOR_TOTALS` from a stream of emissions rows.

    The state for each total holds only the latest value per leaf sector, so restatements do not
    grow it. The total is recomputed from those values rather than adjusted by deltas, to avoid
    accumulating rounding error.
    """
    leaf_sectors = _get_validated_leaf_sectors(sectors, job)
    sector = col("sector")
    versioned_value = struct(*LOAD_ORDER_COLUMNS, "emissions")
    latest_per_sector = array(
        *(
            F.max(when(sector == leaf, versioned_value))
            for leaf in leaf_sectors or [None]
        )
    )
    total_emissions = aggregate("figures.emissions", lit(0.0), lambda acc, x: acc + x)
    totals = (
        filter_finite_rows(emissions)
        .filter(sector.isin(leaf_sectors))
        .groupBy(*INVENTORY_KEY)
        .agg(array_compact(latest_per_sector).alias("figures"))
        .select(
            *INVENTORY_KEY,
            total_emissions.alias("emissions"),
            size("figures").cast("bigint").alias("sectors"),
            array_max("figures.created_at").alias("as_of"),
        )
    )
    job.publish(totals, ACTOR_TOTALS)
    return job


def _get_validated_leaf_sectors(sectors: DataFrame, job: StreamJob) -> list[str]:
    """Return the leaf sectors, raising if they differ from those in the checkpointed state."""
    leaf_sectors = sorted(
        leaf for (leaf,) in get_leaf_sectors(sectors).distinct().collect()
    )
    path = files.join(job.folder, _LEAVES_FILE)
    if not files.exists(job.spark, path):
        files.write_text_atomically(
            job.spark, job.folder, _LEAVES_FILE, json.dumps(leaf_sectors)
        )
    elif json.loads(files.read_text(job.spark, path)) != leaf_sectors:
        raise ValueError(
            "The leaf sectors have changed. Start the job again in a new folder."
        )
    return leaf_sectors
