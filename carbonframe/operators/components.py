"""Connected components by alternating large-star and small-star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and a high-degree node's neighbours are aggregated rather than collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from carbonframe.operators.joins import skew_join
from carbonframe.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` of each node in a two-column edge list.

    A component is identified by its minimum node id. Nodes with only self-loops are omitted.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges = materialize(edges.filter(col("high") != col("low")).distinct())
        # Once the graph is a star forest, a node with a smaller neighbour has no other neighbours.
        is_unconverged = (col("least") < col("id")) & (col("degree") > 1)
        nodes, metrics = materialize_with_metrics(
            edges.select(explode(array("high", "low")).alias("id"), "low")
            .groupBy("id")
            .agg(F.min("low").alias("least"), count("*").alias("degree")),
            unsettled=count_if(is_unconverged),
        )
        if not metrics["unsettled"]:
            return nodes.select("id", col("least").alias("component"))
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(col("id").alias("low"), "least")
    return edges.join(min_neighbours, "low").select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    member = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return skew_join(edges, min_neighbours, "high").select(
        member.alias("high"), col("least").alias("low")
    )
