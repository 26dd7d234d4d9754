"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from driftline.llm.frames import Store
from driftline.storage import materialize


def connected_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Find the connected components of a two-column edge list, labelling each with its minimum node id.

    Returns ``node`` and ``component`` for every node except those minimum nodes. Alternates the large-star and
    small-star steps of Kiveris et al., which converge in a logarithmic number of iterations in practice and never add
    edges. Neighbours are only aggregated and joined, so no task has to hold a full adjacency list. ``store``
    materializes the results of each iteration.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    ).filter("high != low")
    while True:
        edges = _large_star(edges, store(_min_neighbours(edges)))
        edges = store(_small_star(edges, store(_min_neighbours(edges))))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges.join(
        min_neighbours_df.withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges.join(min_neighbours_df, "high")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").count() == 0
