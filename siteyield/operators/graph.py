"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The iteration count is logarithmic in the length of the longest chain, and the edge count never
increases. Each step is an aggregation and a lookup join, so nodes may have any degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteyield.operators.joins import lookup_join
from siteyield.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``low``, the minimum node of its component.

    The minimum nodes themselves have no row in the result.
    """
    src, dst = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("low")
    )
    edges = materialize(oriented_edges.filter(F.col("node") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "node", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "node")).alias("is_higher", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_higher").alias("has_low"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_low") == 1) & (F.col("n") > 1)).isEmpty()
