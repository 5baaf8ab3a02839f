"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path, and the edge count never grows. Each step joins a
per-node minimum back to the edges, so a high-degree node's neighbours are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugemill.operators.columns import join_null_safe
from gaugemill.session import materialize_iteration


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has the columns ``a`` and ``b``, both of the same orderable type.
    """
    oriented_edges = materialize_iteration(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize_iteration(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum node in the neighbourhood of each edge's given ``endpoint``."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    return join_null_safe(edges, min_neighbours, [endpoint], "left").withColumn(
        "lowest", F.least("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
