"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.tables import lazy_lookup, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` holds the edges as ``left`` and ``right``. The edge count never grows, and a node's
    neighbours are only ever aggregated to their minimum. Even a long chain converges in a
    logarithmic number of iterations, each of which is materialized.
    """
    edges = pairs.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lazy_lookup(edges, _min_roots(edges).toDF("root", "least"), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lazy_lookup(edges, _min_roots(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a parent."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("end", "up")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("up").alias("up"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("up") > 0) & (F.col("all") > 1)).count() == 0
