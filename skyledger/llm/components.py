"""Connected components of a graph that stays distributed.

Each round rewires edges towards the smallest neighbour (the large-star and
small-star steps of Kiveris et al., 2014), so the graph becomes a set of stars
in a number of rounds that grows with the logarithm of its size. Only two
numbers per round reach the driver. Rounds are cut with ``checkpoint()``, so
lost executors do not restart the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyledger.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds two columns of one comparable type; names do not matter.
    Loops and repeated edges are harmless; edges with a NULL end are ignored.
    Returns (node, component); nodes without a real edge are not listed.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    a, b = F.col(f"`{a}`"), F.col(f"`{b}`")
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"), (a != b).alias("real"))
             .where("real").drop("real").distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = edges.select("node", F.col("component").alias("other")).union(
        edges.select(F.col("component").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (both.join(lowest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "lowest").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    rewired = edges.join(lowest, "node").where("component != lowest").select(F.col("component").alias("node"), "lowest")
    return rewired.union(lowest).distinct().withColumnRenamed("lowest", "component")
