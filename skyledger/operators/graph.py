"""Graphs by iterated joins: shortest hop counts, connected groups, and starts of chains.

Each round joins the newest result to the edges, and the loop ends when nothing changes.
The results of rounds are checkpointed to the shared checkpoint folder, so the plan does
not grow with the number of rounds and a lost executor recomputes one round, not the
whole search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir


def min_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(origin, destination, min_legs) for every reachable ordered pair with origin != destination.

    ``edges`` holds directed edges (src, dst); repeats and self-loops are
    ignored. The search ends when a round reaches no new pair.
    """
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
         .select(F.col(src).alias("_a"), F.col(dst).alias("_b")).distinct().checkpoint())
    reached = e.select(F.col("_a").alias("origin"), F.col("_b").alias("destination"),
                       F.lit(1).alias("min_legs"))
    frontier = reached
    legs = 1
    while True:
        legs += 1
        step = (frontier.join(e, frontier["destination"] == e["_a"], "inner")
                .select(F.col("origin"), F.col("_b").alias("destination"))
                .where(F.col("origin") != F.col("destination"))
                .distinct())
        fresh = step.join(reached, ["origin", "destination"], "left_anti").withColumn("min_legs", F.lit(legs))
        fresh = fresh.checkpoint()
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return reached.select("origin", "destination", F.col("min_legs").cast("int").alias("min_legs"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, group) for every node with an edge to another one; the group is its smallest reachable node.

    ``edges`` has two columns of one type. In each round every node moves its larger
    neighbours, then its smaller ones, to the smallest node around it. So the graph turns
    into stars, in a number of rounds that grows with the logarithm of its size.
    """
    checkpoint_dir(edges.sparkSession)
    one, other = (F.col(c) for c in edges.columns)
    links = edges.where(one != other).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("group")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
        around = links.unionByName(links.select(F.col("group").alias("node"), F.col("node").alias("group")))
        lowest = around.groupBy("node").agg(F.min("group").alias("low"))
        links = (around.join(lowest, "node").where("group > node")
                 .select(F.col("group").alias("node"), F.least("node", "low").alias("group")).distinct())
        lowest = links.groupBy("node").agg(F.min("group").alias("low"))
        moved = links.join(lowest, "node").where("group != low").select(F.col("group").alias("node"), F.col("low").alias("group"))
        links = moved.unionByName(lowest.withColumnRenamed("low", "group")).distinct().checkpoint()


def chain_starts(links: DataFrame) -> DataFrame:
    """(node, start, steps): the first node of each node's chain, and the steps from there.

    ``links`` holds (node, previous), with NULL for the first of a chain; no node is the
    previous one of two. Every round doubles the distance looked back.
    """
    checkpoint_dir(links.sparkSession)
    first = F.col("previous").isNull()
    looked = links.select("node", F.coalesce("previous", "node").alias("start"), F.when(first, 0).otherwise(1).alias("steps"), first.alias("done"))
    looked = looked.checkpoint()
    while not looked.where("not done").isEmpty():
        back = looked.select(F.col("node").alias("start"), F.col("start").alias("_start"), F.col("steps").alias("_steps"), F.col("done").alias("_done"))
        further = looked.where("not done").join(back, "start").select(
            "node", F.col("_start").alias("start"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_done").alias("done"))
        looked = looked.where("done").unionByName(further).checkpoint()
    return looked.drop("done")
