"""Nearest neighbours by multiprobe p-stable hashing.

1. Equal vectors become one node, so a vector that is repeated many times is compared once.
2. In every table, projections on random directions (normal, hence 2-stable) are cut into
   slots, and their numbers name a vector's bucket.
3. A query visits its own bucket and those around it, in the order of their estimated
   success: the nearer a bucket's box of slots is to the query's projections, the likelier
   it holds neighbours. It stops at a reach that is fitted to the data.
4. Buckets meet their queries in Spark. Crowded ones are cut into parts on both sides, so a
   task holds a bounded number of queries and reads vectors batch by batch. The candidates
   of all tables are merged and ranked by exact distances.

Directions and reach are fitted on at most SAMPLE vectors and AUDITED queries, for which the
true neighbours are searched first. The fit takes the cheapest hashing that finds FOUND of
them. All vectors are indexed, and queries that find too few rows are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.llm.staging import staged

SAMPLE = 10_000
AUDITED = 100
FOUND = 0.97
#: Most projections per table, most buckets that a query may visit in one, and what a visit costs in compared vectors.
FUNCTIONS, VISITS, VISIT_COST = 8, 3000, 200
#: Most vectors and queries of a bucket in one part.
PART_VECTORS, PART_QUERIES = 50_000, 2000


class Hashing(NamedTuple):
    """Random directions (tables, components, functions), offsets of the slots, and how far queries reach."""

    directions: np.ndarray
    offsets: np.ndarray
    reach: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of all rows per table, in slots."""
        return np.matmul(vectors, self.directions) + self.offsets[:, None]


#: One bucket for everything: a full search.
WHOLE = Hashing(np.zeros((1, 1, 0)), np.zeros((1, 0)), 0.0)


def gaps(places: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Squared distance from a query's projections to boxes of slots."""
    return (np.maximum(np.maximum(slots - places, places - slots - 1), 0) ** 2).sum(axis=-1)


def visited(places: np.ndarray, reach: float) -> np.ndarray:
    """Slots of the buckets within reach of one query, the likeliest first."""
    boxes, spent = np.zeros((1, 0), np.int64), np.zeros(1)
    for place in places:
        slots = np.arange(np.floor(place - np.sqrt(reach)), np.floor(place + np.sqrt(reach)) + 1).astype(np.int64)
        total = spent[:, None] + gaps(np.full((len(slots), 1), place), slots[:, None])
        box, slot = np.nonzero(total <= reach)
        boxes, spent = np.column_stack([boxes[box], slots[slot]]), total[box, slot]
    return boxes[np.argsort(spent, kind="stable")]


def _bucket(slots: np.ndarray) -> np.ndarray:
    """One number per box; should two boxes share it, they are one larger bucket."""
    return (slots.astype(np.int64) * np.random.default_rng(1).integers(1, 2**62, slots.shape[-1])).sum(axis=-1)


def fitted(sample: np.ndarray, queries: np.ndarray, neighbours: list[np.ndarray], count: int) -> Hashing:
    """The cheapest hashing, by estimate, that finds FOUND of the queries' known neighbours among ``count`` vectors."""
    options = []
    for tables in (2, 3):
        for functions in range(1, FUNCTIONS + 1):
            random = np.random.default_rng(functions)
            directions = random.normal(size=(tables, sample.shape[1], functions))
            spread = np.matmul(sample, directions).std(axis=1, keepdims=True)
            hashing = Hashing(directions / np.where(spread > 0, spread, 1), random.random((tables, functions)), 0.0)
            slots, places = np.floor(hashing.places(sample)), hashing.places(queries)
            known = np.concatenate([gaps(places[:, [i]], np.floor(hashing.places(n))).min(axis=0) for i, n in enumerate(neighbours)])
            hashing = hashing._replace(reach=float(np.quantile(known, FOUND, method="higher")) * (1 + 1e-9) if len(known) else 0.0)
            if (2 * np.sqrt(hashing.reach) + 1) ** functions > 100 * VISITS:
                break
            visits = np.mean([sum(len(visited(p, hashing.reach)) for p in places[:, i]) for i in range(min(len(queries), 20))])
            if visits > VISITS:
                break
            compared = np.mean([(gaps(places[:, [i]], slots) <= hashing.reach).sum(axis=0).mean() for i in range(len(queries))]) * count
            options.append((compared + VISIT_COST * visits, len(options), hashing))
    return min(options)[2] if options else WHOLE


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _bucketed(rows: DataFrame, hashing: Hashing, probing: bool) -> DataFrame:
    """Every row with each bucket that it lies in, or that it visits."""
    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            if not hashing.directions.size:
                yield batch.assign(table=0, bucket=0)
                continue
            for table, places in enumerate(hashing.places(_vectors(batch["embedding"]))):
                if not probing:
                    yield batch.assign(table=table, bucket=_bucket(np.floor(places)))
                    continue
                for row, place in enumerate(places):
                    boxes = visited(place, hashing.reach)
                    yield batch.iloc[np.full(len(boxes), row)].assign(table=table, bucket=_bucket(boxes))

    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.select("node", "embedding").mapInPandas(buckets, f"node bigint, embedding {kind}, table int, bucket bigint")


class _Closest:
    """The ``most`` nearest vectors to each of some queries, while vectors come in batches."""

    def __init__(self, queries: pd.DataFrame, most: int):
        self.names, self.sought, self.most = queries["node"].to_numpy(), _vectors(queries["embedding"]), most
        self.limits = np.full(len(queries), np.inf)
        self.query, self.node, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, vectors: pd.DataFrame) -> None:
        rows = _vectors(vectors["embedding"])
        sizes, own = (rows ** 2).sum(axis=1), (self.sought ** 2).sum(axis=1)
        quick = sizes - 2 * (self.sought @ rows.T) + own[:, None]
        limits = self.limits ** 2
        if len(rows) > self.most:
            limits = np.minimum(limits, np.partition(quick, self.most - 1, axis=1)[:, self.most - 1])
        # Rounding errors of the quick distances are far below the margin; what is left is measured exactly.
        query, near = np.nonzero(quick <= (limits + 1e-9 * (sizes.max() + own))[:, None])
        score = np.sqrt(((rows[near] - self.sought[query]) ** 2).sum(axis=1))
        query, node = np.append(self.query, query), np.append(self.node, vectors["node"].to_numpy()[near])
        score = np.append(self.score, score)
        order = np.lexsort((node, score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < self.most], query[rank < self.most]
        self.query, self.node, self.score = query, node[order], score[order]
        full = rank[rank < self.most] == self.most - 1
        self.limits[query[full]] = self.score[full]

    def found(self) -> pd.DataFrame:
        return pd.DataFrame({"query": self.names[self.query], "node": self.node, "score": self.score})


def _search(nodes: DataFrame, queries: DataFrame, hashing: Hashing, most: int) -> DataFrame:
    """(query, node, score) of the ``most`` nearest nodes in the buckets that each query visits."""
    sides = (_bucketed(queries, hashing, True).withColumn("side", F.lit(0))
             .union(_bucketed(nodes, hashing, False).withColumn("side", F.lit(1))))
    rows = staged(sides, "buckets")
    parts = lambda side, size: F.ceil(F.count(F.when(F.col("side") == side, 1)) / size)
    crowded = (rows.groupBy("table", "bucket").agg(parts(0, PART_QUERIES).alias("query_parts"), parts(1, PART_VECTORS).alias("vector_parts"))
               .where("query_parts > 1 or vector_parts > 1"))
    cut = rows.join(crowded, ["table", "bucket"], "left").fillna(1, ["query_parts", "vector_parts"])
    own = lambda count: F.array(F.pmod(F.xxhash64("node"), F.greatest(count, F.lit(1))))
    every = lambda count: F.sequence(F.lit(0).cast("bigint"), F.greatest(count, F.lit(1)) - 1)
    query_parts, vector_parts = F.col("query_parts"), F.col("vector_parts")
    cut = (cut.withColumn("query_part", F.explode(F.when(F.col("side") == 0, own(query_parts)).otherwise(every(query_parts))))
           .withColumn("vector_part", F.explode(F.when(F.col("side") == 1, own(vector_parts)).otherwise(every(vector_parts)))))
    cell = ["table", "bucket", "query_part", "vector_part"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, waiting, closest = None, [], None
        for batch in batches:
            for (*key, side), rows in batch.groupby([*cell, "side"], sort=True):
                if key != current:
                    if closest:
                        yield closest.found()
                    current, waiting, closest = key, [], None
                if side == 0:
                    waiting.append(rows)
                elif waiting:
                    closest = closest or _Closest(pd.concat(waiting), most)
                    closest.add(rows)
        if closest:
            yield closest.found()

    found = (cut.repartition(*cell).sortWithinPartitions(*cell, "side").select(*cell, "side", "node", "embedding")
             .mapInPandas(compared, "query bigint, node bigint, score double"))
    # Tables can find the same node.
    return _first(found.groupBy("query", "node").agg(F.min("score").alias("score")), "node", most)


def _first(found: DataFrame, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("score", tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _usable(embedding: str) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(embedding, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, most: int = 10) -> DataFrame:
    """The ``most`` nearest other rows of every row that is a query, by Euclidean distance.

    ``vectors`` holds vec_id and embedding. Vectors that are NULL, empty, zero, or hold NULL
    or non-finite components take no part; those of another length are no neighbours. Equal
    distances go by the smaller vec_id, and copies of a query are neighbours at distance 0.
    Returns query_id, rank from 1, vec_id and score; nothing for an empty table.
    """
    rows = vectors.where(_usable("embedding")).select("vec_id", "embedding", is_query.alias("is_query"))
    lengths = [r.length for r in rows.select(F.size("embedding").alias("length")).distinct().sort("length").collect()]
    parts = [_nearest(rows.where(F.size("embedding") == length), most) for length in lengths]
    if not parts:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    return reduce(DataFrame.union, parts)


def _nearest(rows: DataFrame, most: int) -> DataFrame:
    # Of equal vectors, only the first few can be among the nearest of anything, one more than asked for with the query itself.
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("copy") <= most + 1)
    nodes = staged(copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    asked = staged(rows.where("is_query").join(nodes.select("embedding", "node"), "embedding").select("vec_id", "node"), "queries")
    queries = nodes.join(asked.select("node").distinct(), "node", "left_semi")

    sample = lambda frame, size: frame.orderBy(F.xxhash64("node"), "node").limit(size)
    audited = staged(sample(queries, AUDITED), "audited-queries")
    known = (_search(nodes, audited, WHOLE, most).join(nodes, "node")
             .groupBy("query").agg(F.collect_list("embedding").alias("near")).join(audited.withColumnRenamed("node", "query"), "query")
             .select("embedding", "near").toPandas())
    if not len(known):
        hashing = WHOLE
    else:
        drawn = _vectors(sample(nodes, SAMPLE).select("embedding").toPandas()["embedding"])
        hashing = fitted(drawn, _vectors(known["embedding"]), [_vectors(pd.Series(list(n))) for n in known["near"]], nodes.count())

    found = staged(_search(nodes, queries, hashing, most + 1).select("query", "node", "score"), "neighbours")
    ids = found.join(nodes.select("node", F.size("ids").alias("copies")), "node").groupBy("query").agg(F.sum("copies").alias("ids"))
    short = queries.join(ids.where(F.col("ids") > most).select(F.col("query").alias("node")), "node", "left_anti")
    if not short.isEmpty():
        whole = _search(nodes, short, WHOLE, most + 1).select("query", "node", "score")
        found = found.join(short.select(F.col("node").alias("query")), "query", "left_anti").union(whole)
    listed = (asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(found, "query")
              .join(nodes.select("node", "ids"), "node").select(F.col("query_id").alias("query"), F.explode("ids").alias("vec_id"), "score")
              .where("vec_id != query"))
    return _first(listed, "vec_id", most).select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
