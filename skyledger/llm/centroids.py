"""Centroid clustering of integer vectors with Ptolemaic lower bounds.

For any points x and c and a fixed pair of pivots p and q, Ptolemy's inequality
gives ``d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|``. The distances of
all vectors to the pivots are stored once, so in every round a vector is compared
exactly only with centroids that these bounds cannot rule out. Bounds are rounded
down, and all exact arithmetic is on integers, so the result is that of a full search.

The vectors stay in Spark. Per round, tasks return the sums of their clusters, and
only ``count`` centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.staging import staged

PIVOTS = 8
#: Components up to this size keep squared distances within a 64-bit integer.
LARGEST = 1 << 27
#: Share and amount by which bounds are lowered to cover rounding errors.
SLACK = 1e-9


def scaled_vectors(vectors: DataFrame, size: int, scale: int = 256) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down.

    Vectors of another size and those with NULL or non-finite components are left
    out. A component past 2**27 is an error: its distances would not fit into 64 bits.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floor = lambda x: F.when(F.abs(x) * scale <= LARGEST, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit("a vector component is too large to be clustered")).cast("bigint"))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", F.transform(wide, floor).alias("vector"))


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1).astype(float)) for p in points], axis=1)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the smaller number on ties) and squared distance of every row."""
    between, known = _distances(pivots, pivots), _distances(centroids, pivots)
    bounds = np.zeros((len(rows), len(centroids)))
    for p in range(len(pivots)):
        for q in range(p):
            if between[p, q] > 0:
                cross = np.abs(np.outer(to_pivots[:, p], known[:, q]) - np.outer(to_pivots[:, q], known[:, p]))
                error = np.outer(to_pivots[:, p], known[:, q]) * SLACK
                np.maximum(bounds, (cross - error) / between[p, q] * (1 - SLACK), out=bounds)
    cluster = bounds.argmin(axis=1)
    best = ((rows - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(bounds[:, number] <= np.sqrt(best.astype(float)) * (1 + SLACK))
        distance = ((rows[left] - centroid) ** 2).sum(axis=1)
        closer = (distance < best[left]) | ((distance == best[left]) & (number < cluster[left]))
        best[left[closer]], cluster[left[closer]] = distance[closer], number
    return cluster, best


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"])
                yield batch.assign(to_pivots=list(_distances(rows, pivots)))

    return vectors.mapInPandas(measured, "vec_id bigint, vector array<bigint>, to_pivots array<double>")


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids replaced by the mean of their vectors, rounded down; those without vectors stay."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack(batch["vector"])
            cluster, _ = nearest(rows, np.stack(batch["to_pivots"]), centroids, pivots)
            for number in np.unique(cluster):
                members = rows[cluster == number]
                yield pd.DataFrame({"cluster": number, "place": np.arange(rows.shape[1]), "total": members.sum(axis=0), "members": len(members)})

    totals = (vectors.mapInPandas(sums, "cluster int, place int, total bigint, members bigint").groupBy("cluster", "place")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster, row.place] = int(row.total) // row.members
    return moved


def clusters(vectors: DataFrame, order: Column, count: int, rounds: int) -> DataFrame:
    """Cluster (vec_id, vector) rows of integer vectors of one size.

    The ``count`` vectors that come first by ``order`` are the first centroids (all
    vectors, if there are fewer). Returns vec_id, cluster, squared distance, the sums
    of the distances over the cluster and over everything, and the SHA-256 of the
    cluster's centroid. Repeated rows count as often as they occur; an empty table
    gives an empty result.
    """
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    if not first:
        return vectors.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()))
    centroids = np.array([row.vector for row in first], np.int64)
    pivots = centroids[:PIVOTS]
    cached = staged(_with_pivot_distances(vectors, pivots), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(cached, centroids, pivots)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(np.stack(batch["vector"]), np.stack(batch["to_pivots"]), centroids, pivots)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    found = staged(cached.mapInPandas(assigned, "vec_id bigint, cluster int, distance bigint"), "clusters")
    # One row per centroid: small whatever the number of vectors.
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = found.sparkSession.createDataFrame(
        [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", *_RESULT)


_RESULT = {"cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}
