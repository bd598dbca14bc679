"""Clusters against a full search in plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm.centroids import clusters, scaled_vectors
from skyledger.llm.queries import vector_clusters

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string"


def plain_clusters(kept: dict[int, list[int]], count: int, rounds: int) -> dict[int, tuple[int, int]]:
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((squared(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [kept[i] for i in kept if found[i][1] == number]
            if members:
                centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in assign().items()}


def test_matches_a_full_search(spark, tmp_path):
    random = np.random.default_rng(11)
    centres = random.normal(size=(7, 64))
    vectors = [(centres[i % 7] + 0.8 * random.normal(size=64)).astype("float32").tolist() for i in range(300)]
    vectors += vectors[:40] + [[0.0] * 64] * 30 + [[1000.5] * 64]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [math.inf] + [1.0] * 63]
    rows = [(i * 3, v, 0, "clashes") for i, v in enumerate(vectors + odd)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = {i * 3: [math.floor(256 * x) for x in v] for i, v in enumerate(vectors)}
    expected = plain_clusters(kept, 40, 5)
    found = vector_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected and len(found) == len(kept)
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    assert all(r.cluster_inertia == sum(d for n, d, _ in expected.values() if n == r.cluster) for r in found[:20])


def test_few_repeated_or_no_vectors(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [-1.0, 0.5])], "vec_id bigint, embedding array<double>")
    rows = sorted(clusters(scaled_vectors(frame, 2), F.col("vec_id"), 10, 2).collect())
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in rows] == [(5, 0, 0, 0), (5, 0, 0, 0), (6, 2, 0, 0)]
    nothing = clusters(scaled_vectors(frame.limit(0), 2), F.col("vec_id"), 10, 2)
    assert nothing.count() == 0 and nothing.columns == rows[0].__fields__
