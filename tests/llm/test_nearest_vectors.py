"""Nearest vectors against all distances."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import nearest_vectors as module
from skyledger.llm.nearest_vectors import gaps, nearest_vectors, visited

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def all_nearest(vectors: dict[int, list[float]], query: int, most: int = 10) -> list[tuple[float, int]]:
    own = np.array(vectors[query], float)
    others = [(float(np.sqrt(((np.array(v, float) - own) ** 2).sum())), i) for i, v in vectors.items() if i != query and len(v) == len(own)]
    return sorted(others)[:most]


def test_finds_the_nearest_of_clustered_vectors(spark, monkeypatch):
    for name, value in (("PART_VECTORS", 150), ("PART_QUERIES", 3)):
        monkeypatch.setattr(module, name, value)
    random = np.random.default_rng(14)
    centres = 3 * random.normal(size=(12, 24))
    vectors = {i * 5: (centres[i % 12] + random.normal(size=24)).astype("float32").tolist() for i in range(1500)}
    vectors |= {100_000 + i: vectors[100] for i in range(70)} | {90: [1.0, 2.0], 99: [2.0, 2.0], 100_300: [5.0, 2.0]}
    odd = {200_000: None, 200_100: [], 200_200: [0.0] * 24, 200_300: [1.0] * 23 + [None], 200_400: [math.nan] * 24, 200_500: [math.inf] * 24}
    frame = spark.createDataFrame([(i, v, 0, "clashes") for i, v in (vectors | odd).items()], SCHEMA)
    rows = sorted(nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect())
    queries = [i for i in vectors if i % 100 == 0]
    hits = 0
    for query in queries:
        found, expected = [r for r in rows if r.query_id == query], all_nearest(vectors, query)
        assert [r["rank"] for r in found] == list(range(1, len(expected) + 1))
        assert [(r.score, r.vec_id) for r in found] == sorted((r.score, r.vec_id) for r in found)
        assert all(math.isclose(r.score, np.linalg.norm(np.subtract(vectors[query], vectors[r.vec_id])), abs_tol=1e-12) for r in found)
        hits += len({r.vec_id for r in found} & {i for _, i in expected}) / len(expected)
    assert {r.query_id for r in rows} == set(queries) and hits >= 0.95 * len(queries)
    copies = [i for i in vectors if i >= 100_000 and i < 100_070][:9]
    assert [r.vec_id for r in rows if r.query_id == 100_000] == [100, *copies[1:], 100_009]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [4.0, 0.0])], "vec_id bigint, embedding array<double>")
    rows = nearest_vectors(frame, F.col("vec_id") == 0, most=3).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(0, 1, 1), (0, 2, 1), (0, 3, 2)]
    assert nearest_vectors(frame, F.lit(False)).count() == nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_buckets_are_visited_in_order_of_distance():
    place = np.array([0.3, 1.9, -0.4])
    boxes = visited(place, 1.1)
    every = np.stack(np.meshgrid(*[np.arange(-4, 5)] * 3), axis=-1).reshape(-1, 3)
    assert {tuple(b) for b in boxes} == {tuple(b) for b in every[gaps(place, every) <= 1.1]}
    assert boxes[0].tolist() == [0, 1, -1] and (np.diff(gaps(place, boxes)) >= 0).all()
