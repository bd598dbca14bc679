"""Linked vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import vector_graph
from skyledger.llm.vector_graph import linked_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up_vectors() -> np.ndarray:
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    base = np.concatenate([c + 0.9 * random.normal(size=(60, 16)) for c in centres])
    near = np.concatenate([base[i] + 0.12 * random.normal(size=(25, 16)) for i in range(0, 360, 40)])
    return np.concatenate([base, near, base[:50], 3 * base[:5], np.repeat(base[7:8], 40, axis=0)]).astype("float32")


def test_links_and_components_match_brute_force(spark, monkeypatch):
    vectors = made_up_vectors()
    frame = spark.createDataFrame([(i * 3, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA).withColumn("unit", F.lit("own"))
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(units))
    for _ in range(len(units)):
        lowest = np.minimum(lowest, np.where(linked, lowest, len(units)).min(axis=1))
    for piece in (1000, 90):
        monkeypatch.setattr(vector_graph, "PIECE", piece)
        rows = sorted(linked_vectors(frame).collect())
        found = np.array([r.n_links for r in rows])
        assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.98 * linked.sum()
        assert np.mean([r.component_id == 3 * c for r, c in zip(rows, lowest)]) > 0.98
        assert all(r.kept == (r.vec_id == r.component_id) and r.recall >= 0.9 for r in rows)


def test_separated_groups_are_all_searched(spark):
    random = np.random.default_rng(5)
    groups = np.repeat(random.normal(size=(20, 64)), 50, axis=0)
    vectors = (groups + 0.25 * random.normal(size=groups.shape)).astype("float32")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9).sum(axis=1) - 1
    rows = sorted(linked_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)).collect())
    assert sum(r.n_links for r in rows) >= 0.98 * linked.sum() > 0
    assert [r.component_id for r in rows] == [i // 50 * 50 for i in range(1000)]


def test_audit_measures_rare_links_and_stops_a_bad_result(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(900, 32))
    vectors[1] = vectors[0] + 0.01
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    assert {r.vec_id for r in linked_vectors(frame).where("n_links > 0").collect()} == {0, 1}
    monkeypatch.setattr(vector_graph, "PIECE", 900)
    monkeypatch.setattr(vector_graph, "_found_links", lambda nodes, *_: nodes.selectExpr("node", "0L as links", "node as lower"))
    with pytest.raises(RuntimeError, match="audited links"):
        linked_vectors(frame, beam=1800)


def test_vectors_that_link_with_nothing(spark):
    odd = [None, [], [0.0] * 4, [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 0.0], [1.0, 0.0, 0.0, 0.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(odd)] + [(None, [0.0, 1.0, 0.0, 0.0], 0)], SCHEMA)
    rows = linked_vectors(frame).collect()
    assert len(rows) == 9 and all(r.n_links == 0 and r.component_id == r.vec_id for r in rows)
    assert linked_vectors(frame.limit(0)).count() == 0
