"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents

WORDS = [f"w{i}" for i in range(400)]


def slow_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes: list, linked) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def near_copies() -> list:
    random.seed(5)
    texts = []
    for _ in range(12):
        words = random.choices(WORDS, k=300)
        texts.append(" ".join(words))
        for _ in range(6):
            words = list(words)
            words[random.randrange(300)] = "changed"
            texts.append(" ".join(words))
    return texts + texts[:5] + ODD_TEXTS


def test_groups_match_brute_force(spark):
    texts = near_copies()
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    groups = slow_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert len(set(groups.values())) < 60


def test_links_match_brute_force_at_every_distance(spark):
    random.seed(6)
    values = [random.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in random.sample(range(64), k)) for v in values for k in (1, 2, 4, 5, 6)]
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "f bigint")
    pairs = {(min(r.a, r.b), max(r.a, r.b)) for r in linked_fingerprints(frame).collect()}
    signed = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    assert pairs == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}


def test_one_document_of_each_group_stays(spark):
    texts = near_copies()
    rows = documents(spark, texts + texts[:3], [*range(len(texts)), 0, 1, None])
    rows = rows.withColumn("fingerprint", F.lit("own column")).withColumn("component_id", F.lit(1))
    groups = near_duplicate_groups(rows).where("component_id is not null")
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.component_id for r in groups.select("component_id").distinct().collect())


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.seed(7)
    random.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}


def test_fingerprint_index_is_never_gathered(spark):
    few = spark.range(50).select(F.xxhash64("id").alias("fingerprint"))
    plan = linked_fingerprints(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
