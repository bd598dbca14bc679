"""Trie nodes against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import turn_trie
from skyledger.llm.turn_trie import conversation_nodes, packed_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        path = tuple(conversations[conv])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("segment, shard, listed", [(256, 100_000, 1024), (3, 20, 4)])
def test_matches_all_prefixes(spark, monkeypatch, segment, shard, listed):
    for name, value in (("SEGMENT", segment), ("SHARD_TURNS", shard), ("LISTED", listed)):
        monkeypatch.setattr(turn_trie, name, value)
    random = np.random.default_rng(12)
    # Made-up turns: few different ones, so that many conversations share them.
    conversations = {c * 7: [("user" if t % 2 else "", "éß"[:k] * (k + 1)) for t, k in enumerate(random.integers(0, 3, random.integers(1, 9)))]
                     for c in range(200)}
    conversations |= {2000 + c: conversations[7] for c in range(90)} | {5000: [("user", "again")] * 40, 5001: [("user", "again")] * 37}
    rows = [(c, 2 * t, r or None, x or None, "clashes") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows += [(6000, 3, "user", "later", ""), (6000, None, "user", "first", ""), (6000, 3, "user", "later", "")]
    conversations |= {6000: [("user", "first"), ("user", "later"), ("user", "later")], 6001: []}
    silent = spark.createDataFrame([(6001,), (7,)], "conv_id bigint")
    found = [tuple(r) for r in conversation_nodes(spark.createDataFrame(rows, SCHEMA), silent).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_nodes(conversations)


def test_no_conversations(spark):
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_path_leads_to_a_node_of_its_own():
    random = np.random.default_rng(13)
    paths = [tuple(random.integers(0, 50, random.integers(1, 6))) for _ in range(3000)]
    lengths = np.array([len(p) for p in paths])
    starts = np.cumsum(lengths) - lengths
    _, reached = packed_trie(np.concatenate(paths), starts, lengths)
    nodes = {(p[:d + 1], reached[s + d]) for p, s in zip(paths, starts) for d in range(len(p))}
    assert len(nodes) == len({prefix for prefix, _ in nodes}) == len({node for _, node in nodes})
