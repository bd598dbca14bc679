"""Repeated passages against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import repeats
from skyledger.llm.repeats import LENGTH, suffix_array, without_repeats
from tests.llm.rows import ODD_TEXTS, documents


def slow_cut(texts: list) -> list:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        result.append((len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return result


def made_up_texts() -> list:
    random.seed(12)
    word = lambda: "".join(random.choices("abcdeé", k=random.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (30, 40, 45, 60, 200)]
    texts = [text(random.randrange(150)) + random.choice(passages) + text(random.randrange(80)) for _ in range(60)]
    base = text(300)
    texts += [base[:k] + "#" + base[k + 1:] for k in range(0, 1500, 50)] + texts[:4] * 2 + ODD_TEXTS[:6]
    return texts + ["ab" * 300, "ab" * 99 + "a", "z" * 700, passages[4] * 2, passages[0][:LENGTH - 1]]


@pytest.mark.parametrize("shard", [2 << 20, 3000])
def test_removed_bytes_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    texts = made_up_texts()
    rows = {r.doc_id: r for r in without_repeats(documents(spark, texts)).collect()}
    for i, expected in enumerate(slow_cut(texts)):
        r = rows[i]
        assert (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, r.kept_sha256) == expected, i
    assert without_repeats(documents(spark, [])).count() == 0


def test_suffix_array_sorts_all_suffixes():
    random.seed(1)
    data = bytes(random.choices(b"ab", k=3000)) + b"ab" * 200
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
