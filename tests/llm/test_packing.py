"""Packing: every id in exactly one place, sequences without gaps, and little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.packing import pack, packed_documents, plan_sequences
from tests.llm.rows import ODD_TEXTS, documents


def definition(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def sequences(rows, window):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    assert sorted(found) == list(range(len(found)))
    for parts in found.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    return found


def test_round_trip_of_all_ids(spark):
    random.seed(2)
    tokenizer = definition("byte_bpe_50k.json")
    texts = [" ".join(random.choices(["the", "cat,", "sat\n", "Ünïcode", "🙂"], k=random.randrange(90))) for _ in range(300)]
    texts += ODD_TEXTS + texts[:9] + ["it's <|endoftext|>\t\x1c  here"]
    rows = packed_documents(documents(spark, texts), tokenizer, window=64).collect()
    sequences(rows, 64)
    plain = Tokenizer.from_str(tokenizer)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(r.ids for r in pieces) == ids.tobytes()
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)


@pytest.mark.parametrize("lengths", [[1], [2048] * 3, [700] * 500, "many", [1500] * 200 + [600] * 200])
def test_padding_is_small(spark, lengths):
    random.seed(4)
    if lengths == "many":
        lengths = [min(2048, 1 + int(random.expovariate(1 / 500))) for _ in range(20_000)]
    pieces = spark.createDataFrame([(i % 7, n) for i, n in enumerate(lengths)], "doc bigint, length bigint")
    found = sequences(pack(pieces).collect(), 2048)
    assert sum(len(parts) for parts in found.values()) == len(lengths)
    if len(lengths) > 10_000:
        assert len(found) * 2048 < 1.01 * sum(lengths)


def test_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc bigint, length bigint")).count() == 0
    assert len(plan_sequences(np.zeros(9, int), 8)) == 0
