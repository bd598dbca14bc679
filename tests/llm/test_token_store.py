"""The token store read back against plain encoding."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm import token_store
from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_packing import definition


def test_round_trip_in_ascending_order(spark, tmp_path, monkeypatch):
    random.seed(9)
    tokenizer = definition("word_bpe_49k.json")
    texts = [" ".join(random.choices(["the", "Cat,", "sat\n", "Ünïcode", "🙂", "éa"], k=random.randrange(900))) for _ in range(400)]
    texts += ODD_TEXTS + ["it's <|endoftext|>\t here", "<|startoftext|>"]
    ids = random.sample(range(2**40, 2**40 + 10_000), len(texts))
    monkeypatch.setattr(token_store, "BLOCK_BYTES", 20_000)
    path = str(tmp_path / "store")
    token_store.write_tokens(documents(spark, [*texts, "no id"], [*ids, None]), path, tokenizer)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_str(tokenizer)
    expected = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in zip(ids, texts)}
    assert [r.doc_id for r in rows] == [None, *sorted(ids)]
    assert {r.doc_id: r.ids for r in rows[1:]} == expected
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    assert [r.ids for r in token_store.read_document(spark, path, ids[5]).collect()] == [expected[ids[5]]]
    assert spark.read.parquet(f"{path}/blocks").count() > 4


def test_few_or_no_documents(spark, tmp_path):
    for number, texts in enumerate([[], [None]]):
        path = str(tmp_path / str(number))
        token_store.write_tokens(documents(spark, texts), path, definition("word_bpe_49k.json"))
        assert [r.n_tokens for r in token_store.read_tokens(spark, path).collect()] == [1] * len(texts)
