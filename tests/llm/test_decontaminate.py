"""Benchmark overlaps against word-by-word comparison of every alignment."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm.decontaminate import MASKS, benchmark_overlaps, drop_contaminated
from tests.llm.rows import ODD_TEXTS, documents

WORDS = [f"w{i}" for i in range(60)]


def slow_pairs(texts: dict, items: dict) -> set:
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
    pairs = set()
    for (d, text), (i, item) in itertools.product(texts.items(), items.items()):
        text, item = split(text), split(item)
        size = min(13, len(item))
        for a in range(len(text) - size + 1):
            for b in range(len(item) - size + 1):
                same = sum(x == y for x, y in zip(text[a:a + size], item[b:b + size]))
                if size >= 4 and same >= (11 if size == 13 else size - 1 if size >= 8 else size):
                    pairs.add((d, i))
    return pairs


def test_masks_hit_every_window_with_two_substitutions():
    for changed in itertools.combinations(range(13), 2):
        assert any(not {at + m for m in mask} & set(changed) for mask in MASKS for at in range(13 - mask[-1]))


def made_up_rows(spark):
    random.seed(3)
    items = {i: " ".join(random.choices(WORDS, k=k)) for i, k in enumerate([5, 9, 13, 14, 30, 30, 40, 60])}
    texts = []
    for number, item in enumerate(list(items.values()) * 6):
        words = item.split()
        for _ in range(number // 8):
            words[random.randrange(len(words))] = "other"
        cut = random.choice([0, 0, len(words) // 2])
        texts.append(" ".join([*random.choices(WORDS, k=40), *words[cut:], *random.choices(WORDS, k=9)]).upper().replace(" ", ", ", 50))
    texts += [" ".join(random.choices(WORDS, k=200)) for _ in range(20)] + ODD_TEXTS
    bench = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "w1 w2 w3"), (0, items[0])], "item_id bigint, text string")
    return texts, items, bench


def test_pairs_match_brute_force_in_one_or_many_blocks(spark):
    texts, items, bench = made_up_rows(spark)
    expected = slow_pairs(dict(enumerate(texts)), items)
    for size in (8_000_000, 100):
        found = benchmark_overlaps(documents(spark, texts), bench, block_characters=size).collect()
        assert len(found) == len({(r.doc_id, r.item_id) for r in found})
        assert {(r.doc_id, r.item_id) for r in found} == expected
    assert 25 < len(expected) < 48 and np.mean([r.n_equal / r.n_words for r in found]) > 0.8


def test_filter_keeps_clean_rows_and_columns(spark):
    texts, items, bench = made_up_rows(spark)
    rows = documents(spark, texts).withColumn("item_id", F.lit("own column")).withColumn("overlaps", F.lit(1))
    dirty = {d for d, _ in slow_pairs(dict(enumerate(texts)), items)}
    for size in (8_000_000, 100):
        kept = drop_contaminated(rows, bench, block_characters=size)
        assert kept.columns == rows.columns
        assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - dirty


def test_repeated_words_and_sentences_take_no_longer(spark):
    chorus = [f"{a} la" for a in WORDS[:9]]
    items = {1: "ha " * 500, 2: "ha ho " * 300, 3: " ".join(chorus * 40), 4: "no " * 12 + " ".join(WORDS[:20])}
    texts = ["ha " * 60_000, "ho ha " * 30_000, " ".join(["start", *chorus * 3_000, "end"]), "no " * 5_000 + " ".join(WORDS[:5]), "ha " * 12]
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    started = time.monotonic()
    found = {(r.doc_id, r.item_id): r.n_equal for r in benchmark_overlaps(documents(spark, texts), bench).collect()}
    assert time.monotonic() - started < 30
    assert found == {(0, 1): 500, (1, 2): 600, (2, 3): 720, (3, 4): 17}


def test_empty_tables(spark):
    texts, _, bench = made_up_rows(spark)
    assert benchmark_overlaps(documents(spark, []), bench).count() == 0
    assert benchmark_overlaps(documents(spark, texts), bench.limit(0)).count() == 0
    assert drop_contaminated(documents(spark, texts), bench.limit(0)).count() == len(texts)
