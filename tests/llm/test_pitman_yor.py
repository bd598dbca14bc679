"""Document scores: exact counts and base scores, and a better held-out likelihood."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm.pitman_yor import DISCOUNT, STRENGTH, TABULATED, _drawn_tables, pair_probabilities, score_documents
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents


def split(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def test_counts_base_and_held_out_likelihood(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = table.union(documents(spark, ODD_TEXTS, range(10**6, 10**6 + len(ODD_TEXTS))).select("doc_id", "text"))
    texts = {r.doc_id: split(r.text) for r in rows.collect()}
    counts = Counter(w for d, words in texts.items() if d % 5 for w in words)
    total = sum(counts.values())
    found = {r.doc_id: r for r in score_documents(rows, F.col("doc_id") % 5 != 0).collect()}
    assert found.keys() == texts.keys()
    for d, words in texts.items():
        r = found[d]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words), rel_tol=1e-9)
    held_out = [r for d, r in found.items() if d % 5 == 0]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_probabilities_of_every_context_add_up_to_one(spark):
    random = np.random.default_rng(1)
    counts = random.poisson(0.3, (60, 60)) * random.integers(1, 5000, (60, 60))
    seen = np.count_nonzero(counts.sum(axis=0))
    counts = np.column_stack((counts[:, counts.sum(axis=0) > 0], np.zeros(60, int)))  # the last word is never seen
    pairs = [(c, w, int(counts[c, w])) for c in range(60) for w in range(seen + 1)]
    model = np.zeros(counts.shape)
    for r in pair_probabilities(spark.createDataFrame(pairs, "context bigint, word bigint, total bigint")).collect():
        model[r.context, r.word] = r.value
        assert r["count"] == counts[:, r.word].sum()
    assert np.allclose(model.sum(axis=1), 1) and (model > 0).all()
    customers = counts[counts > 0]
    tables = _drawn_tables(customers, np.full(len(customers), 0.5), random.random(len(customers)))
    assert (tables >= 1).all() and (tables <= customers).all()


def seatings(customers: int, sizes: tuple = ()):
    """Every way to seat customers one after the other, as table sizes and the weight of the seating."""
    if sum(sizes) == customers:
        yield len(sizes), math.prod(k - DISCOUNT for size in sizes for k in range(1, size))
        return
    for table in range(len(sizes)):
        yield from seatings(customers, sizes[:table] + (sizes[table] + 1,) + sizes[table + 1:])
    yield from seatings(customers, sizes + (1,))


def test_tables_follow_the_weights_of_all_seatings():
    chance = (np.arange(20_000) + 0.5) / 20_000
    for customers, weight in ((2, 0.1), (4, 0.5), (6, 3.0)):
        expected = np.zeros(customers + 1)
        for tables, product in seatings(customers):
            expected[tables] += product * weight ** tables
        drawn = _drawn_tables(np.full(len(chance), customers), np.full(len(chance), weight), chance)
        assert np.allclose(np.bincount(drawn, minlength=customers + 1) / len(chance), expected / expected.sum(), atol=1e-3)


def test_dishes_with_many_customers_follow_the_tabulated_ones():
    chance = (np.arange(2_000) + 0.5) / 2_000
    for weight in (0.001, 0.1, 1.0, 10.0, 100.0, 1000.0):
        few, many = (_drawn_tables(np.full(2_000, c), np.full(2_000, weight), chance).mean() for c in (TABULATED, TABULATED + 1))
        assert abs(many - few) < 0.06 * few + 0.01, (weight, few, many)


def slow_model(train: list[list[str]], sweeps: int = 400):
    """The same model with every customer at a table, taken out and seated again one by one."""
    random = Random(1)
    pairs = [(a, b) for words in train for a, b in zip(["<s>", *words], words)]
    size = len({b for _, b in pairs}) + 1
    rooms = defaultdict(lambda: defaultdict(list))  # restaurant -> dish -> table sizes; None is the parent
    tables = lambda room: sum(map(len, rooms[room].values()))
    guests = lambda room: sum(map(sum, rooms[room].values()))

    def chance(room, word):
        own = rooms[room][word]
        below = 1 / size if room is None else chance(None, word)
        return (sum(own) - DISCOUNT * len(own) + (STRENGTH + DISCOUNT * tables(room)) * below) / (STRENGTH + guests(room))

    def seat(room, word):
        own = rooms[room][word]
        new = (STRENGTH + DISCOUNT * tables(room)) * (1 / size if room is None else chance(None, word))
        table = random.choices(range(len(own) + 1), [n - DISCOUNT for n in own] + [new])[0]
        if table < len(own):
            own[table] += 1
        else:
            own.append(1)
            if room is not None:
                seat(None, word)

    def leave(room, word):
        own = rooms[room][word]
        table = random.choices(range(len(own)), own)[0]
        own[table] -= 1
        if not own[table]:
            del own[table]
            if room is not None:
                leave(None, word)

    for pair in pairs:
        seat(*pair)
    sums, seen = defaultdict(float), {b for _, b in pairs}
    for sweep in range(sweeps):
        for pair in pairs:
            leave(*pair)
            seat(*pair)
        if sweep >= sweeps // 4:
            for a in ["<s>", *seen]:
                for b in seen:
                    sums[a, b] += chance(a, b) / (sweeps - sweeps // 4)
    return sums


def test_scores_match_seating_customers_one_by_one(spark):
    random = Random(5)
    texts = [" ".join(random.choices("abcdef", [9, 5, 3, 2, 1, 1], k=12)) for _ in range(14)]
    chances = slow_model([split(t) for t in texts[:10]])
    for r in score_documents(documents(spark, texts), F.col("doc_id") < 10).collect():
        words = split(texts[r.doc_id])
        expected = sum(math.log10(chances[a, b]) for a, b in zip(["<s>", *words], words))
        assert math.isclose(r.score, expected, rel_tol=0.05)


def test_rare_words_learn_what_follows_them(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [f"{a} {b}" for a, b in zip(words[::2], words[1::2])] * 3 + ["w0 w1", "w0 w3"]
    found = {r.doc_id: r.score for r in score_documents(documents(spark, texts), F.col("doc_id") < 4500).collect()}
    assert found[4500] > found[4501] + 1


def test_nothing_to_learn_from(spark):
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0
    assert [r.n_known for r in score_documents(documents(spark, ["a b"]), F.lit(None)).collect()] == [0]
