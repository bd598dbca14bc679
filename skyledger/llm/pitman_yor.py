"""A hierarchical Pitman-Yor language model that scores whole documents.

The restaurant of a context, the word before, serves the next word. Contexts
share one parent restaurant, which serves words whatever came before, and that
one draws on the uniform distribution. Customers are seated by the Chinese
restaurant process. What a seating means for the probabilities is the number of
tables per dish, so a Gibbs sweep draws that number for every dish of every
context from its distribution given all the rest, then for every dish of the
parent. A gamma variable per restaurant, drawn given its tables, makes the dishes
independent of each other, so they are drawn at once. A dish ordered once has one
table in every seating and stays out of the sweeps. Predictive probabilities are
averaged over the sweeps after the first.

Every word is a dish and a context of its own, and one more dish stands for any
word never seen, so the probabilities after a context add up to one. Pairs,
contexts and words are tables in Spark, joined by the hashes of the words; only
sums over all words are gathered.
"""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.staging import discard, staged
from skyledger.llm.words import CASELESS, Words, mixed, split_words, text_slices

DISCOUNT, STRENGTH = 0.7, 1.0
#: Customers of a dish up to which the distribution of its tables is tabulated.
TABULATED = 256
SWEEPS = 5
BLOCK_BYTES = 12 << 20
#: Stands for the end of a document, and as a context for its beginning.
END_HASH = np.uint64(1)


@lru_cache(maxsize=1)
def _log_seatings() -> np.ndarray:
    """Logarithm of the summed weights of all ways to seat c customers at t tables, by c and t."""
    tables = np.arange(TABULATED + 1)
    sums = np.full((TABULATED + 1, TABULATED + 1), -np.inf)
    sums[0, 0] = 0
    for customers in range(TABULATED):
        joined = sums[customers] + np.log(np.maximum(customers - DISCOUNT * tables, 1e-300))
        opened = np.concatenate(([-np.inf], sums[customers, :-1]))
        sums[customers + 1] = np.logaddexp(joined, opened)
    return sums


def _many_tables(customers: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Tables of dishes with many customers.

    Table sizes are a Poisson process given their sum. One table takes most customers; the others are close
    to a Poisson number, thinned so that the expected sum is the number of customers.
    """
    low, high = np.full(len(customers), -700.0), np.zeros(len(customers))
    for _ in range(60):
        middle = (low + high) / 2
        large = np.log(weight) + np.log1p(-np.exp(np.minimum(middle, -1e-12))) + (DISCOUNT - 1) * middle > np.log(customers)
        low, high = np.where(large, middle, low), np.where(large, high, middle)
    mean = weight / DISCOUNT * -np.expm1(DISCOUNT * low)
    normal = NormalDist()
    others = np.array([max(0, round(m + m ** 0.5 * normal.inv_cdf(u))) if m > 30 else 0 for m, u in zip(mean, chance)], np.int64)
    few = np.flatnonzero(mean <= 30)
    term = np.exp(-mean[few])
    reached = term.copy()
    for count in range(1, 100):
        others[few] += reached < chance[few]
        term *= mean[few] / count
        reached += term
    return np.minimum(others + 1, customers)


def _drawn_tables(customers: np.ndarray, weight: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Number of tables of each dish: t has the weight of all seatings at t tables times ``weight`` to the power t.

    ``chance`` holds uniform numbers between 0 and 1 that settle the draws.
    """
    tables = np.minimum(customers, 1)
    for count in np.unique(customers[(customers > 1) & (customers <= TABULATED)]):
        rows = np.flatnonzero(customers == count)
        logs = _log_seatings()[count, 1:count + 1] + np.log(weight[rows, None]) * np.arange(1, count + 1)
        sums = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
        tables[rows] = 1 + (sums < chance[rows, None] * sums[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > TABULATED)
    if len(many):
        tables[many] = _many_tables(customers[many], weight[many], chance[many])
    return tables


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the keys alone, so a repeated task draws the same."""
    return (mixed(keys.astype(np.uint64)) >> np.uint64(12)).astype(float) / 2.0**52 + 2.0**-54


def _gamma(opened: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gamma variable of each restaurant given its tables, by the cube of a normal number (Wilson and Hilferty)."""
    shape = STRENGTH / DISCOUNT + opened
    normal = np.sqrt(-2 * np.log(_uniform(keys))) * np.cos(2 * np.pi * _uniform(keys ^ np.int64(0x5DEECE66D)))
    return shape * np.maximum(1 - 1 / (9 * shape) + normal / (3 * np.sqrt(shape)), 1e-3) ** 3


def _tables(customers: Column | str, opened: Column, shared: Column, restaurant: Column, dish: Column) -> Column:
    """Tables of a dish, given the tables of its restaurant and the dish's probability in the parent; keys settle the draws."""
    def draw(customers: pd.Series, opened: pd.Series, shared: pd.Series, restaurant: pd.Series, dish: pd.Series) -> pd.Series:
        weight = DISCOUNT * _gamma(opened.to_numpy(float), restaurant.to_numpy()) * shared.to_numpy(float)
        return pd.Series(_drawn_tables(customers.to_numpy(), weight, _uniform(dish.to_numpy())))

    return F.pandas_udf(draw, "bigint")(customers, opened, shared, restaurant, dish)


def _pair_tables(sweep: int, opened: Column, shared: Column) -> Column:
    """Tables of each pair when its customers are seated anew in a sweep."""
    drawn = _tables("total", opened, shared, F.xxhash64("context", F.lit(sweep)), F.xxhash64("context", "word", F.lit(sweep)))
    return F.when(F.col("total") > 1, drawn).otherwise(F.col("total"))


def pair_probabilities(pairs: DataFrame) -> DataFrame:
    """Learn from pairs of words (``context``, ``word``, ``total``), each listed once; those with a total of 0 are only scored.

    Adds ``count``, how often the word was seen, and ``value``, its probability after the context.
    """
    once, dishes = F.count_if(F.col("total") == 1).alias("once"), F.count_if(F.col("total") > 0).cast("double")
    contexts = staged(pairs.groupBy("context").agg(F.sum("total").alias("customers"), once, F.array(dishes).alias("opened")), "contexts")
    counts = staged(pairs.groupBy("word").agg(F.sum("total").alias("count"), once), "word-counts")
    size = counts.where("count > 0").count() + 1
    words, root_opened = counts.withColumn("shared", F.array(F.lit(1 / size))), float(size)
    for sweep in range(SWEEPS):
        seats = (pairs.where("total > 1").join(contexts.select("context", F.col("opened")[sweep].alias("opened")), "context")
                 .join(words.select("word", F.col("shared")[sweep].alias("shared")), "word")
                 .select("context", "word", _pair_tables(sweep, F.col("opened"), F.col("shared")).alias("tables")))
        ends = F.explode(F.map_from_arrays(F.array(F.lit("context"), F.lit("word")), F.array("context", "word"))).alias("end", "hash")
        new = staged(seats.select(ends, "tables").groupBy("end", "hash").agg(F.sum("tables").alias("new")), "new-tables")
        of = lambda end: new.where(F.col("end") == end).select(F.col("hash").alias(end), "new")
        all_new = F.coalesce("new", F.lit(0)) + F.col("once")
        before = contexts
        contexts = staged(contexts.join(of("context"), "context", "left").select(
            "context", "customers", "once", F.concat("opened", F.array(all_new.cast("double"))).alias("opened")), "contexts")
        discard(before)
        # Each new table is a customer of the parent.
        sent = words.join(of("word"), "word", "left").withColumn("new", all_new)
        root = staged(sent.withColumn("root", _tables(
            "new", F.lit(root_opened), F.lit(1 / size), F.xxhash64(F.lit(sweep)), F.xxhash64("word", F.lit(sweep)))), "parent")
        discard(new, counts if sweep == 0 else parent)
        parent = root
        customers, root_opened = (float(v or 0) for v in root.agg(F.sum("new"), F.sum("root")).first())
        uniform = (STRENGTH + DISCOUNT * root_opened) / size
        words = root.select("word", "count", "once", F.concat("shared", F.array(
            (F.col("new") - DISCOUNT * F.col("root") + uniform) / (STRENGTH + customers))).alias("shared"))
    opened, shared = F.col("opened"), F.col("shared")
    sums = [F.col("total") - DISCOUNT * _pair_tables(sweep, opened[sweep], shared[sweep])
            + (STRENGTH + DISCOUNT * opened[sweep + 1]) * shared[sweep + 1] for sweep in range(1, SWEEPS)]
    value = sum(sums[1:], sums[0]) / len(sums) / (STRENGTH + F.col("customers"))
    return pairs.join(contexts.drop("once"), "context").join(words.drop("once"), "word").select("context", "word", "total", "count", value.alias("value"))


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Contexts and hashes of all words, followed by those of each document's end."""
    before = np.concatenate(([END_HASH], words.hashes))
    first, end = words.bounds[:-1], words.bounds[1:]
    last = np.where(end > first, before[end], END_HASH)
    before = before[:-1]
    before[first[end > first]] = END_HASH
    return np.append(before, last), np.append(words.hashes, np.full(len(first), END_HASH))


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context + np.uint64(1)) + word


def _block_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Different pairs of a block, and how often its training documents hold them."""
    found = []
    for train, part in rows.groupby("train"):
        for texts in text_slices(pa.array(part["text"], pa.binary())):
            context, word = _steps(split_words(texts, letters=CASELESS))
            keys, at, counts = np.unique(_pair_keys(context, word), return_index=True, return_counts=True)
            found.append((keys, context[at], word[at], counts * int(train)))
    keys, context, word, counts = map(np.concatenate, zip(*found))
    _, at, place = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.bincount(place, counts).astype(np.int64)
    order = np.argsort(context[at])  # equal contexts side by side take less room
    at = at[order]
    return pd.DataFrame({"block": rows["block"].iloc[0], "context": context[at].view(np.int64), "word": word[at].view(np.int64),
                         "count": counts[order]})


def score_documents(documents: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``train`` holds, and score all rows.

    Words are runs of characters other than ASCII white space, A to Z equal to a to z; every document
    ends with an end token. Returns one row per document: id, ``train``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (their number), ``base_score`` (an additively smoothed unigram
    model) and ``score`` (this model), both log10 probabilities. NULL texts are empty.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), text.alias("text"))
    bytes_ = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(bytes_ // BLOCK_BYTES + 1)))
    found = staged(blocks.groupBy("block").applyInPandas(
        _block_pairs, "block bigint, context bigint, word bigint, count bigint"), "block-pairs")
    pairs = staged(found.groupBy("context", "word").agg(F.sum("count").alias("total")), "pairs")
    values = staged(pair_probabilities(pairs), "pair-probabilities")
    tokens = int(pairs.agg(F.sum("total")).first()[0] or 0)
    types = pairs.where("total > 0").select("word").distinct().count()
    discard(pairs)

    def score(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys = _pair_keys(*(known[c].to_numpy(np.int64).view(np.uint64) for c in ("context", "word")))
        order = np.argsort(keys)
        keys, counts, values = keys[order], known["count"].to_numpy()[order], known["value"].to_numpy()[order]
        parts = [np.zeros((4, 0))]
        for part in text_slices(pa.array(texts["text"], pa.binary())):
            split = split_words(part, letters=CASELESS)
            doc = np.append(np.repeat(np.arange(len(part)), np.diff(split.bounds)), np.arange(len(part)))
            at = np.searchsorted(keys, _pair_keys(*_steps(split)))
            base = np.log10((counts[at] + 0.5) / (tokens + 0.5 * (types + 1)))
            parts.append(np.stack([np.bincount(doc, v, len(part)) for v in (
                np.ones(len(doc)), counts[at] > 0, base, np.log10(values[at]))]))
        n_tokens, n_known, base, model = np.concatenate(parts, axis=1)
        return pd.DataFrame({"id": texts["id"].to_numpy(), "train": texts["train"].to_numpy(), "n_tokens": n_tokens.astype(int),
                             "n_known": n_known.astype(int), "train_tokens": tokens, "base_score": base, "score": model})

    known = found.select("block", "context", "word").join(values.drop("total"), ["context", "word"])
    scored = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, f"id {kind}, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
