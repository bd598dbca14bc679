"""Toxicity of texts by two class-conditional Kneser-Ney models of the words' letters.

One model learns from toxic documents and one from ordinary documents. Both
predict a word letter by letter from the letters before it, so a rare word is
judged by the longest beginning that is known. Absolute discounting removes two
documents from every count, and the freed mass goes to backoff counts that both
models share: the number of different beginnings in which a letter follows two
others. What only one or two documents contain therefore scores as neutral.

A document is described by the difference of the two log-likelihoods,
normalised by its length in words in several ways (mean, mean of the toxic
side, share of strongly toxic words). A logistic curve, fitted on labelled
documents that the counts have not seen, turns these into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.staging import staged

#: Words; longer runs of letters are read in consecutive pieces of 12, so scripts without spaces are read in full too.
LETTERS = re.compile(r"[^\W\d_]{1,12}")
DISCOUNT = 2
SHARED_WEIGHT = 30.0
STRONG = (2.0, 3.5)
MOST_KNOWN_WORDS = 100_000


def _spelled(word: str) -> str:
    """The word between a start and an end mark."""
    return f"^{word}$"


def _beginnings(text: str) -> list[str]:
    """Every beginning of every different word."""
    return [s[:k] for s in map(_spelled, set(LETTERS.findall(text.lower()))) for k in range(1, len(s) + 1)]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and ordinary documents per beginning; counted here, as a text has many times its own length of them."""
    for batch in batches:
        counts = Counter(), Counter()
        for toxic, text in zip(batch["toxic"], batch["text"]):
            counts[toxic == 0].update(_beginnings(text))
        known = list(counts[0].keys() | counts[1].keys())
        if known:
            yield pd.DataFrame({"beginning": known, "toxic": [counts[0][s] for s in known], "ordinary": [counts[1][s] for s in known]})


def _differences(toxic: Counter, ordinary: Counter) -> tuple[dict, dict]:
    """Log-likelihood difference of each known beginning, and of words that leave it for unknown letters."""
    known = sorted(set(toxic) | set(ordinary), key=lambda s: (len(s), s))
    follows, contexts = Counter(), Counter()
    for s in known:
        if len(s) > 1:
            follows[s[-3:]] += 1
            contexts[s[-3:-1]] += 1
    whole = {"^": 0.0}
    for s in known:
        if len(s) > 1:
            shared = (follows[s[-3:]] + 0.015) / (contexts[s[-3:-1]] + 0.5)
            models = [(max(c[s] - DISCOUNT, 0) + SHARED_WEIGHT * shared) / (c[s[:-1]] + SHARED_WEIGHT) for c in (toxic, ordinary)]
            whole[s] = whole.get(s[:-1], 0.0) + math.log(models[0] / models[1])
    left = {s: v + math.log((ordinary[s] + SHARED_WEIGHT) / (toxic[s] + SHARED_WEIGHT)) for s, v in whole.items()}
    return whole, left


class _WordScores(dict):
    """Difference of the two models' log-likelihoods by word, filled as words are met."""

    def __init__(self, whole: dict, left: dict) -> None:
        super().__init__()
        self.whole, self.left = whole, left

    def __missing__(self, word: str) -> float:
        if len(self) >= MOST_KNOWN_WORDS:
            self.clear()
        spelled = _spelled(word)
        value = self.whole.get(spelled)
        end = len(spelled)
        while value is None:
            end -= 1
            value = self.left.get(spelled[:end])
        self[word] = value
        return value


def _measures(text: str, scores: _WordScores) -> list[float]:
    words = LETTERS.findall(text.lower())
    if not words:
        return [0.0] * 5
    values = np.fromiter(map(scores.__getitem__, words), float, len(words))
    return [values.mean(), np.maximum(values, 0).mean(), float(np.cbrt((values ** 3).mean())),
            *((values > bound).mean() for bound in STRONG)]


def _fitted(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression weights, intercept last, by Newton steps with a unit penalty on standard scores."""
    mean, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    rows = np.c_[(measures - mean) / spread, np.ones(len(measures))]
    weights = np.zeros(rows.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(len(weights))
        weights += np.linalg.solve(slope, rows.T @ (toxic - p) - weights)
    slopes = weights[:-1] / spread
    return np.append(slopes, weights[-1] - slopes @ mean)


@dataclass
class ToxicityModel:
    """Scores by word beginning and the weights of the document measures."""

    whole: dict
    left: dict
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from 0 to 1; NULL counts as an empty text."""
        shared = SparkContext.getOrCreate().broadcast((self.whole, self.left, self.weights))

        @F.pandas_udf("double")
        def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            whole, left, weights = shared.value
            scores = _WordScores(whole, left)
            for batch in texts:
                rows = np.array([_measures(t, scores) for t in batch]).reshape(-1, len(weights) - 1)
                yield pd.Series(1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1]))))

        return compute(F.coalesce(text, F.lit("")))


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          toxic_column: str = "toxic", most_labelled: int = 10_000) -> ToxicityModel:
    """Learn from labelled documents; ``most_labelled`` of them, taken by a hash of the id, at most.

    Half of these give the counts and half fit the logistic curve. Rows without
    an id or label are ignored; a document with any toxic label counts as
    toxic. Without documents of both classes every text scores close to 0.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(toxic_column).cast("int").alias("toxic")).dropna()
              .groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_labelled))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = staged(texts.join(F.broadcast(sample), "id").withColumn("half", F.crc32(F.concat(F.lit("half"), F.col("id").cast("string"))) % 2)
                  .dropDuplicates(["id"]), "labelled")

    counts = (rows.where("half = 0").select("toxic", "text").mapInPandas(_counted, "beginning string, toxic bigint, ordinary bigint")
              .groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .where(F.greatest("toxic", "ordinary") > DISCOUNT).toPandas())
    whole, left = _differences(*(Counter(dict(zip(counts.beginning, counts[c].astype(int)))) for c in ("toxic", "ordinary")))

    shared = rows.sparkSession.sparkContext.broadcast((whole, left))

    @F.pandas_udf("array<double>")
    def measures(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = _WordScores(*shared.value)
        for batch in texts:
            yield batch.map(lambda t: _measures(t, scores))

    seen = rows.where("half = 1").select("toxic", measures("text").alias("measures")).toPandas()
    if seen.toxic.nunique() < 2:
        return ToxicityModel(whole, left, np.array([0.0] * 5 + [-10.0]))
    return ToxicityModel(whole, left, _fitted(np.stack(seen.measures), seen.toxic.to_numpy(float)))
