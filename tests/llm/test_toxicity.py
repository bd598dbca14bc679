"""The toxicity model on held-out rows, and on odd input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger.llm.toxicity import LETTERS, train
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("toxic", model.score(F.col("text")).alias("score")).toPandas()
    flagged, toxic = rows.score >= 0.7, rows.toxic == 1
    assert (flagged & toxic).sum() >= 0.8 * toxic.sum()
    assert (flagged & ~toxic).sum() <= 0.03 * flagged.sum() + 1
    assert rows.score.between(0, 1).all()


def test_odd_and_missing_input(spark):
    rows = documents(spark, ODD_TEXTS * 2).withColumn("score", F.lit("own column"))
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (None, 1), (3, None), (77, 1)], "doc_id bigint, toxic int")
    for some in (labels, labels.limit(0)):
        scores = [r.s for r in rows.select(train(rows, some).score(F.col("text")).alias("s")).collect()]
        assert len(scores) == len(ODD_TEXTS) * 2 and all(0 <= s < 0.7 for s in scores)
    assert documents(spark, []).where(train(rows, labels).score(F.col("text")) < 0.7).count() == 0


def test_long_words_are_read_to_the_end():
    words = [LETTERS.findall(w) for w in ("internationalisation", "internationalist", "漢" * 30, "x2y_z")]
    assert words == [["internationa", "lisation"], ["internationa", "list"], ["漢" * 12, "漢" * 12, "漢" * 6], ["x", "y", "z"]]
