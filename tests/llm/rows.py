"""Small tables for the tests of this folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Odd texts made up for the tests: nothing, only white space, control and non-ASCII characters, one long word.
ODD_TEXTS = [None, "", " \t\n", "a", "\x1c\x85 ", "Ünïcode İΣ ß 漢字 🙂", "x" * 70_000, "no-break space here\x0bthere"]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
