"""One job per operator over a folder of tables, each returning one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm import (
    centroids, decontaminate, main_text, packing, pii, pitman_yor, repeats, simhash, token_store, toxicity, vector_graph)
from skyledger.llm.nearest_vectors import nearest_vectors
from skyledger.session import new_run_dir, prepare


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    # Texts differ greatly in length; small Arrow batches keep the memory of Python workers low.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Definition of a tokenizer from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that learns from four fifths of them."""
    train = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    scores = pitman_yor.score_documents(_table(spark, tables_dir, "documents"), train)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), *scores.columns[2:])


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return vector_graph.linked_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that repeat anywhere are removed."""
    cut = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", "kept_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences of 2048 ids."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), keep_ids=False)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays unseen, to measure accuracy on."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a token store and read them back."""
    path = new_run_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer_definition("word_bpe_49k.json"))
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, and the spans as kind:start:end."""
    found = _table(spark, tables_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    base = [kind.name for kind in pii.KINDS[:4]]
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the overlap."""
    return decontaminate.benchmark_overlaps(*(_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of all embeddings with 64 components, after five rounds from hashed starting points."""
    kept = centroids.scaled_vectors(_table(spark, tables_dir, "embeddings"), size=64)
    return centroids.clusters(kept, F.sha2(F.concat(F.lit("2:"), "vec_id"), 256), count=40, rounds=5)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
