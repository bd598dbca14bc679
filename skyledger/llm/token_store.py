"""Token ids on disk: short documents compressed one by one with a shared dictionary.

A store is a folder with two Parquet tables:

- ``dictionary``: one row with the zstandard dictionary and its hash;
- ``blocks``: rows of about a megabyte. A block keeps the dictionary hash, the
  documents' ids in ascending order, where each compressed document begins in
  the payload (``offsets``, with the end of the last one), and the number of
  ids in each document.

One document is read by finding its block from the id range and decompressing
only its own bytes. The dictionary is trained on the id arrays of a bounded
sample of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.llm.token_ids import encoder

BLOCK_BYTES = 1 << 20
BLOCKS = ("part int, number bigint, first_doc bigint, last_doc bigint, dictionary_hash string, "
          "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, payload binary")


def train_dictionary(texts: list[str], tokenizer: str, end: int, most_bytes: int) -> bytes:
    """A zstandard dictionary for serialized id arrays; empty if there is too little to learn from."""
    samples = [ids.tobytes()[:1 << 17] for ids in encoder(tokenizer).encode(texts, end)]
    try:
        return zstandard.train_dictionary(min(most_bytes, max(256, sum(map(len, samples)) // 10)), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end: int = 1, id_column: str = "doc_id",
                 text_column: str = "text", sample_documents: int = 1000, dictionary_bytes: int = 112_640) -> None:
    """Tokenize documents and write them to a new store in ascending id order (NULL ids first).

    ``tokenizer`` is the definition (JSON) for the ``tokenizers`` library. NULL texts are empty;
    each document ends with the id ``end``. At most ``sample_documents`` texts train the dictionary.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = rows.select(F.xxhash64("id", "text").alias("order"), F.left("text", F.lit(20_000)).alias("text"))
    texts = [r.text for r in sample.orderBy("order", "text").limit(sample_documents).collect()]
    dictionary = train_dictionary(texts, tokenizer, end, dictionary_bytes)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, trained = shared.value
        compressor = zstandard.ZstdCompressor(level=3, **_compression(trained))
        number, docs, counts, parts, size = 0, [], [], [], 0

        def block() -> pd.DataFrame:
            known = [d for d in docs if d is not None]
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            return pd.DataFrame([[part, number, min(known, default=None), max(known, default=None), name, docs, counts,
                                  offsets, b"".join(parts)]], columns=columns)

        part = 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            ids = [None if missing else int(i) for i, missing in zip(batch["id"], batch["id"].isna())]
            for doc, tokens in zip(ids, encoder(definition).encode(batch["text"].tolist(), end)):
                docs.append(doc)
                counts.append(len(tokens))
                parts.append(compressor.compress(tokens.tobytes()))
                size += len(parts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, docs, counts, parts, size = number + 1, [], [], [], 0
        if docs:
            yield block()

    columns = [c.split()[0] for c in BLOCKS.split(", ")]
    order = ["id", F.xxhash64("text")]
    ranged = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    ids = F.col("id").cast("decimal(19,0)")  # keeps whole numbers exact beside NULLs in pandas
    (ranged.select(F.spark_partition_id().alias("part"), ids.alias("id"), "text")
     .mapInPandas(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def _documents(spark: SparkSession, path: str, blocks: DataFrame, wanted: int | None = None) -> DataFrame:
    """Documents of blocks that carry a ``block_start``; only those with the id ``wanted``, if given."""
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(**_compression(shared.value))
        for batch in batches:
            for block in batch.itertuples():
                if block.dictionary_hash != name:
                    raise ValueError("a block was written with another dictionary")
                starts = block.block_start + np.cumsum(block.n_tokens) - block.n_tokens
                ids = pd.array([None if pd.isna(d) else int(d) for d in block.doc_ids], "Int64")
                places = range(len(ids)) if wanted is None else np.flatnonzero((ids == wanted).fillna(False))
                parts = [decompressor.decompress(block.payload[block.offsets[i]:block.offsets[i + 1]]) for i in places]
                yield pd.DataFrame({"doc_id": ids[list(places)], "start": starts[list(places)],
                                    "n_tokens": np.array([len(p) // 4 for p in parts], "int64"), "ids": parts})

    return blocks.mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "number", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("size"))
    earlier = (Window.unboundedPreceding, -1)
    in_part = F.sum("size").over(Window.partitionBy("part").orderBy("number").rowsBetween(*earlier))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(*earlier))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before.alias("before"))  # a row per partition
    starts = sizes.withColumn("in_part", in_part).join(F.broadcast(parts), "part").select(
        "part", "number", (F.coalesce("before", F.lit(0)) + F.coalesce("in_part", F.lit(0))).alias("block_start"))
    return _documents(spark, path, blocks.join(starts, ["part", "number"]))


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The ids of one document (all rows with its id); other blocks and documents are not decompressed."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    return _documents(spark, path, blocks.withColumn("block_start", F.lit(0)), doc_id).drop("start")
