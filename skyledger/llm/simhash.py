"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint has one bit per hash bit, set where over half of the document's
shingle hashes have it set. Two fingerprints at most five bits apart, cut into
three segments, agree on some segment in all but one bit at most. So every distinct fingerprint is indexed under each segment as it is and
under each segment with one bit deleted. Partners then meet in an equality
join, whose condition verifies the full distance. In the deletion variants,
one side holds the fingerprints with the deleted bit set and the other side
those without it, so a pair that is equal there does not meet once per bit.

Copies share one fingerprint and are indexed once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.staging import staged

LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bit ranges of the three segments of a fingerprint: first bit and width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 5
_BYTE_ONES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words; of all words if there are fewer."""
    found = text.translate(LOWER_CASE).split()
    if not found:
        return []
    runs = [b" ".join(found)] if len(found) < words else map(b" ".join, zip(*(found[i:] for i in range(words))))
    return list(map(partial(xxhash.xxh64_intdigest, seed=42), runs))


def _majority(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have set."""
    counts = np.zeros(64, np.int64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & _BYTE_ONES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))  # a byte holds up to 255
        counts[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit number; texts without words (and NULL) give 0."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = (_shingle_hashes(value.as_buffer().to_pybytes(), shingle_words) for value in batch)
            yield pa.array([_majority(np.array(h, np.uint64)) if h else 0 for h in hashes], pa.int64())

    return compute(F.coalesce(text, F.lit("")).cast("binary"))


def _index(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and segment variant: the variant's key, and the deleted bit if there is one."""
    value = F.col("fingerprint")
    variants = []
    for number, (first, width) in enumerate(SEGMENTS):
        segment = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
        variants.append(F.struct((segment + F.lit((64 + number) << 22)).alias("key"), F.lit(None).cast("int").alias("bit")))
        variants += [F.struct((segment.bitwiseAND(F.lit(~(1 << i))) + F.lit((first + i) << 22)).alias("key"),
                              F.shiftrightunsigned(segment, i).bitwiseAND(F.lit(1)).cast("int").alias("bit"))
                     for i in range(width)]
    return fingerprints.select("fingerprint", F.inline(F.array(*variants)))


def linked_fingerprints(fingerprints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Pairs of different fingerprints (one distinct column) at most ``most_bits`` bits apart, possibly repeated."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"three segments find distances up to {MOST_BITS} bits")
    index = _index(fingerprints.toDF("fingerprint").distinct())
    left = index.where("bit is null or bit = 0").select("key", F.col("fingerprint").alias("a"), F.col("bit").alias("gap"))
    right = index.where("bit is null or bit = 1").select("key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    once = F.col("gap").isNotNull() | (F.col("a") < F.col("b"))
    # Spark takes the index for no larger than the fingerprints, each of which has 67 rows there, and would broadcast it.
    return left.join(right.hint("merge"), (left.key == right.key) & once & near).select("a", "b")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``most_bits`` differing bits. Every input row gives a row, repeated rows
    and NULL ids included; NULL ids never name a group that has another id.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = staged(documents.select(F.col(id_column).alias("id"),
                                   fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    return with_groups(rows, most_bits).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def with_groups(rows: DataFrame, most_bits: int = 4) -> DataFrame:
    """Add the group (``component``, a fingerprint) and its smallest id (``component_id``) to (id, fingerprint, ...)."""
    groups = connected_components(linked_fingerprints(rows.select("fingerprint"), most_bits))
    lowest = rows.groupBy("fingerprint").agg(F.min("id").alias("lowest")).join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    lowest = lowest.select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    named = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return rows.join(lowest.join(named, "component"), "fingerprint").drop("lowest")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Of repeated rows with that id one stays. A group whose ids are all NULL keeps one row.
    """
    rows = staged(documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("row"),
                                   F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place"),
                                   fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    light = with_groups(rows.select("id", "place", "fingerprint"), most_bits)
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "place"))
    kept = light.groupBy("component").agg(first.alias("first")).select(F.col("first.place").alias("place"))
    return rows.join(kept, "place", "left_semi").select("row.*")
