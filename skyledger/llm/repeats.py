"""Exact removal of passages that repeat anywhere in a corpus, byte by byte.

A passage counts when a string of ``LENGTH`` bytes also starts somewhere else.

1. Candidates. In every such string, the 32-byte piece with the smallest hash is
   its anchor. Equal strings have equal anchors, so strings whose anchor occurs
   once cannot repeat. This loses nothing and leaves a small part of the text.
2. Around each remaining anchor, the strings it belongs to form one segment.
   Equal segments are merged, and segments are dealt to shards by anchor.
3. Each shard builds a suffix array of its segments by Larsson-Sadakane
   refinement, and common prefixes of neighbours by Kasai's rule. An anchor with
   very many segments is spread over several shards; every two of them are merged
   by binary search in the suffix array of one.
4. The repeated strings go back to their texts, where they are cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyledger.llm.staging import discard, staged
from skyledger.llm.words import mixed, text_bytes, text_slices

LENGTH = 200
PIECE = 32
#: Bytes of segments in one shard, about.
SHARD_BYTES = 2 << 20
_LETTER = np.random.default_rng(4).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(28)


def anchors(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of LENGTH bytes in a binary column.

    Returns, per anchor: text number, first string's start in that text, how many
    strings in a row share the anchor, and the anchor's hash.
    """
    data, offsets = text_bytes(column)
    nothing = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return nothing
    hashes = _LETTER[data]
    size = 1
    while size < PIECE:  # hashes of pieces of doubled length
        hashes = mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:])
        size *= 2
    span = LENGTH - PIECE + 1
    lowest = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= span:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if span > size:
        lowest = np.minimum(lowest[:size - span], lowest[span - size:])
    place = (lowest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    inside = np.flatnonzero(np.arange(len(place)) + LENGTH <= offsets[text + 1])
    if not len(inside):
        return nothing
    place, text = place[inside], text[inside]
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
    count = np.diff(np.append(first, len(place)))
    return text[first], inside[first] - offsets[text[first]], count, hashes[place[first]]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order. Each round doubles the sorted prefix and leaves groups of one alone."""
    count = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[:count]
    keys = np.ascontiguousarray(first).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(count, np.int64)
    unsorted, keys, known = np.arange(count), keys[order], 8
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[unsorted]] = np.maximum.accumulate(np.where(new, unsorted, 0))
        alone = new & np.append(new[1:], True)
        unsorted = unsorted[~alone]
        if not len(unsorted):
            return order
        members = order[unsorted]
        further = np.where(members + known < count, rank[np.minimum(members + known, count - 1)], -members - 1)  # ended ones first
        keys = rank[members] * (2 * count + 1) + further + count
        by_key = np.argsort(keys, kind="stable")
        order[unsorted], keys = members[by_key], keys[by_key]
        known *= 2


def _common(words: np.ndarray, data: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Common prefix lengths of suffixes a and b, up to LENGTH, given that ``known`` bytes agree."""
    length = known.copy()
    going = np.flatnonzero(length <= LENGTH - 8)
    while len(going):
        going = going[words[a[going] + length[going]] == words[b[going] + length[going]]]
        length[going] += 8
        going = going[length[going] <= LENGTH - 8]
    going = np.flatnonzero(length < LENGTH)
    while len(going):
        going = going[data[a[going] + length[going]] == data[b[going] + length[going]]]
        length[going] += 1
        going = going[length[going] < LENGTH]
    return length


class _Shard:
    """Segments laid end to end, the starts of their strings, and those starts in sorted order."""

    def __init__(self, segments: list[bytes]) -> None:
        sizes = np.array([len(s) for s in segments])
        self.data = np.frombuffer(b"".join(segments) + bytes(LENGTH + 8), np.uint8)
        self.words = np.lib.stride_tricks.as_strided(np.concatenate((self.data, np.zeros(8, np.uint8))).view(), (len(self.data), 8), (1, 1))
        self.words = np.ascontiguousarray(self.words).view(np.uint64).ravel()
        self.first = np.cumsum(sizes) - sizes
        self.counts = sizes - LENGTH + 1
        self.valid = np.zeros(len(self.data), bool)
        self.valid[np.repeat(self.first - np.cumsum(self.counts) + self.counts, self.counts) + np.arange(self.counts.sum())] = True

    def sorted_starts(self) -> np.ndarray:
        order = suffix_array(self.data)
        return order[self.valid[order]]

    def repeated(self) -> np.ndarray:
        """Starts whose string occurs at another start, by Kasai's rule over all segments side by side."""
        order = self.sorted_starts()
        before = np.full(len(self.data), -1)
        before[order[1:]] = order[:-1]
        found = np.zeros(len(self.data), bool)
        common = np.zeros(len(self.first), np.int64)
        last = np.full(len(self.first), -1)
        for step in range(int(self.counts.max(initial=0))):
            lanes = np.flatnonzero(self.counts > step)
            start = self.first[lanes] + step
            other = before[start]
            carried = (last[lanes] >= 0) & self.valid[last[lanes] + 1]
            known = np.where(carried & (other >= 0), np.maximum(common[lanes] - 1, 0), 0)
            common[lanes] = np.where(other >= 0, _common(self.words, self.data, start, np.maximum(other, 0), known), 0)
            last[lanes] = other
            same = (common[lanes] >= LENGTH) & (other >= 0)
            found[start[same]] = found[other[same]] = True
        return found

    def merged(self, other: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Starts of this and the other shard whose strings occur in both, by binary search."""
        order = self.sorted_starts()
        data, words = np.concatenate((self.data, other.data)), np.concatenate((self.words, other.words))
        starts = np.flatnonzero(other.valid) + len(self.data)
        bounds = []
        for after_equal in (False, True):
            low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = order[np.minimum(middle, len(order) - 1)]
                common = _common(words, data, at, starts, np.zeros(len(starts), np.int64))
                inner = np.minimum(common, LENGTH - 1)
                smaller = np.where(common >= LENGTH, after_equal, data[at + inner] < data[starts + inner])
                low = np.where(open_ & smaller, middle + 1, low)
                high = np.where(open_ & ~smaller, middle, high)
            bounds.append(low)
        edges = np.bincount(bounds[0], minlength=len(order) + 1) - np.bincount(bounds[1], minlength=len(order) + 1)
        mine, theirs = np.zeros(len(self.data), bool), np.zeros(len(other.data), bool)
        mine[order[np.cumsum(edges)[:len(order)] > 0]] = True
        theirs[starts[bounds[1] > bounds[0]] - len(self.data)] = True
        return mine, theirs

    def marks(self, found: np.ndarray) -> list[bytes]:
        """Per segment, one byte for each of its strings: 1 if it was found."""
        return [found[a:a + n].astype(np.uint8).tobytes() for a, n in zip(self.first, self.counts)]


def _repeated_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["low"].iloc[0] == rows["high"].iloc[0]:
        shard = _Shard(rows["segment"].tolist())
        return rows[["anchor", "digest"]].assign(marks=shard.marks(shard.repeated()))
    parts = [rows[rows["piece"] == p] for p in (rows["low"].iloc[0], rows["high"].iloc[0])]
    if not all(map(len, parts)):
        return rows[:0][["anchor", "digest"]].assign(marks=b"")
    shards = [_Shard(p["segment"].tolist()) for p in parts]
    found = shards[0].merged(shards[1])
    return pd.concat([p[["anchor", "digest"]].assign(marks=s.marks(f)) for p, s, f in zip(parts, shards, found)])


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        column, at = pa.array(batch["text"], pa.binary()), 0
        for part in text_slices(column):
            text, start, count, hashes = anchors(part)
            yield pd.DataFrame({"key": batch["key"].to_numpy()[text + at], "check": batch["check"].to_numpy()[text + at],
                                "anchor": hashes.view(np.int64), "range": start << 8 | count})
            at += len(part)


def _segment_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ranges = np.array([(r["range"], r["anchor"]) for r in row.found], np.int64)
            start, count = ranges[:, 0] >> 8, ranges[:, 0] & 255
            yield pd.DataFrame({"key": row.key, "check": row.check, "copies": row.copies, "anchor": ranges[:, 1], "start": start,
                                "segment": [row.text[s:s + n + LENGTH - 1] for s, n in zip(start, count)]})


def _cut(text: bytes, found: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of a text, and the number of removed runs."""
    if found is None:
        return text, 0
    edges = np.zeros(len(text) + 1, np.int64)
    for mark in found:
        starts = mark["start"] + np.flatnonzero(np.frombuffer(mark["marks"], np.uint8))
        edges[starts] += 1
        edges[starts + LENGTH] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), runs


def _cut_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cut = [_cut(text, found) for text, found in zip(batch["text"], batch["found"])]
        yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "n_spans": [n for _, n in cut],
                            "kept": [kept for kept, _ in cut]}).assign(kept_sha256=lambda d: d["kept"].map(lambda k: hashlib.sha256(k).hexdigest()))


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_spans`` (removed runs), ``kept`` (remaining bytes) and ``kept_sha256``.

    Every byte covered by a repeated string of LENGTH bytes goes, at all places where the string
    occurs; copies repeat each other. Strings never cross documents. NULL texts are empty.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.crc32(text).alias("check"),
                             text.cast("binary").alias("text"))
    found = staged(texts.select("key", "check", "text").mapInPandas(_anchor_rows, "key bigint, check bigint, anchor bigint, range bigint"), "anchors")
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    ranges = found.join(often, "anchor").groupBy("key", "check").agg(F.collect_set(F.struct("range", "anchor")).alias("found"))
    different = texts.groupBy("key", "check").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    segments = staged(different.join(ranges, ["key", "check"]).mapInPandas(
        _segment_rows, "key bigint, check bigint, copies bigint, anchor bigint, start bigint, segment binary")
        .withColumn("digest", F.xxhash64("segment")), "segments")
    discard(found)

    merged = segments.groupBy("anchor", "digest").agg(F.sum("copies").alias("copies"), F.first("segment").alias("segment"))
    merged = staged(merged, "merged-segments")
    pieces = merged.groupBy("anchor").agg(F.ceil(F.sum(F.length("segment")) / SHARD_BYTES).alias("pieces"))
    total = merged.agg(F.sum(F.length("segment"))).first()[0] or 0
    crowded = pieces.where("pieces > 1")
    dealt = merged.join(crowded, "anchor", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = (dealt.withColumn("piece", F.pmod("digest", "pieces"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))
             .withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other"))
             .withColumn("shard", F.when(F.col("pieces") > 1, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1)))))
    repeated = dealt.groupBy("shard", "pieces", "low", "high").applyInPandas(_repeated_in_task, "anchor bigint, digest bigint, marks binary")
    copied = merged.where("copies > 1").select("anchor", "digest", F.expr(f"cast(repeat('\\u0001', length(segment) - {LENGTH - 1}) as binary)").alias("marks"))
    back = (segments.select("key", "check", "start", "anchor", "digest").join(repeated.union(copied).where("instr(hex(marks), '1') > 0"), ["anchor", "digest"])
            .groupBy("key", "check").agg(F.collect_list(F.struct("start", "marks")).alias("found")))
    return (texts.join(back, ["key", "check"], "left").select("id", "text", "found")
            .mapInPandas(_cut_rows, f"id {kind}, n_bytes bigint, n_spans bigint, kept binary, kept_sha256 string")
            .withColumnRenamed("id", id_column))
