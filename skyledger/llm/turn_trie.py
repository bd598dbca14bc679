"""Trie of conversations that share their first turns.

1. Turns get their place in their conversation, and every conversation starts with
   one empty turn, the root. Conversations are cut into segments of bounded length.
2. Segments are sorted by their first turns and dealt to shards. Each shard numbers
   its turns densely, packs BASE and CHECK arrays over these numbers (a double-array
   trie), and follows every segment through them to add up its values per node.
3. Nodes that several shards share, mostly near the root, are merged by a 128-bit key
   of the path that leads to them.

Sums over subtrees need no walk from the leaves. A node belongs to its smallest member.
Then all nodes that a member owns lie in the subtree of any node it goes through, but
for those above a node of its own. So a second pass adds up what members own, and the
owned part above is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from skyledger.llm.staging import staged
from skyledger.operators.identity import assign_dense_ids

#: Most turns in a segment, turns that a shard collects before it builds its trie, and conversations per piece of a list.
SEGMENT = 256
SHARD_TURNS = 100_000
LISTED = 1024

KEY = ["key1", "key2"]
PARENT = ["parent1", "parent2"]


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation, from 1.

    The order is that of ``turn`` (NULL first), then role and text. NULL roles and texts
    become empty; repeated rows are turns of their own.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    numbered = assign_dense_ids(filled, ["conv_id", "turn", "role", "text"], 0, "place")
    first = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    return numbered.join(first, "conv_id").withColumn("place", F.col("place") - F.col("first") + 1).drop("first")


def _wrapped(total: Column) -> Column:
    """A decimal sum of 64-bit integers, brought back to 64 bits the way overflow does."""
    size = F.lit(str(2**64)).cast("decimal(38,0)")
    rest = F.pmod(total, size)
    return F.when(rest > 2**63 - 1, rest - size).otherwise(rest).cast("bigint")


def _segments(turns: DataFrame) -> DataFrame:
    """Bounded pieces of conversations, each with the key of the path before it."""
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in ((1, "hash1"), (2, "hash2"))]
    pieces = (turns.select("conv_id", "place", *hashes, F.octet_length("text").cast("bigint").alias("bytes"))
              .groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "hash1", "hash2", "bytes"))).alias("turns"),
                   *(F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("hash1", "hash2"))))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start = [_wrapped(F.coalesce(F.sum(h).over(before), F.lit(0))).alias(k) for h, k in zip(("hash1", "hash2"), KEY)]
    last = F.lead("piece").over(Window.partitionBy("conv_id").orderBy("piece")).isNull()
    return pieces.select("conv_id", (F.col("piece") * SEGMENT).alias("start"), *start, last.alias("last"),
                         *(F.col(f"turns.{c}").alias(c) for c in ("hash1", "hash2", "bytes")))


def packed_trie(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BASE array of a double-array trie, and the node that every turn of the paths leads to.

    ``turns`` holds the dense turn ids of all paths in a row. Node 0 is the top. The
    child of node n by turn t is slot ``BASE[n] + t`` if CHECK there is n. Siblings are
    placed where all of them find free slots, single children in the first free ones.
    """
    base, check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
    check[0] = 0
    end, spot = 1, 1  # all slots from ``end`` are free, and none before ``spot``
    reached, node, ids = np.zeros(len(turns), np.int64), np.zeros(len(starts), np.int64), int(turns.max()) + 1
    for depth in range(lengths.max()):
        on = np.flatnonzero(lengths > depth)
        turn = turns[starts[on] + depth]
        parent, child = np.divmod(np.unique(node[on] * ids + turn), ids)
        parents, first, sizes = np.unique(parent, return_index=True, return_counts=True)
        many = sizes > 1
        room = end + 64 + len(child) + int((child[first + sizes - 1] - child[first])[many].sum())
        if room > len(base):
            grown = max(room, 2 * len(base)) - len(base)
            base, check = np.append(base, np.zeros(grown, np.int64)), np.append(check, np.full(grown, -1, np.int64))
        for above, start, size in zip(parents[many], first[many], sizes[many]):
            offsets = child[start:start + size] - child[start]
            # A few free slots are tried for the first child; behind the last used slot there is always room.
            tries = spot + np.flatnonzero(check[spot:min(end, spot + 64)] < 0)[:8]
            slot = next((s for s in tries if (check[s + offsets] < 0).all()), end)
            base[above], check[slot + offsets] = slot - child[start], above
            end = max(end, slot + offsets[-1] + 1)
        single = parents[~many]
        if len(single):
            free = spot + np.flatnonzero(check[spot:end + len(single)] < 0)[:len(single)]
            base[single], check[free] = free - child[first[~many]], single
            end, spot = max(end, free[-1] + 1), free[-1] + 1
        following = base[node[on]] + turn
        assert (check[following] == node[on]).all()
        node[on] = reached[starts[on] + depth] = following
    return base[:end], reached


def _shard_nodes(rows: pd.DataFrame, sums: list[str]) -> pd.DataFrame:
    """Nodes of the segments of one shard, with the sums of their members' values.

    The path before a segment counts as its first turn, so one trie holds all segments.
    """
    lengths = rows["hash1"].map(len).to_numpy()
    ends = np.cumsum(lengths)
    flat = lambda column, first: np.insert(np.concatenate(rows[column].to_numpy()).astype(np.int64), ends - lengths, first)
    hashes = [flat(h, rows[k].to_numpy()) for h, k in zip(("hash1", "hash2"), KEY)]
    texts, lengths = flat("bytes", 0), lengths + 1
    starts = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(rows)), lengths)
    place = np.arange(len(row)) - starts[row]
    # Ids follow the order of the sorted segments, so siblings have ids close together.
    order = np.lexsort((*hashes, place))
    new = np.append(True, np.any([np.diff(x[order]) != 0 for x in (place, *hashes)], axis=0))
    earliest = np.minimum.reduceat(row[order], np.flatnonzero(new))
    rank = np.empty(len(earliest), np.int64)
    rank[np.lexsort((earliest, place[order][new]))] = np.arange(len(earliest))
    turns = np.empty(len(row), np.int64)
    turns[order] = rank[np.cumsum(new) - 1]
    _, reached = packed_trie(turns, starts, lengths)

    def along(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values)
        return total - (total - values)[starts][row]

    real = np.flatnonzero(place > 0)
    _, first, member = np.unique(reached[real], return_index=True, return_inverse=True)
    keys, at = [along(h) for h in hashes], real[first]
    smallest = np.full(len(at), np.iinfo(np.int64).max)
    np.minimum.at(smallest, member, rows["conv_id"].to_numpy()[row[real]])
    nodes = {"key1": keys[0][at], "key2": keys[1][at], "parent1": keys[0][at - 1], "parent2": keys[1][at - 1],
             "depth": rows["start"].to_numpy()[row[at]] + place[at] - 1, "bytes": texts[at], "conv_id": smallest}
    for name in sums:
        nodes[name] = np.zeros(len(at), np.int64)
        np.add.at(nodes[name], member, rows[name].to_numpy()[row[real]])
    return pd.DataFrame(nodes)


def _node_sums(segments: DataFrame, sums: list[str]) -> DataFrame:
    """Every node once, with its smallest member and its members' values added up."""
    most = SHARD_TURNS

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["hash1"].map(len).sum())
            if size >= most:
                yield _shard_nodes(pd.concat(waiting), sums)
                waiting, size = [], 0
        if size:
            yield _shard_nodes(pd.concat(waiting), sums)

    schema = ", ".join(f"{c} bigint" for c in [*KEY, *PARENT, "depth", "bytes", "conv_id", *sums])
    same = [F.min(c).alias(c) for c in (*PARENT, "depth", "bytes", "conv_id")]
    return segments.mapInPandas(built, schema).groupBy(*KEY).agg(*same, *(F.sum(c).alias(c) for c in sums))


def _owned_above(nodes: DataFrame) -> DataFrame:
    """Add ``above``: the savings of the owner's nodes on the way to a node."""
    part = F.floor(F.col("depth") / SEGMENT)
    earlier = lambda *keys: Window.partitionBy("conv_id", *keys).rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("part", part).withColumn("within", F.coalesce(F.sum("saved").over(earlier("part").orderBy("depth")), F.lit(0)))
    parts = nodes.groupBy("conv_id", "part").agg(F.sum("saved").alias("saved"))
    before = parts.select("conv_id", "part", F.coalesce(F.sum("saved").over(earlier().orderBy("part")), F.lit(0)).alias("before"))
    return nodes.join(before, ["conv_id", "part"]).withColumn("above", F.col("within") + F.col("before")).drop("part", "within", "before")


def _end_digests(segments: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at a node, as ascending numbers joined by commas.

    The numbers are joined in pieces of bounded size, which one task per node reads in order.
    """
    key = [_wrapped(F.aggregate(h, F.col(k).cast("decimal(38,0)"), lambda total, x: (total + x).cast("decimal(38,0)"))).alias(k)
           for h, k in zip(("hash1", "hash2"), KEY)]
    ends = segments.where("last").select(*key, "conv_id")
    listed = (ends.groupBy(*KEY, F.floor(F.col("conv_id") / LISTED).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key1, key2, ids in zip(batch["key1"], batch["key2"], batch["ids"]):
                if (key1, key2) == current:
                    digest.update(f",{ids}".encode())
                    continue
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (key1, key2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=[*KEY, "ends_sha256"])

    ordered = listed.repartition(*KEY).sortWithinPartitions(*KEY, "piece").select(*KEY, "ids")
    return ordered.mapInPandas(digests, "key1 bigint, key2 bigint, ends_sha256 string")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over (conv_id, turn, role, text) rows.

    A node stands for a different sequence of first turns; the root for none. See
    ``placed_turns`` for the order of turns, NULLs and repeated rows. ``conversations``
    may name (conv_id) conversations that have no turn; they end at the root. An empty
    table has no node.

    Returns, per node: its smallest member (``conv_id``), ``depth``, ``parent_conv_id``,
    how many conversations go through it (``n_convs``), its ``n_children``, the leaves in
    its subtree (``n_leaves``), the bytes of text that storing the nodes of its subtree
    once saves (``saved_tokens``), and ``ends_sha256`` over the conversations that end there.
    """
    placed = placed_turns(turns).select("conv_id", "place", "role", "text")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("bigint").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"))
    # Sorted by path, with the number last, so that copies of one conversation are dealt to many shards too.
    order = ["start", *KEY, F.get("hash1", F.lit(1)), F.get("hash1", F.lit(2)), "conv_id"]
    segments = staged(_segments(placed.union(roots)).repartitionByRange(*order).sortWithinPartitions(*order), "segments")

    nodes = _node_sums(segments.withColumn("n_convs", F.lit(1).cast("bigint")), ["n_convs"])
    nodes = staged(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY))).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"])
    nodes = staged(_owned_above(nodes), "owned-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned_saved"), F.count(F.when(F.col("n_children") == 0, 1)).alias("n_leaves"))
    members = segments.join(owned, "conv_id", "left").fillna(0, ["owned_saved", "n_leaves"])
    below = _node_sums(members, ["owned_saved", "n_leaves"]).select(*KEY, "owned_saved", "n_leaves")
    parents = nodes.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, KEY).join(_end_digests(segments), KEY, "left").join(parents, PARENT, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("owned_saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
