"""Near-duplicate embeddings through a flat neighbour graph.

1. Equal vectors become one node. Nodes are dealt to their nearest cluster
   centres, several each, so the shards overlap. A crowded cluster is cut into
   pieces, and every two pieces meet in one task, so memory stays bounded.
2. Each piece builds a robust-pruned graph: a node keeps its closest candidate,
   drops those that the kept one already leads to, and goes on. The lists that
   a node has from different pieces are united.
3. Every node is searched from the medoid of each connected part of the graph:
   greedily at first, then expanding everything within the range of the
   threshold. Cosines are exact (double precision).
4. Nodes are audited against all nodes until enough of them have links. If too
   few of these links were found, the search runs again with more overlap and a
   wider beam, in the end over all pairs.

Tasks return counts and one edge per node, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.staging import staged

PIECE = 1000
MOST_CENTRES = 2048
SAMPLE = 20_000
DEGREE = 16
#: The audit ends when this many nodes with links were met; it compares up to AUDIT_BATCH nodes at a time.
AUDITED = 200
AUDIT_BATCH = 2000
LEAST_RECALL = 0.95
RANGE_SLACK = 0.1


def unit(vector: np.ndarray | None) -> bytes | None:
    """Unit vector as bytes; nothing for vectors that are NULL, empty, zero or not finite."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if v is None else v for v in vector], float)
    if not np.isfinite(values).all() or not values.any():
        return None
    values /= np.abs(values).max()
    return (values / np.sqrt(values @ values) + 0.0).tobytes()


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of spherical k-means on a sample."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(6):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def pruned_graph(units: np.ndarray, candidates: int = 48, reach: float = 1.2) -> np.ndarray:
    """Robust-pruned out-neighbours of every row, padded with the row itself."""
    count = len(units)
    graph = np.repeat(np.arange(count)[:, None], DEGREE, axis=1)
    if count < 2:
        return graph
    size = min(candidates, count - 1)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    near = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable"), 1)
    distance = 1 - np.take_along_axis(cosines, near, 1)
    alive = np.ones_like(near, bool)
    rows = np.arange(count)
    for place in range(DEGREE):
        first = np.argmax(alive, axis=1)
        some = alive[rows, first]
        kept = near[rows, first]
        graph[some, place] = kept[some]
        between = 1 - cosines[kept[:, None], near]
        alive &= reach * between > distance
        alive[rows, first] = False
    return graph


def medoids(units: np.ndarray, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The most central row of each connected part; row i has the neighbours ``flat[bounds[i]:bounds[i + 1]]``, itself among them."""
    part = np.arange(len(units))
    while True:  # smallest row of the part
        new = np.minimum.reduceat(part[flat], bounds[:-1])
        new = new[new]
        if (new == part).all():
            break
        part = new
    sums = np.zeros_like(units)
    np.add.at(sums, part, units)
    order = np.lexsort((-np.einsum("ij,ij->i", units, sums[part]), part))
    return order[np.unique(part[order], return_index=True)[1]]


def search(units: np.ndarray, neighbours: list[np.ndarray], threshold: float, beam: int) -> np.ndarray:
    """Cosines of every row with the rows that its search met, -2 elsewhere; all rows are searched together.

    Neighbours are mutual, and every row is its own neighbour.
    """
    count = len(units)
    bounds = np.concatenate(([0], np.cumsum([len(n) for n in neighbours])))
    flat = np.concatenate(neighbours)
    start = medoids(units, flat, bounds)
    met = np.full((count, count), -2.0)
    met[:, start] = units @ units[start].T
    waiting = np.zeros((count, count), bool)
    waiting[:, start] = True
    active = np.arange(count)
    while len(active):
        values = np.where(waiting[active], met[active], -2)
        best = np.argmax(values, axis=1)
        bar = np.partition(met[active], -min(beam, count), axis=1)[:, -min(beam, count)]
        top = values[np.arange(len(active)), best]
        expand = values >= threshold - RANGE_SLACK
        expand[np.arange(len(active)), best] |= (top >= bar) & (top > -2)
        row, node = np.nonzero(expand)
        if not len(row):
            break
        query = active[row]
        waiting[query, node] = False
        sizes = bounds[node + 1] - bounds[node]
        query = np.repeat(query, sizes)
        found = flat[np.repeat(bounds[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        pairs = np.unique((query * count + found)[met[query, found] == -2])
        for part in np.array_split(pairs, len(pairs) // 100_000 + 1):
            query, found = np.divmod(part, count)
            met[query, found] = np.einsum("ij,ij->i", units[query], units[found])
            waiting[query, found] = True
        active = active[np.unique(row)]
    return met


def _shard_links(rows: pd.DataFrame, threshold: float, beam: int) -> pd.DataFrame:
    """Links between the nodes of one task: how many vectors each node links to, and a smaller linked node."""
    rows = rows.sort_values("node").reset_index(drop=True)
    units = np.stack([np.frombuffer(u) for u in rows["unit"]])
    nodes, copies, cluster = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["cluster"][0]
    places = []
    for own, listed in enumerate(rows["neighbours"]):
        at = np.minimum(np.searchsorted(nodes, listed), len(nodes) - 1)
        places.append(np.append(at[nodes[at] == listed], own))
    back = pd.Series(np.repeat(np.arange(len(nodes)), [len(p) for p in places])).groupby(np.concatenate(places)).apply(np.array)
    united = [np.union1d(p, back[i]) for i, p in enumerate(places)]
    linked = search(units, united, threshold, beam) >= threshold
    linked |= linked.T
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(nodes))
    while True:  # smallest node reachable inside the task
        new = np.minimum(lowest, np.where(linked, lowest, len(nodes)).min(axis=1))
        new = new[new]
        if (new == lowest).all():
            break
        lowest = new
    # A pair that shares several clusters counts in the first of them; pieces count pairs across only when they differ.
    first_shared = np.full(linked.shape, np.iinfo(np.int64).max)
    clusters = np.stack(rows["clusters"])
    for column in clusters.T:
        shared = (column[:, None, None] == clusters[None]).any(axis=2)
        first_shared = np.where(shared, np.minimum(first_shared, column[:, None]), first_shared)
    piece = rows["piece"].to_numpy()
    counted = linked & (first_shared == cluster) & ((piece[:, None] != piece) | (rows["low"][0] == rows["high"][0]))
    return pd.DataFrame({"node": nodes, "links": counted @ copies, "lower": nodes[lowest]})


def _found_links(nodes: DataFrame, threshold: float, overlap: int, beam: int) -> DataFrame:
    """One row per node and task: ``links`` and ``lower``, the smallest node of its group there."""
    spark = nodes.sparkSession
    total = nodes.count()
    width = nodes.agg(F.max(F.length("unit"))).first()[0] or 8
    sample = nodes.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).toPandas()["unit"]
    padded = lambda units: np.stack([np.frombuffer(u.ljust(width, b"\0")) for u in units])
    # With enough overlap for a copy of each node in every piece, one cluster holds all pairs.
    count = 1 if overlap * PIECE >= total else min(MOST_CENTRES, total * overlap // PIECE)
    centres = _centres(padded(sample), count) if total else np.zeros((1, 1))
    shared = spark.sparkContext.broadcast(centres)
    overlap = min(overlap, len(centres))

    @F.pandas_udf("array<bigint>")
    def nearest(units: pd.Series) -> pd.Series:
        order = np.argsort(-(padded(units) @ shared.value.T), axis=1, kind="stable")[:, :overlap]
        return pd.Series(list(np.sort(order, axis=1)))

    dealt = staged(nodes.withColumn("clusters", nearest("unit")).withColumn("cluster", F.explode("clusters"))
                   .withColumn("size", F.length("unit")), "vector-shards")
    pieces = dealt.groupBy("cluster", "size").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    dealt = dealt.join(F.broadcast(pieces), ["cluster", "size"]).withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graph = pruned_graph(np.stack([np.frombuffer(u) for u in rows["unit"]]))
        return pd.DataFrame({"node": rows["node"], "near": list(rows["node"].to_numpy()[graph])})

    lists = (dealt.select("cluster", "size", "piece", "node", "unit").groupBy("cluster", "size", "piece")
             .applyInPandas(build, "node bigint, near array<bigint>")
             .groupBy("node").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("neighbours")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1))
    tasks = (dealt.join(lists, "node").withColumn("other", other)
             .withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other")))
    return tasks.groupBy("cluster", "size", "low", "high").applyInPandas(
        lambda rows: _shard_links(rows, threshold, beam), "node bigint, links bigint, lower bigint")


def _true_links(nodes: DataFrame, chosen: pd.DataFrame, threshold: float) -> DataFrame:
    """Links of the chosen nodes (``node``, ``true``), from their cosines with all nodes."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = chosen["unit"].map(len).to_numpy()
        places = {size: np.flatnonzero(lengths == size) for size in set(lengths)}
        units = {size: np.stack(chosen["unit"].iloc[at].map(np.frombuffer)) for size, at in places.items()}
        own, true = chosen["node"].to_numpy(), np.zeros(len(chosen), np.int64)
        for batch in batches:
            for size, theirs in batch.groupby(batch["unit"].map(len)):
                if size in places:
                    cosines = units[size] @ np.stack(theirs["unit"].map(np.frombuffer)).T
                    linked = (cosines >= threshold) & (own[places[size], None] != theirs["node"].to_numpy())
                    true[places[size]] += linked @ theirs["copies"].to_numpy()
        yield pd.DataFrame({"node": own, "true": true})[true > 0]

    return nodes.mapInPandas(compare, "node bigint, true bigint").groupBy("node").agg(F.sum("true").alias("true"))


def audited_recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the links of audited nodes that ``links`` holds.

    Nodes are audited in random order until AUDITED of them have links or none is left; 1 if there are no links at all.
    """
    order = F.xxhash64("node", F.lit("audit"))
    rest, size = nodes, AUDITED
    linked = true = found = 0
    while linked < AUDITED:
        chosen = rest.select("node", "unit", order.alias("order")).orderBy("order").limit(size).toPandas()
        if chosen.empty:
            break
        both = _true_links(nodes, chosen[["node", "unit"]], threshold).join(links, "node", "left")
        sums = both.agg(F.count("*"), F.sum("true"), F.sum(F.least("true", F.coalesce("links", F.lit(0))))).first()
        linked, true, found = (a + (b or 0) for a, b in zip((linked, true, found), sums))
        rest, size = nodes.where(order > int(chosen["order"].iloc[-1])), AUDIT_BATCH
    return found / true if true else 1.0


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9,
                   overlap: int = 3, beam: int = 12) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept`` and the audited ``recall``.

    Vectors link when their cosine is at least ``threshold``. NULL, empty and zero
    vectors, and those with NULL or non-finite components, link with nothing, nor do
    vectors of different length. Repeated rows are further vectors. The search widens until
    the recall is at least LEAST_RECALL.
    """
    as_unit = F.pandas_udf(lambda values: values.map(unit), "binary")
    rows = staged(vectors.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place"),
                                 as_unit(F.col(vector_column)).alias("unit")), "vectors")
    nodes = staged(rows.where("unit is not null").groupBy("unit").agg(
        F.min("place").alias("node"), F.count("*").alias("copies"), F.min("id").alias("lowest")), "vector-nodes")
    total = nodes.count()
    while True:
        found = staged(_found_links(nodes, threshold, overlap, beam), "vector-links")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        recall = audited_recall(nodes, links, threshold)
        if recall >= LEAST_RECALL:
            break
        if overlap * PIECE >= total and beam >= 2 * PIECE:
            raise RuntimeError(f"only {recall:.3f} of the audited links were found by comparing all pairs")
        overlap, beam = 2 * overlap, 2 * beam
    groups = connected_components(found.select("node", "lower"))
    named = (nodes.join(links, "node").join(groups, "node", "left")
             .select("unit", (F.col("links") + F.col("copies") - 1).alias("n_links"), "lowest",
                     F.coalesce("component", "node").alias("component")))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return (rows.join(named.join(lowest, "component").select("unit", "n_links", "component_id"), "unit", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"), F.lit(recall).alias("recall")))
