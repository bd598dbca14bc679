"""Pack tokenized documents into training sequences of a fixed window with little padding.

Documents longer than the window are cut into full windows and a rest. Only the
lengths of the rests matter from there on, so the packing is solved on their
histogram, which has one bin per length whatever the number of documents:

1. enumerate shallow combinations, of one to three lengths, that fill a window;
2. find non-negative repeat counts whose combinations add up to the histogram
   (non-negative least squares by accelerated projected gradient steps);
3. round the counts down, and pack what remains greedily, longest first.

Every rest then has a rank among the rests of its length, and a table of rank
ranges names its sequence and its place there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from skyledger.llm.staging import staged
from skyledger.llm.token_ids import encoder
from skyledger.operators.identity import assign_dense_ids

STEPS = 400


def combinations(window: int, lengths: np.ndarray, grid: int = 32) -> np.ndarray:
    """Rows of up to three lengths (0: unused, longest first) that exist and fill the window exactly.

    All pairs are listed. Of triples, those whose shortest part lies on a grid of ``grid`` steps.
    """
    exists = np.zeros(window + 1, bool)
    exists[lengths] = True
    shortest = np.unique(np.linspace(1, window // 3, grid).astype(int)) if window >= 3 else np.zeros(0, int)
    first, third = np.meshgrid(np.arange(1, window + 1), np.concatenate(([0], shortest)), indexing="ij")
    second = window - first - third
    fits = (first >= second) & ((second >= third) | (second == 0) & (third == 0)) & (second >= 0)
    rows = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return rows[np.all(exists[rows] | (rows == 0), axis=1)]


def repeat_counts(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative counts for which the combinations come closest to the histogram (least squares)."""
    used = rows > 0
    column = np.repeat(np.arange(len(rows)), used.sum(axis=1))
    length = rows[used]
    demand = np.bincount(length, minlength=len(histogram)).astype(float)
    step = 1 / max(1.0, 9 * demand.max(initial=1) ** 0.5 * 3)
    counts = ahead = np.zeros(len(rows))
    momentum = 1.0
    for _ in range(STEPS):
        miss = np.bincount(length, ahead[column], len(histogram)) - histogram
        new = np.maximum(ahead - step * np.bincount(column, miss[length], len(rows)), 0)
        next_momentum = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / next_momentum * (new - counts)
        counts, momentum = new, next_momentum
    return counts


def _greedy(left: np.ndarray, window: int) -> Iterator[tuple[list[int], int]]:
    """Fill windows with the longest rests that still fit; repeat each filling while all its lengths last."""
    while len(present := np.flatnonzero(left)):
        parts, room, free = [], window, left.copy()
        while room and len(fitting := present[(present <= room) & (free[present] > 0)]):
            longest = int(fitting[-1])
            take = min(int(free[longest]), room // longest)
            parts += [longest] * take
            free[longest] -= take
            room -= longest * take
        need = np.bincount(parts, minlength=len(left))
        times = int((left[need > 0] // need[need > 0]).min())
        left -= need * times
        yield parts, times


def plan_sequences(histogram: np.ndarray, window: int) -> pd.DataFrame:
    """Where the rests of each length go, as ranges of ranks.

    Returns rows (length, first_rank, sequence, step, offset): the rest with rank r
    from ``first_rank`` to the next row's goes to sequence ``sequence + r - first_rank``
    at ``offset``. Sequences count from 0 without gaps.
    """
    left = histogram.astype(np.int64).copy()
    fillings = []
    if left.any():
        rows = combinations(window, np.flatnonzero(left))
        counts = repeat_counts(rows, left.astype(float)) if len(rows) else np.zeros(0)
        for which in np.argsort(-counts, kind="stable"):
            if counts[which] < 1:
                break
            need = np.bincount(rows[which][rows[which] > 0], minlength=len(left))
            times = min(int(counts[which]), int((left[need > 0] // need[need > 0]).min()))
            if times:
                left -= need * times
                fillings.append((rows[which][rows[which] > 0].tolist(), times))
        fillings += _greedy(left, window)
    ranges, rank, sequence = [], np.zeros(len(left), np.int64), 0
    for parts, times in fillings:
        offset = 0
        for part in parts:
            ranges.append((part, int(rank[part]), sequence, offset))
            rank[part] += times
            offset += part
        sequence += times
    return pd.DataFrame(ranges, columns=["length", "first_rank", "sequence", "offset"]).sort_values(["length", "first_rank"])


def token_pieces(documents: DataFrame, tokenizer: str, window: int = 2048, end: int = 1, id_column: str = "doc_id",
                 text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``window`` ids.

    ``tokenizer`` is the definition (JSON) for the ``tokenizers`` library; each
    document ends with the id ``end``. Returns the id, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens`` and, with ``keep_ids``, ``ids`` (little-endian unsigned 32-bit).
    """
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], encoder(shared.value).encode(batch["text"].tolist(), end)):
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids)) + ((piece,) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    schema = f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids binary" * keep_ids
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema).withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (rows with a ``length`` from 1 to ``window``).

    Full pieces are sequences of their own. Sequences count from 0 without gaps and are filled
    from offset 0 without gaps. Repeated rows are different pieces; an empty table stays empty.
    """
    order = ["length", *(c for c in pieces.columns if c not in ("length", "ids"))]
    ranked = assign_dense_ids(pieces, order, start_after=-1, id_col="place")
    sizes = ranked.groupBy("length").count().toPandas()
    histogram = np.zeros(window + 1, np.int64)
    histogram[sizes["length"].astype(int)] = sizes["count"]
    before = np.concatenate(([0], np.cumsum(histogram)[:-1]))
    full, histogram[window] = int(histogram[window]), 0
    plan = plan_sequences(histogram, window)
    first_place = np.append((before[plan.length] + plan.first_rank).to_numpy(np.int64), before[window])
    sequence = np.append(plan.sequence.to_numpy(np.int64) + full, 0)
    offset = np.append(plan.offset.to_numpy(np.int64), 0)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(place: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first_place, place, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + place - first_place[at], "offset": offset[at]})

    return ranked.withColumn("placed", placed("place")).select(*pieces.columns, "placed.*")


def packed_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end: int = 1, id_column: str = "doc_id",
                     text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its ``sequence_id`` and ``offset``.

    NULL and empty texts are documents of the end id alone. Repeated rows are packed as
    often as they occur; an empty table has no pieces.
    """
    pieces = token_pieces(documents, tokenizer, window, end, id_column, text_column, keep_ids)
    if not keep_ids:
        return pack(staged(pieces, "pieces"), window)
    # Packing looks at lengths only, so the ids stay where they are until every piece has its place.
    pieces = staged(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("length", "piece"), window).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").drop("piece")
