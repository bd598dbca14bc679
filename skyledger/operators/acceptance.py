"""Accepting rows one after another, where an accepted row keeps later rivals out.

A row by row load looks at the rows accepted so far. The same result comes from a
few set-based rounds: rows without an undecided earlier rival are accepted, undecided
rivals of accepted rows are refused, and this is repeated until none is left. Refused
rows never block anything. With ids in no special order the number of rounds grows
with the logarithm of the largest group of rivals.

Rivals share the value of a unique key, or overlap in time under the same key. Busy
keys stay spread out: only aggregates per key value, or per key and time bucket, are
joined back, never rows of one key with each other.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import MICROS_PER_HOUR, NEG_INF
from skyledger.operators.intervals import overlaps_any
from skyledger.session import checkpoint_dir

BUCKET = 3 * MICROS_PER_HOUR
#: Ranges over more buckets than this are compared with all others of their key.
MOST_BUCKETS = 16


class Span(NamedTuple):
    """Columns of half-open ranges in microseconds, of which those with one key must not overlap.

    Ranges are bounded at both ends or at neither. Rows with a NULL key, and empty
    ranges, overlap nothing.
    """

    key: str
    start: str
    end: str

    @property
    def present(self) -> Column:
        return F.col(self.key).isNotNull() & (F.col(self.end) > F.col(self.start))

    @property
    def buckets(self) -> Column:
        bucket = lambda t: F.floor(t / BUCKET).cast("long")
        return F.sequence(bucket(F.col(self.start)), bucket(F.col(self.end) - 1))


def _claims(rows: DataFrame, order: str, unique: list[tuple[str, ...]], span: Span | None) -> DataFrame:
    """(claim, order, holds, heeds): what rows lay claim to, and whose claims can stop them.

    Ranges claim the buckets that they cover. Long ones claim their whole key instead:
    short ranges heed them there, and they heed every other range of the key.
    Claims move as hashes. If two claims ever share one, a row waits for another round, with the same outcome.
    """
    def claim(kind: str, *values: Column, holds: bool = True, heeds: bool = True) -> Column:
        return F.struct(F.xxhash64(F.lit(kind), *values).alias("claim"), F.lit(holds).alias("holds"), F.lit(heeds).alias("heeds"))

    claims = [F.when(~F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys]), claim(str(i), *[F.col(k).cast("string") for k in keys]))
              for i, keys in enumerate(unique)]
    every = F.array_compact(F.array(*claims))
    if span:
        key = F.col(span.key).cast("string")
        long = F.col(span.end) > F.col(span.start) + MOST_BUCKETS * BUCKET
        # The sequence is only built for short ranges.
        short = F.transform(F.when(~long, span.buckets), lambda b: claim("bucket", key, b.cast("string")))
        ranges = (F.when(~span.present, F.array().cast("array<struct<claim:bigint,holds:boolean,heeds:boolean>>"))
                  .when(long, F.array(claim("long", key, heeds=False), claim("all", key)))
                  .otherwise(F.concat(short, F.array(claim("long", key, holds=False), claim("all", key, heeds=False)))))
        every = F.concat(every, F.coalesce(ranges, F.array().cast("array<struct<claim:bigint,holds:boolean,heeds:boolean>>")))
    return rows.select(order, F.explode(every).alias("c")).select(order, "c.*")


def accept_in_order(rows: DataFrame, order: str, unique: list[tuple[str, ...]], span: Span | None = None) -> DataFrame:
    """The rows that are accepted when all are taken by ``order``, a different integer for each.

    ``unique`` lists keys whose values only one accepted row can have; a key that holds a
    NULL clashes with nothing. Ranges of accepted rows do not overlap, if ``span`` is given.
    """
    checkpoint_dir(rows.sparkSession)
    undecided, accepted = rows.checkpoint(), []
    while True:
        claims = _claims(undecided, order, unique, span)
        first = (claims.groupBy("claim").agg(F.min(F.when(F.col("holds"), F.col(order))).alias("_first"), F.max(order).alias("_last"))
                 .where("_first < _last").drop("_last"))
        blocked = claims.where("heeds").join(first, "claim").where(F.col("_first") < F.col(order)).select(order).distinct().checkpoint()
        if blocked.isEmpty():
            return reduce(DataFrame.unionByName, accepted, undecided)
        # Marked once: the rows taken are read again for every key, and by whoever uses the result.
        marked = undecided.join(blocked.withColumn("_blocked", F.lit(True)), order, "left").checkpoint()
        taken = marked.where("_blocked is null").select(rows.columns)
        waiting = marked.where("_blocked").select(rows.columns)
        for keys in unique:
            waiting = waiting.join(taken.select(*keys), list(keys), "left_anti").select(rows.columns)
        if span:
            hits = overlaps_any(taken.where(span.present), waiting.where(span.present), [span.key], span.start, span.end, order)
            waiting = waiting.join(hits.where("hit").select(order), order, "left_anti").select(rows.columns)
        accepted.append(taken)
        undecided = waiting.checkpoint()


def clash_with_earlier(rows: DataFrame, accepted: DataFrame, order: str, unique: list[tuple[str, ...]]) -> DataFrame:
    """The ``order`` of rows that share a unique key with an earlier accepted row."""
    clashes = None
    for keys in unique:
        holders = accepted.select(*keys, F.col(order).alias("_holder"))
        found = rows.join(holders, list(keys)).where(F.col("_holder") < F.col(order)).select(order)
        clashes = found if clashes is None else clashes.union(found)
    return clashes.distinct()


def overlap_with_earlier(rows: DataFrame, accepted: DataFrame, order: str, span: Span) -> DataFrame:
    """The ``order`` of rows whose range overlaps that of an earlier accepted row.

    Accepted ranges of a key do not overlap each other, so few of them lie in one bucket.
    """
    held = accepted.where(span.present).select(span.key, F.col(span.start).alias("_from"), F.col(span.end).alias("_until"), F.col(order).alias("_holder"))
    rows = rows.where(span.present)
    is_open = lambda start: F.col(start) == NEG_INF
    earlier = F.col("_holder") < F.col(order)
    overlap = earlier & (F.col("_from") < F.col(span.end)) & (F.col(span.start) < F.col("_until"))
    # An open range leaves no room for a second one, so these joins find one row per key.
    first = held.groupBy(span.key).agg(F.min("_holder").alias("_holder"))
    of_open = rows.where(is_open(span.start)).join(first, span.key).where(earlier)
    by_open = rows.where(~is_open(span.start)).join(held.where(is_open("_from")), span.key).where(earlier)
    in_bucket = held.where(~is_open("_from")).withColumn("_bucket", F.explode(Span(span.key, "_from", "_until").buckets))
    bounded = rows.where(~is_open(span.start)).withColumn("_bucket", F.explode(span.buckets)).join(in_bucket, [span.key, "_bucket"]).where(overlap)
    return of_open.select(order).union(by_open.select(order)).union(bounded.select(order)).distinct()
