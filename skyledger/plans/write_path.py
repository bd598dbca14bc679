"""The ticket write path, applied to a batch of new tickets from the change feed.

A database runs triggers and constraints row by row. Here one batch runs the
same steps as set-based jobs:

1. look up each candidate's flight (status and scheduled times);
2. reject tickets on cancelled flights;
3. not-null, row checks and references: static per row, one join each;
4. key uniqueness and time overlap against the existing tickets: one
   anti-join and one bucketed overlap count;
5. key uniqueness and overlap against earlier accepted candidates of the
   same passenger: the only order-dependent step, run over the batch alone
   (existing tickets never enter it). Two candidates can only affect each
   other when their times overlap (a repeated flight means equal times), so
   each passenger's candidates are first cut into clusters of overlapping
   times and each cluster is decided on its own: a passenger with a huge
   share of the batch is spread over as many tasks as it has separate trips.
   Candidates without flight times clash with all others; these clashes are
   settled by one aggregate per passenger first;
6. append accepted rows with copied times and refresh reservation totals.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import NEG_INF, POS_INF, range_bounds
from skyledger.model import CABIN_CLASSES, TICKET, TICKET_STATUSES
from skyledger.operators.intervals import gap_sessions, overlaps_any
from skyledger.operators.quality import distinct_rows
from skyledger.plans.audit import active_ticket_ranges
from skyledger.plans.maintenance import insert_changes
from skyledger.session import checkpoint_dir

CANCELLED_MESSAGE = "Cannot create ticket: flight {} is cancelled"


def _flight_lookup(db) -> DataFrame:
    return db.flight.select("flight_id", F.col("flight_status").alias("_flight_status"),
                            F.col("departure_time").alias("_flight_dep"), F.col("arrival_time").alias("_flight_arr"),
                            F.lit(True).alias("_flight_known")).dropDuplicates(["flight_id"])


def cancelled_flight_rejects(db) -> DataFrame:
    """Split insert changes into accepted and rejected by their flight's status."""
    cand = insert_changes(db.ticket_change).select("change_id", "ticket_id", F.col("after.flight_id").alias("flight_id"))
    cancelled = (db.flight.where(F.col("flight_status") == "Cancelled").select("flight_id").distinct()
                 .withColumn("_cancelled", F.lit(True)))
    joined = cand.join(cancelled, "flight_id", "left")
    rejected = F.coalesce(F.col("_cancelled"), F.lit(False))
    reason = F.when(rejected, F.format_string(CANCELLED_MESSAGE.replace("{}", "%d"), F.col("flight_id")))
    return joined.select("change_id", "ticket_id", "flight_id", rejected.alias("rejected"), reason.alias("reason"))


def flight_time_sync(db) -> DataFrame:
    """Inserted tickets and tickets moved to another flight, with the flight's scheduled times."""
    ch = distinct_rows(db.ticket_change, ("change_id",))
    moved = (F.col("op") == "update") & ~F.col("after.flight_id").eqNullSafe(F.col("before.flight_id"))
    sel = ch.where((F.col("op") == "insert") | moved).select("change_id", "ticket_id",
                                                             F.col("after.flight_id").alias("flight_id"))
    f = db.flight.select("flight_id", "departure_time", "arrival_time").dropDuplicates(["flight_id"])
    return sel.join(f, "flight_id", "left").select("change_id", "ticket_id", "flight_id", "departure_time",
                                                   "arrival_time")


def _present(rows: DataFrame, keys: list[str], batch: DataFrame) -> DataFrame:
    """The different keys of a table that the batch names, so that only these are shuffled."""
    return rows.select(*keys).join(batch.select(*keys).distinct(), keys, "left_semi").distinct()


def candidates(db) -> DataFrame:
    """New-ticket candidates with their flight's times and every order-free check."""
    ins = insert_changes(db.ticket_change).checkpoint()
    named = ins.select("after.*")
    cand = ins.select("change_id", "ticket_id", "changed_at",
                      *[F.col(f"after.{c}").alias(c) for c in ["reservation_id", "passenger_id", "flight_id",
                                                               "seat_number", "cabin_class", "fare",
                                                               "ticket_status", "checked_in"]])
    cand = cand.join(_flight_lookup(db), "flight_id", "left")
    cand = cand.withColumn("departure_time", F.col("_flight_dep")).withColumn("arrival_time", F.col("_flight_arr"))
    start, end, _ = range_bounds("departure_time", "arrival_time")
    cand = cand.withColumn("_s", start).withColumn("_e", end)
    status = F.col("ticket_status")
    cand = cand.withColumn("_active", F.coalesce(status != "Refunded", F.lit(False)))
    cand = cand.withColumn("_r_cancelled", F.coalesce(F.col("_flight_status") == "Cancelled", F.lit(False)))
    cand = cand.withColumn("_r_not_null", F.col("seat_number").isNull() | F.col("cabin_class").isNull()
                           | F.col("fare").isNull())
    cand = cand.withColumn("_r_check", F.coalesce(F.col("fare") < 0, F.lit(False))
                           | (F.col("cabin_class").isNotNull() & ~F.col("cabin_class").isin(*CABIN_CLASSES))
                           | (status.isNotNull() & ~status.isin(*TICKET_STATUSES)))
    # References: one left join per parent, flagged when a non-NULL value has no parent.
    res_ids = _present(db.reservation, ["reservation_id"], named).withColumn("_res_known", F.lit(True))
    pas_ids = _present(db.passenger, ["passenger_id"], named).withColumn("_pas_known", F.lit(True))
    cand = cand.join(res_ids, "reservation_id", "left").join(pas_ids, "passenger_id", "left")
    cand = cand.withColumn("_r_fk", (F.col("reservation_id").isNotNull() & F.col("_res_known").isNull())
                           | (F.col("passenger_id").isNotNull() & F.col("_pas_known").isNull())
                           | (F.col("flight_id").isNotNull() & F.col("_flight_known").isNull()))
    # Clashes with existing tickets.
    existing_pairs = _present(db.ticket, ["passenger_id", "flight_id"], named).withColumn("_pair_taken", F.lit(True))
    cand = cand.join(existing_pairs, ["passenger_id", "flight_id"], "left")
    cand = cand.withColumn("_u_existing", F.coalesce(F.col("_pair_taken"), F.lit(False)))
    probes = cand.where(F.col("passenger_id").isNotNull() & F.col("_active")).select("passenger_id", "_s", "_e",
                                                                                      "change_id")
    # Only tickets of passengers with a candidate can clash, so the rest never enter the overlap count.
    existing = active_ticket_ranges(db.ticket).join(probes.select("passenger_id").distinct(), "passenger_id",
                                                    "left_semi")
    hits = overlaps_any(existing, probes, ["passenger_id"], "_s", "_e", "change_id")
    cand = cand.join(hits.withColumnRenamed("hit", "_o_existing"), "change_id", "left")
    cand = cand.withColumn("_o_existing", F.coalesce(F.col("_o_existing"), F.lit(False)))
    return cand.select("change_id", "ticket_id", "changed_at", "reservation_id", "passenger_id", "flight_id",
                       "seat_number", "cabin_class", "fare", "ticket_status", "checked_in", "departure_time",
                       "arrival_time", "_s", "_e", "_active", "_r_cancelled", "_r_not_null", "_r_check", "_r_fk",
                       "_u_existing", "_o_existing")


DECISION_SCHEMA = "change_id long, accepted boolean, reason string"


def decide_partition(batches):
    """Accept or reject the candidates of the time clusters in one partition, in commit order.

    One Arrow call per partition; rows are grouped by (passenger, cluster)
    after a sort, and each group starts with an empty state.
    Accepted active ranges of a passenger never overlap each other, so they
    are kept as a sorted list of disjoint ranges and each new range is checked
    against its two neighbours only.
    """
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True).sort_values(["passenger_id", "_cluster", "changed_at", "change_id"],
                                                           kind="mergesort", ignore_index=True)
    col = {c: pdf[c].tolist() for c in pdf.columns}
    reasons: list = []
    current = object()
    starts: list[int] = []
    ends: list[int] = []
    flights: set = set()
    for i in range(len(pdf)):
        group = (col["passenger_id"][i], col["_cluster"][i])
        if group != current:
            current = group
            starts, ends, flights = [], [], set()
        flight = col["flight_id"][i]
        has_flight = flight is not None and not pd.isna(flight)
        s, e, active = col["_s"][i], col["_e"][i], col["_active"][i]
        if col["_r_cancelled"][i]:
            reason = "cancelled_flight"
        elif col["_r_not_null"][i]:
            reason = "not_null"
        elif col["_r_check"][i]:
            reason = "check"
        elif col["_u_existing"][i] or (has_flight and int(flight) in flights):
            reason = "unique"
        elif active and (col["_o_existing"][i] or (e > s and _hits(starts, ends, s, e))):
            reason = "overlap"
        elif col["_r_fk"][i]:
            reason = "fk"
        else:
            reason = None
            if has_flight:
                flights.add(int(flight))
            if active and e > s:
                j = bisect.bisect_left(starts, s)
                starts.insert(j, s)
                ends.insert(j, e)
        reasons.append(reason)
    yield pd.DataFrame({"change_id": pdf["change_id"].to_numpy(), "accepted": [r is None for r in reasons],
                        "reason": reasons})


def _hits(starts: list[int], ends: list[int], s: int, e: int) -> bool:
    i = bisect.bisect_right(starts, s)
    if i > 0 and ends[i - 1] > s:
        return True
    return i < len(starts) and starts[i] < e


def with_time_clusters(keyed: DataFrame) -> DataFrame:
    """The decision columns of candidates with a passenger, plus ``_cluster``.

    Clusters are gap sessions with no gap over each candidate's range with
    its bounds put in order, so a candidate joins a cluster when it starts
    at or before the latest end so far. Touching or empty ranges may share a
    cluster needlessly, which is safe; candidates that can overlap, or that
    name the same flight (equal times), always share one.

    Candidates open at both ends (no flight, or an unknown one) would join everything of their
    passenger. They are clustered by flight instead, and what they block, or are blocked by, is
    settled beforehand and added to ``_o_existing``: see ``_with_open_ranges_settled``.
    """
    cols = ["change_id", "changed_at", "flight_id", "_s", "_e", "_active", "_r_cancelled", "_r_not_null", "_r_check",
            "_r_fk", "_u_existing", "_o_existing", "passenger_id"]
    rows = _with_open_ranges_settled(keyed.select(*cols))
    spans = rows.where(~F.col("_open")).select("passenger_id", "change_id", F.least("_s", "_e").alias("_lo"),
                                               F.greatest("_s", "_e").alias("_hi"))
    clusters = gap_sessions(spans, "passenger_id", "_lo", "_hi", "change_id", gap=0)
    own = -1 - F.coalesce("flight_id", "change_id")
    return (rows.join(clusters.select("change_id", F.col("session_no").cast("long").alias("_session")), "change_id", "left")
            .withColumn("_cluster", F.coalesce("_session", own)).drop("_session", "_open"))


def _with_open_ranges_settled(rows: DataFrame) -> DataFrame:
    """Add ``_open`` (no bound at either end) and settle all clashes with such ranges in ``_o_existing``.

    An open range clashes with every active range of its passenger. So it can only be accepted as the
    first of them, and then blocks all later ones. The first one accepted is the earliest acceptable
    candidate with an active, non-empty range whose flight no earlier acceptable candidate names.
    """
    rows = rows.withColumn("_open", (F.col("_s") == NEG_INF) & (F.col("_e") == POS_INF))
    ranged = F.col("_active") & (F.col("_e") > F.col("_s"))
    refused = (F.col("_r_cancelled") | F.col("_r_not_null") | F.col("_r_check") | F.col("_r_fk") | F.col("_u_existing")
               | (F.col("_active") & F.col("_o_existing")))
    order = F.struct(F.col("changed_at").isNull(), "changed_at", "change_id")
    leaders = (rows.where(~refused)
               .groupBy("passenger_id", F.coalesce("flight_id", -1 - F.col("change_id")).alias("_flight"))
               .agg(F.min(F.struct(order.alias("order"), ranged.alias("ranged"), "_open")).alias("_leader")))
    first = leaders.where("_leader.ranged").groupBy("passenger_id").agg(F.min("_leader").alias("_first"))
    clash = ranged & (F.col("_open") | F.col("_first._open")) & (order > F.col("_first.order"))
    return (rows.join(first, "passenger_id", "left")
            .withColumn("_o_existing", F.col("_o_existing") | F.coalesce(clash, F.lit(False))).drop("_first"))


def decide(db) -> DataFrame:
    """(change_id, ticket_id, accepted, reason) for every candidate, plus the candidate columns."""
    checkpoint_dir(db.spark)
    # The candidates feed three branches below; checkpointing computes them once.
    cand = candidates(db).checkpoint()
    keyed = cand.where(F.col("passenger_id").isNotNull())
    decided = (with_time_clusters(keyed).repartition("passenger_id", "_cluster")
               .mapInPandas(decide_partition, DECISION_SCHEMA))
    # Without a passenger a candidate can clash with nothing, so only the static checks apply.
    loose = cand.where(F.col("passenger_id").isNull())
    reason = (F.when(F.col("_r_cancelled"), "cancelled_flight").when(F.col("_r_not_null"), "not_null")
              .when(F.col("_r_check"), "check").when(F.col("_r_fk"), "fk"))
    loose_decided = loose.select("change_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    return cand.join(decided.unionByName(loose_decided), "change_id", "inner")


def accepted_tickets(decided: DataFrame) -> DataFrame:
    """Accepted candidates as ticket rows, with their flight's times."""
    return decided.where("accepted").select([F.col(f.name).cast(f.dataType) for f in TICKET.fields])


CANCELLED_FLIGHT_TICKET_REJECTS_SQL = """
WITH c AS (SELECT DISTINCT change_id, ticket_id, after.flight_id AS flight_id FROM ticket_change WHERE op = 'insert'),
     x AS (SELECT DISTINCT flight_id FROM flight WHERE flight_status = 'Cancelled')
SELECT c.change_id, c.ticket_id, c.flight_id, x.flight_id IS NOT NULL AS rejected,
       CASE WHEN x.flight_id IS NOT NULL THEN 'Cannot create ticket: flight ' || CAST(c.flight_id AS VARCHAR) ||
            ' is cancelled' END AS reason
FROM c LEFT JOIN x ON c.flight_id = x.flight_id
"""

TICKET_FLIGHT_TIME_SYNC_SQL = """
SELECT c.change_id, c.ticket_id, c.after.flight_id AS flight_id, f.departure_time, f.arrival_time
FROM (SELECT DISTINCT * FROM ticket_change) c LEFT JOIN flight f ON c.after.flight_id = f.flight_id
WHERE c.op = 'insert' OR (c.op = 'update' AND c.after.flight_id IS DISTINCT FROM c.before.flight_id)
"""
