"""Bulk maintenance changes on a loaded database.

Each function returns the changed table (or tables) as DataFrames; the job
layer validates and writes them to new folders. The rules follow the
declared schema: every right-hand side sees the old row, a NULL predicate
changes nothing, and cascades follow only cascading references.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import (
    differs,
    json_object,
    seconds_between,
    uniform_decimal,
)
from skyledger.model import FLIGHT, SPECS
from skyledger.operators.changes import delete_cascade, update_where
from skyledger.operators.identity import assign_dense_ids
from skyledger.operators.quality import distinct_rows
from skyledger.operators.tables import apply_defaults

AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
AS_OF_DATE = dt.date(2025, 6, 1)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies."""
    return distinct_rows(df, (key,))


# ---------------------------------------------------------------- status rewrites

def reservation_status_by_id(reservation: DataFrame) -> DataFrame:
    """Cancelled for ids divisible by 25, else Pending for ids divisible by 10, else Confirmed."""
    rid = F.col("reservation_id")
    status = (F.when(rid % 25 == 0, "Cancelled").when(rid % 10 == 0, "Pending").otherwise("Confirmed"))
    return update_where(distinct_by_key(reservation, "reservation_id"), {"reservation_status": status})


def flight_status_by_divisor(flight: DataFrame) -> DataFrame:
    """The first matching divisor of the id decides: 50, 15, 5, 3, else Scheduled."""
    fid = F.col("flight_id")
    status = (F.when(fid % 50 == 0, "Cancelled").when(fid % 15 == 0, "Delayed").when(fid % 5 == 0, "Arrived")
              .when(fid % 3 == 0, "Departed").otherwise("Scheduled"))
    return update_where(flight, {"flight_status": status})


def mark_lost_bags(baggage: DataFrame, every: int = 1000) -> DataFrame:
    return update_where(baggage, {"baggage_status": F.lit("Lost")}, F.col("baggage_id") % every == 0)


def mark_oversize_bags(baggage: DataFrame, every: int = 250, weight: str = "35.00") -> DataFrame:
    return update_where(baggage, {"is_oversized": F.lit(True), "weight_kg": F.lit(weight)},
                        F.col("baggage_id") % every == 0)


# Arrival airport by flight_id mod 5; remainder 4 keeps the stored airport.
REROUTE_BY_REMAINDER = {0: 7, 1: 5, 2: 4, 3: 6}


def reroute_arrivals(flight: DataFrame) -> DataFrame:
    rem = F.col("flight_id") % 5
    new = F.col("arrival_airport_id")
    expr = None
    for r, airport in REROUTE_BY_REMAINDER.items():
        expr = F.when(rem == r, F.lit(airport)) if expr is None else expr.when(rem == r, F.lit(airport))
    return update_where(flight, {"arrival_airport_id": expr.otherwise(new)})


def route_ok(flight: DataFrame) -> Column:
    return F.col("departure_airport_id") != F.col("arrival_airport_id")


def aircraft_maintenance_flag(aircraft: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Aircraft due for maintenance (next date on or before as_of) are forced into Maintenance."""
    due = F.coalesce(F.col("next_maintenance_date") <= F.lit(as_of), F.lit(False))
    return update_where(aircraft, {"aircraft_status": F.lit("Maintenance")}, due).withColumn("flagged", due)


# ---------------------------------------------------------------- derived columns

def with_flight_duration(flight: DataFrame) -> DataFrame:
    """Store the generated duration column: arrival minus departure, in seconds."""
    return flight.withColumn("flight_duration_seconds",
                             seconds_between("departure_time", "arrival_time").cast("long"))


def with_new_flights(flight: DataFrame, rows: DataFrame) -> DataFrame:
    """Append flights; where the table stores durations, the new rows get theirs."""
    return flight.unionByName(with_flight_duration(rows).select(flight.columns))


def retype_reference_codes(reservation: DataFrame, width: int = 10) -> DataFrame:
    """Fixed-width padded codes to variable text: trailing spaces cut, ``fits`` flags the length."""
    res = distinct_by_key(reservation, "reservation_id")
    code = F.rtrim(F.col("reference_code"))
    return update_where(res, {"reference_code": code}).withColumn(
        "fits", F.coalesce(F.char_length("reference_code") <= width, F.lit(True)))


def rebuild_crew_json(crew: DataFrame) -> DataFrame:
    """crew_data as a JSON copy of the row's seven other columns, NULLs kept as JSON null."""
    doc = json_object(**{c: F.col(c) for c in ["crew_id", "full_name", "crew_role", "license_no", "airport_id",
                                               "phone_number", "email"]})
    return update_where(crew, {"crew_data": doc})


def backfill_ticket_times(ticket: DataFrame, flight: DataFrame) -> DataFrame:
    """Copy each ticket's flight times; tickets with no matching flight keep their own values."""
    f = flight.select("flight_id", F.col("departure_time").alias("_fd"), F.col("arrival_time").alias("_fa"),
                      F.lit(True).alias("_hit")).dropDuplicates(["flight_id"])
    joined = ticket.join(f, "flight_id", "left")
    dep = F.when(F.col("_hit"), F.col("_fd")).otherwise(F.col("departure_time"))
    arr = F.when(F.col("_hit"), F.col("_fa")).otherwise(F.col("arrival_time"))
    changed = differs(dep, F.col("departure_time")) | differs(arr, F.col("arrival_time"))
    return joined.select(*[F.col(c) for c in ticket.columns if c not in ("departure_time", "arrival_time")],
                         dep.alias("departure_time"), arr.alias("arrival_time"), changed.alias("changed"))


def ticket_totals(ticket: DataFrame) -> DataFrame:
    """(reservation_id, ticket_total, ticket_count) over all tickets with a reservation."""
    return (ticket.where(F.col("reservation_id").isNotNull()).groupBy("reservation_id")
            .agg(F.sum("fare").alias("ticket_total"), F.count(F.lit(1)).alias("ticket_count")))


def recompute_reservation_totals(reservation: DataFrame, ticket: DataFrame,
                                 touched: DataFrame | None = None) -> DataFrame:
    """Set total_price to the sum of the reservation's fares (0 when none).

    With ``touched`` (a one-column DataFrame of reservation ids) only those
    reservations are recomputed and the rest keep their stored total; the
    tickets are semi-joined to the touched ids first so only their rows are
    aggregated. Adds ``ticket_count`` and ``recomputed``.
    """
    res = distinct_by_key(reservation, "reservation_id")
    tickets = ticket
    if touched is not None:
        ids = touched.select(F.col(touched.columns[0]).alias("reservation_id")).distinct()
        tickets = ticket.join(ids, "reservation_id", "left_semi")
        res = res.join(ids.withColumn("_touched", F.lit(True)), "reservation_id", "left")
    else:
        res = res.withColumn("_touched", F.lit(True))
    joined = res.join(ticket_totals(tickets), "reservation_id", "left")
    touched_flag = F.coalesce(F.col("_touched"), F.lit(False))
    total = F.when(touched_flag, F.coalesce(F.col("ticket_total"), F.lit(0))).otherwise(F.col("total_price"))
    return joined.select(*[c for c in reservation.columns if c != "total_price"],
                         total.cast("decimal(20,2)").alias("total_price"),
                         F.coalesce(F.col("ticket_count"), F.lit(0)).alias("ticket_count"),
                         touched_flag.alias("recomputed"))


# Fare bands per cabin class (inclusive), from the repricing rule.
FARE_BANDS = {"Economy": (100, 400), "Business": (500, 1200), "First": (1200, 2700)}


def reprice_by_cabin(ticket: DataFrame, seed: int = 20250601) -> DataFrame:
    """A new fare per ticket, uniform within its cabin's band; other cabins get NULL.

    Draws hash the seed with the ticket id, so they do not depend on how the
    work is split.
    """
    fare = None
    for cabin, (lo, hi) in FARE_BANDS.items():
        draw = uniform_decimal(seed, lo, hi, "ticket_id")
        fare = F.when(F.col("cabin_class") == cabin, draw) if fare is None else fare.when(
            F.col("cabin_class") == cabin, draw)
    return update_where(ticket, {"fare": fare})


# ---------------------------------------------------------------- deletes

def purge_predicate(as_of: dt.datetime = AS_OF, years: int = 2, below: int = 300) -> Column:
    cutoff = F.lit(as_of) - F.make_ym_interval(F.lit(years), F.lit(0))
    return ((F.col("reservation_status") == "Cancelled") & (F.col("reservation_timestamp") < cutoff)
            & (F.col("total_price") < below))


def purge_reservations(db, as_of: dt.datetime = AS_OF) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete old cheap cancelled reservations, cascading to tickets and their bags.

    Returns (surviving tables, deleted rows as (table_name, row_id)).
    """
    tables = {"reservation": db.reservation, "ticket": db.ticket, "baggage": db.baggage}
    purged = db.reservation.where(F.coalesce(purge_predicate(as_of), F.lit(False))).select("reservation_id")
    survivors, deleted = delete_cascade(tables, "reservation", purged)
    report = None
    for name in ("reservation", "ticket", "baggage"):
        part = deleted[name].select(F.lit(name).alias("table_name"),
                                    F.col(SPECS[name].row_key).cast("long").alias("row_id"))
        report = part if report is None else report.unionByName(part)
    return survivors, report


def delete_cancelled_flights(db) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete cancelled flights no ticket references, cascading to crew assignments.

    Flights still referenced by a ticket are kept (the ticket reference does
    not cascade). Returns (surviving flight and flight_crew, per-flight report).
    """
    cancelled = db.flight.where(F.col("flight_status") == "Cancelled").select("flight_id").distinct()
    blocking = (db.ticket.join(cancelled, "flight_id", "left_semi").groupBy("flight_id")
                .agg(F.count(F.lit(1)).alias("blocking_tickets")))
    crew_rows = (db.flight_crew.join(cancelled, "flight_id", "left_semi").select("flight_id", "crew_id").distinct()
                 .groupBy("flight_id").agg(F.count(F.lit(1)).alias("_crew")))
    report = (cancelled.join(blocking, "flight_id", "left")
              .select("flight_id", F.coalesce("blocking_tickets", F.lit(0)).cast("long").alias("blocking_tickets"))
              .withColumn("deleted", F.col("blocking_tickets") == 0))
    report = (report.join(crew_rows, "flight_id", "left")
              .select("flight_id", "blocking_tickets", "deleted",
                      F.when(F.col("deleted"), F.coalesce("_crew", F.lit(0))).otherwise(0).cast("long")
                      .alias("crew_rows_removed")))
    gone = report.where("deleted").select("flight_id")
    survivors, _ = delete_cascade({"flight": db.flight, "flight_crew": db.flight_crew}, "flight", gone)
    return survivors, report


# ---------------------------------------------------------------- keyed loads

def upsert_by_registration(aircraft: DataFrame) -> DataFrame:
    """Apply aircraft rows in id order keyed on registration.

    The first row of a registration is inserted; each later row overwrites
    only status and maintenance dates. One aggregation per registration
    (combined map-side) replaces the row-by-row loop.
    """
    kept = ["aircraft_id", "model", "seat_capacity", "manufacture_year"]
    updated = ["aircraft_status", "last_maintenance_date", "next_maintenance_date"]
    agg = aircraft.groupBy("registration_no").agg(
        F.min_by(F.struct(*kept), F.col("aircraft_id")).alias("_first"),
        F.max_by(F.struct(*updated), F.col("aircraft_id")).alias("_last"),
        (F.count(F.lit(1)) - 1).cast("int").alias("updates"))
    return agg.select("registration_no", *[F.col(f"_first.{c}").alias(c) for c in kept],
                      *[F.col(f"_last.{c}").alias(c) for c in updated], "updates")


def insert_ignore_passengers(passenger: DataFrame) -> DataFrame:
    """Outcome per passenger row in id order: skipped (email seen), rejected (passport clash), inserted."""
    first_email = passenger.groupBy("email").agg(F.min("passenger_id").alias("_first_email"))
    p = passenger.join(first_email, "email", "left")
    skipped = F.coalesce(F.col("passenger_id") != F.col("_first_email"), F.lit(False))
    p = p.withColumn("_skipped", skipped)
    first_passport = (p.where(~F.col("_skipped") & F.col("passport_no").isNotNull()).groupBy("passport_no")
                      .agg(F.min("passenger_id").alias("_first_passport")))
    p = p.join(first_passport, "passport_no", "left")
    rejected = F.coalesce(F.col("passenger_id") != F.col("_first_passport"), F.lit(False))
    outcome = F.when(F.col("_skipped"), "skipped").when(rejected, "rejected").otherwise("inserted")
    return p.select(*passenger.columns, outcome.alias("outcome"))


# ---------------------------------------------------------------- new ticket batches

def insert_changes(ticket_change: DataFrame) -> DataFrame:
    """Insert changes, one row per change_id (rows sharing a change_id are exact copies)."""
    return distinct_rows(ticket_change.where(F.col("op") == "insert"), ("change_id",))


def default_fill(ticket_change: DataFrame) -> DataFrame:
    ins = insert_changes(ticket_change)
    batch = ins.select("ticket_id", *[F.col(f"after.{c}").alias(c) for c in
                                      ["reservation_id", "passenger_id", "flight_id", "seat_number", "cabin_class",
                                       "fare"]])
    return apply_defaults(batch, "ticket", AS_OF)


def assign_ticket_ids(ticket: DataFrame, ticket_change: DataFrame) -> DataFrame:
    """Dense new ticket ids after the highest issued id, in commit order (changed_at, change_id)."""
    highest = ticket.select(F.max("ticket_id")).scalar()
    rows = insert_changes(ticket_change).select("change_id", "changed_at")
    ids = assign_dense_ids(rows, ["changed_at", "change_id"], F.coalesce(highest, F.lit(0)), "new_ticket_id")
    return ids.select("change_id", "new_ticket_id")


# The literal long-haul flights of the seed script, as text with UTC offsets.
LONG_HAUL_FLIGHTS = [
    ("LONG001", 1, 2, "2025-06-01 08:00:00+00", "2025-06-01 18:30:00+00", "2025-06-01 08:10:00+00",
     "2025-06-01 18:40:00+00", "Arrived"),
    ("LONG002", 2, 4, "2025-06-02 10:00:00+00", "2025-06-02 21:45:00+00", None, None, "Scheduled"),
    ("LONG003", 3, 5, "2025-06-03 06:30:00+00", "2025-06-03 17:15:00+00", "2025-06-03 06:45:00+00",
     "2025-06-03 17:30:00+00", "Arrived"),
    ("LONG004", 4, 7, "2025-06-04 14:00:00+00", "2025-06-05 01:30:00+00", None, None, "Scheduled"),
    ("LONG005", 5, 9, "2025-06-05 09:00:00+00", "2025-06-05 19:20:00+00", "2025-06-05 09:05:00+00",
     "2025-06-05 19:35:00+00", "Arrived"),
    ("LONG006", 6, 3, "2025-06-06 12:00:00+00", "2025-06-06 22:45:00+00", None, None, "Delayed"),
    ("LONG007", 7, 10, "2025-06-07 07:30:00+00", "2025-06-07 18:15:00+00", "2025-06-07 08:00:00+00",
     "2025-06-07 18:40:00+00", "Arrived"),
    ("LONG008", 8, 1, "2025-06-08 16:00:00+00", "2025-06-09 03:30:00+00", None, None, "Scheduled"),
    ("LONG009", 9, 6, "2025-06-09 11:00:00+00", "2025-06-09 22:20:00+00", "2025-06-09 11:20:00+00",
     "2025-06-09 22:45:00+00", "Arrived"),
    ("LONG010", 10, 2, "2025-06-10 05:00:00+00", "2025-06-10 15:30:00+00", None, None, "Scheduled"),
]

TEXT_TS_FORMAT = "yyyy-MM-dd HH:mm:ssX"


def literal_flights(spark, flight: DataFrame, aircraft: DataFrame, rows: list[tuple] = LONG_HAUL_FLIGHTS) -> DataFrame:
    """The literal flights, typed, numbered after the highest existing flight id in list order.

    They take the aircraft with the smallest ids in turn, and none where there are fewer.
    """
    schema = ("flight_number string, departure_airport_id long, arrival_airport_id long, "
              "dep string, arr string, act_dep string, act_arr string, flight_status string, _pos int")
    fleet = [r[0] for r in aircraft.select("aircraft_id").dropna().distinct().orderBy("aircraft_id").limit(len(rows)).collect()]
    fleet += [None] * (len(rows) - len(fleet))
    lit_rows = spark.createDataFrame([(*r, i, a) for i, (r, a) in enumerate(zip(rows, fleet), start=1)], schema + ", aircraft_id long")
    highest = flight.select(F.max("flight_id")).scalar()
    parsed = lit_rows.select(
        (F.coalesce(highest, F.lit(0)) + F.col("_pos")).cast("long").alias("flight_id"), "flight_number",
        "aircraft_id", "departure_airport_id", "arrival_airport_id",
        *[F.to_timestamp(F.col(src), TEXT_TS_FORMAT).alias(dst) for src, dst in
          [("dep", "departure_time"), ("arr", "arrival_time"), ("act_dep", "actual_departure"),
           ("act_arr", "actual_arrival")]],
        "flight_status")
    return parsed.select([F.col(f.name).cast(f.dataType) for f in FLIGHT.fields])


RESERVATION_STATUS_RECLASSIFY_SQL = """
SELECT DISTINCT reservation_id,
  CASE WHEN reservation_id % 25 = 0 THEN 'Cancelled' WHEN reservation_id % 10 = 0 THEN 'Pending' ELSE 'Confirmed' END
    AS reservation_status
FROM reservation
"""

FLIGHT_STATUS_BY_DIVISOR_SQL = """
SELECT flight_id,
  CASE WHEN flight_id % 50 = 0 THEN 'Cancelled' WHEN flight_id % 15 = 0 THEN 'Delayed'
       WHEN flight_id % 5 = 0 THEN 'Arrived' WHEN flight_id % 3 = 0 THEN 'Departed' ELSE 'Scheduled' END AS flight_status
FROM flight
"""

LOST_BAG_MARKING_SQL = """
SELECT baggage_id, CASE WHEN baggage_id % 1000 = 0 THEN 'Lost' ELSE baggage_status END AS baggage_status FROM baggage
"""

OVERSIZE_BAG_MARKING_SQL = """
SELECT baggage_id, CASE WHEN baggage_id % 250 = 0 THEN TRUE ELSE is_oversized END AS is_oversized,
       CASE WHEN baggage_id % 250 = 0 THEN 35.00 ELSE weight_kg END AS weight_kg
FROM baggage
"""

FLIGHT_ARRIVAL_REROUTE_SQL = """
SELECT flight_id, departure_airport_id, arr AS arrival_airport_id, departure_airport_id <> arr AS route_ok
FROM (SELECT flight_id, departure_airport_id,
        CASE flight_id % 5 WHEN 0 THEN 7 WHEN 1 THEN 5 WHEN 2 THEN 4 WHEN 3 THEN 6 ELSE arrival_airport_id END AS arr
      FROM flight)
"""

FLIGHT_DURATION_GENERATE_SQL = """
SELECT flight_id, CAST(epoch(arrival_time) - epoch(departure_time) AS BIGINT) AS flight_duration_seconds FROM flight
"""

REFERENCE_CODE_RETYPE_SQL = """
SELECT reservation_id, rtrim(reference_code, ' ') AS reference_code, length(rtrim(reference_code, ' ')) <= 10 AS fits
FROM (SELECT DISTINCT reservation_id, reference_code FROM reservation)
"""

AIRCRAFT_MAINTENANCE_FLAG_SQL = """
SELECT aircraft_id, registration_no,
  CASE WHEN next_maintenance_date <= DATE '2025-06-01' THEN 'Maintenance' ELSE aircraft_status END AS aircraft_status,
  COALESCE(next_maintenance_date <= DATE '2025-06-01', FALSE) AS flagged
FROM aircraft
"""

TICKET_FLIGHT_TIME_BACKFILL_SQL = """
SELECT t.ticket_id, t.flight_id,
  CASE WHEN f.flight_id IS NOT NULL THEN f.departure_time ELSE t.departure_time END AS departure_time,
  CASE WHEN f.flight_id IS NOT NULL THEN f.arrival_time ELSE t.arrival_time END AS arrival_time,
  f.flight_id IS NOT NULL AND (t.departure_time IS DISTINCT FROM f.departure_time
                               OR t.arrival_time IS DISTINCT FROM f.arrival_time) AS changed
FROM ticket t LEFT JOIN flight f ON t.flight_id = f.flight_id
"""

RESERVATION_TOTAL_RECOMPUTE_SQL = """
SELECT r.reservation_id, CAST(COALESCE(t.s, 0) AS DECIMAL(20,2)) AS total_price, COALESCE(t.n, 0) AS tickets
FROM (SELECT DISTINCT reservation_id FROM reservation) r
LEFT JOIN (SELECT reservation_id, SUM(fare) AS s, COUNT(*) AS n FROM ticket GROUP BY reservation_id) t
  ON r.reservation_id = t.reservation_id
"""

RESERVATION_PURGE_CASCADE_SQL = """
WITH r AS (SELECT DISTINCT reservation_id FROM reservation
           WHERE reservation_status = 'Cancelled' AND reservation_timestamp < TIMESTAMPTZ '2023-06-01 00:00:00+00'
             AND total_price < 300),
     t AS (SELECT ticket_id FROM ticket WHERE reservation_id IN (SELECT reservation_id FROM r)),
     b AS (SELECT baggage_id FROM baggage WHERE ticket_id IN (SELECT ticket_id FROM t))
SELECT 'reservation' AS table_name, reservation_id AS row_id FROM r
UNION ALL SELECT 'ticket', ticket_id FROM t
UNION ALL SELECT 'baggage', baggage_id FROM b
"""

CANCELLED_FLIGHT_DELETE_SQL = """
SELECT f.flight_id, COALESCE(t.n, 0) AS blocking_tickets, COALESCE(t.n, 0) = 0 AS deleted,
       CASE WHEN COALESCE(t.n, 0) = 0 THEN COALESCE(c.n, 0) ELSE 0 END AS crew_rows_removed
FROM (SELECT DISTINCT flight_id FROM flight WHERE flight_status = 'Cancelled') f
LEFT JOIN (SELECT flight_id, COUNT(*) AS n FROM ticket GROUP BY flight_id) t ON f.flight_id = t.flight_id
LEFT JOIN (SELECT flight_id, COUNT(*) AS n FROM (SELECT DISTINCT flight_id, crew_id FROM flight_crew) GROUP BY flight_id) c
  ON f.flight_id = c.flight_id
"""

AIRCRAFT_REGISTRATION_UPSERT_SQL = """
SELECT registration_no, f.aircraft_id, f.model, f.seat_capacity, f.manufacture_year,
       l.aircraft_status, l.last_maintenance_date, l.next_maintenance_date, updates
FROM (SELECT registration_no,
        arg_min({'aircraft_id': aircraft_id, 'model': model, 'seat_capacity': seat_capacity,
                 'manufacture_year': manufacture_year}, aircraft_id) AS f,
        arg_max({'aircraft_status': aircraft_status, 'last_maintenance_date': last_maintenance_date,
                 'next_maintenance_date': next_maintenance_date}, aircraft_id) AS l,
        CAST(COUNT(*) - 1 AS INTEGER) AS updates
      FROM aircraft GROUP BY registration_no)
"""

PASSENGER_INSERT_IGNORE_SQL = """
WITH e AS (SELECT *, passenger_id > MIN(passenger_id) OVER (PARTITION BY email) AS skipped FROM passenger),
     k AS (SELECT passenger_id, passenger_id > MIN(passenger_id) OVER (PARTITION BY passport_no) AS clash
           FROM e WHERE NOT skipped)
SELECT e.passenger_id,
  CASE WHEN e.skipped THEN 'skipped' WHEN k.clash THEN 'rejected' ELSE 'inserted' END AS outcome
FROM e LEFT JOIN k ON e.passenger_id = k.passenger_id
"""

DEFAULT_FILL_SQL = """
SELECT ticket_id, after.reservation_id, after.passenger_id, after.flight_id, after.seat_number, after.cabin_class,
       after.fare, 'Valid' AS ticket_status, FALSE AS checked_in
FROM (SELECT DISTINCT * FROM ticket_change) WHERE op = 'insert'
"""

IDENTITY_ASSIGNMENT_SQL = """
SELECT change_id, (SELECT MAX(ticket_id) FROM ticket) + ROW_NUMBER() OVER (ORDER BY changed_at, change_id)
       AS new_ticket_id
FROM (SELECT DISTINCT change_id, changed_at FROM ticket_change WHERE op = 'insert')
"""

GEN_AIRCRAFT_FLEET_SQL = """
SELECT g AS aircraft_id, 'No-' || lpad(CAST(g AS VARCHAR), CAST(GREATEST(4, length(CAST(g AS VARCHAR))) AS INTEGER), '0') AS registration_no,
  ['Airbus A320', 'Airbus A321', 'Airbus A350', 'Boeing 737', 'Boeing 777', 'Boeing 787'][g % 6 + 1] AS model,
  CAST(150 + g % 250 AS INTEGER) AS seat_capacity, CAST(2005 + g % 20 AS INTEGER) AS manufacture_year,
  'Active' AS aircraft_status, CAST(DATE '2025-06-01' - CAST(g % 180 AS INTEGER) AS DATE) AS last_maintenance_date,
  CAST(DATE '2025-06-01' + CAST(180 + g % 180 AS INTEGER) AS DATE) AS next_maintenance_date
FROM range(1, (SELECT COUNT(*) FROM aircraft) + 1) t(g)
"""

GEN_FLIGHT_CREW_ASSIGNMENTS_SQL = """
SELECT f AS flight_id, (f + c) % (SELECT COUNT(*) FROM crew) + 1 AS crew_id
FROM range(1, (SELECT COUNT(*) FROM flight) + 1) a(f), range(1, 6) b(c)
"""
