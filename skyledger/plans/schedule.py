"""Schedule analyses: double bookings, crew rest, route reachability, passenger trips and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import micros, not_refunded
from skyledger.operators.graph import min_hops
from skyledger.operators.intervals import gap_sessions, latest_earlier_end, overlapping_pairs, previous_in_order


def _flown(flight: DataFrame) -> DataFrame:
    """Flights that occupy their aircraft and crew: any status but exactly 'Cancelled'."""
    return flight.where(F.coalesce(F.col("flight_status") != "Cancelled", F.lit(True)))


def aircraft_double_booking(db) -> DataFrame:
    """Pairs of flights on one aircraft whose scheduled times overlap."""
    f = _flown(db.flight).where(F.col("aircraft_id").isNotNull()).select(
        "aircraft_id", "flight_id", micros("departure_time").alias("_s"), micros("arrival_time").alias("_e"))
    pairs = overlapping_pairs(f, "aircraft_id", "_s", "_e", "flight_id")
    return pairs.select("aircraft_id", F.col("id_a").alias("flight_id_a"), F.col("id_b").alias("flight_id_b"))


def crew_double_booking(db) -> DataFrame:
    """Pairs of flights assigned to one crew member whose scheduled times overlap."""
    assigned = db.flight_crew.select("flight_id", "crew_id").distinct()
    f = _flown(db.flight).select("flight_id", micros("departure_time").alias("_s"), micros("arrival_time").alias("_e"))
    spans = assigned.join(f, "flight_id", "inner")
    pairs = overlapping_pairs(spans, "crew_id", "_s", "_e", "flight_id")
    return pairs.select("crew_id", F.col("id_a").alias("flight_id_a"), F.col("id_b").alias("flight_id_b"))


MIN_CREW_REST_HOURS = 10


def crew_rest_violations(db, min_rest_hours: float = MIN_CREW_REST_HOURS) -> DataFrame:
    """Assigned flights that leave a crew member less than the minimum rest on the ground.

    Per crew member, flights that are not cancelled and have both times are
    taken in (departure, flight id) order. A flight's rest is its departure
    minus the latest arrival among the member's earlier flights; it is
    reported when that is at least zero (overlaps are double bookings) and
    under ``min_rest_hours``. Returns crew_id, flight_id, previous_flight_id
    (the earlier flight arriving last, the larger id on ties),
    previous_arrival, departure_time and rest_minutes.
    """
    assigned = (db.flight_crew.where(F.col("crew_id").isNotNull() & F.col("flight_id").isNotNull())
                .select("flight_id", "crew_id").distinct())
    f = (_flown(db.flight).where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull())
         .select("flight_id", micros("departure_time").alias("_s"), micros("arrival_time").alias("_e")).distinct())
    prev = latest_earlier_end(assigned.join(f, "flight_id", "inner"), "crew_id", "_s", "_e", "flight_id")
    rest = F.col("_s") - F.col("prev_end")
    limit = int(min_rest_hours * 3_600 * 1_000_000)
    return prev.where(F.col("prev_end").isNotNull() & (rest >= 0) & (rest < limit)).select(
        "crew_id", "flight_id", F.col("prev_id").alias("previous_flight_id"),
        F.timestamp_micros("prev_end").alias("previous_arrival"), F.timestamp_micros("_s").alias("departure_time"),
        (rest / F.lit(60_000_000)).cast("double").alias("rest_minutes"))


CREW_REST_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT flight_id, crew_id FROM flight_crew WHERE crew_id IS NOT NULL AND flight_id IS NOT NULL),
     f AS (SELECT DISTINCT flight_id, departure_time AS s, arrival_time AS e FROM flight
           WHERE (flight_status IS NULL OR flight_status <> 'Cancelled')
             AND departure_time IS NOT NULL AND arrival_time IS NOT NULL),
     x AS (SELECT a.crew_id, f.flight_id, f.s, f.e FROM a JOIN f ON a.flight_id = f.flight_id),
     p AS (SELECT crew_id, flight_id, s,
                  max({'e': e, 'id': flight_id}) OVER (PARTITION BY crew_id ORDER BY s, flight_id, e
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM x)
SELECT crew_id, flight_id, prev.id AS previous_flight_id, prev.e AS previous_arrival, s AS departure_time,
       (epoch_us(s) - epoch_us(prev.e)) / 60000000.0 AS rest_minutes
FROM p
WHERE prev IS NOT NULL AND s >= prev.e AND s < prev.e + INTERVAL 10 HOUR
"""


def flight_manifests(db) -> DataFrame:
    """One document per flight: passengers with seat and bags by ticket, and the crew.

    Bags are added up per ticket first, so lists are built from one narrow row per entry.
    Flights without tickets or crew have empty lists.
    """
    bags = db.baggage.groupBy("ticket_id").agg(F.count("*").alias("bags"), F.sum("weight_kg").cast("decimal(20,2)").alias("bag_weight_kg"))
    flights = db.flight.select("flight_id", "flight_number", "departure_time")
    sold = db.ticket.where(not_refunded()).join(flights.select("flight_id"), "flight_id", "left_semi")
    people = db.passenger.select("passenger_id", "fname", "lname")
    entry = F.struct("ticket_id", "passenger_id", "fname", "lname", "seat_number", "cabin_class", "checked_in",
                     F.coalesce("bags", F.lit(0)).alias("bags"), F.coalesce("bag_weight_kg", F.lit(0).cast("decimal(20,2)")).alias("bag_weight_kg"))
    passengers = (sold.join(people, "passenger_id", "left").join(bags, "ticket_id", "left").groupBy("flight_id")
                  .agg(F.array_sort(F.collect_list(entry)).alias("passengers")))
    members = db.flight_crew.distinct().join(db.crew.select("crew_id", "full_name", "crew_role"), "crew_id", "left")
    crew = members.groupBy("flight_id").agg(F.array_sort(F.collect_list(F.struct("crew_id", "full_name", "crew_role"))).alias("crew"))
    listed = flights.join(passengers, "flight_id", "left").join(crew, "flight_id", "left")
    return listed.select(*flights.columns, *[F.coalesce(c, F.array().cast(listed.schema[c].dataType)).alias(c) for c in ("passengers", "crew")])


def airport_reachability(db) -> DataFrame:
    """Fewest legs between every ordered pair of airports over routes that are flown."""
    edges = _flown(db.flight).select(F.col("departure_airport_id").alias("src"),
                                     F.col("arrival_airport_id").alias("dst"))
    return min_hops(edges, "src", "dst")


TRIP_GAP_MICROS = 24 * 3_600 * 1_000_000


def passenger_trips(db) -> DataFrame:
    """Each passenger's unrefunded tickets grouped into trips split by more than 24 hours on the ground."""
    t = db.ticket.where(F.col("passenger_id").isNotNull() & F.col("departure_time").isNotNull()
                        & F.col("arrival_time").isNotNull()
                        & F.coalesce(F.col("ticket_status") != "Refunded", F.lit(True)))
    legs = t.select("passenger_id", "ticket_id", micros("departure_time").alias("_s"),
                    micros("arrival_time").alias("_e"))
    sessions = gap_sessions(legs, "passenger_id", "_s", "_e", "ticket_id", TRIP_GAP_MICROS)
    return (sessions.groupBy("passenger_id", F.col("session_no").alias("trip_no"))
            .agg(F.count(F.lit(1)).alias("legs"), F.timestamp_micros(F.min("_s")).alias("first_departure"),
                 F.timestamp_micros(F.max("_e")).alias("last_arrival")))


AIRCRAFT_DOUBLE_BOOKING_SQL = """
WITH f AS (SELECT flight_id, aircraft_id, departure_time AS s, arrival_time AS e FROM flight
           WHERE aircraft_id IS NOT NULL AND (flight_status IS NULL OR flight_status <> 'Cancelled')
             AND arrival_time > departure_time)
SELECT a.aircraft_id, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b
FROM f a JOIN f b ON a.aircraft_id = b.aircraft_id AND a.flight_id < b.flight_id
WHERE a.s < b.e AND b.s < a.e
"""

CREW_DOUBLE_BOOKING_SQL = """
WITH f AS (SELECT fc.crew_id, fl.flight_id, fl.departure_time AS s, fl.arrival_time AS e
           FROM (SELECT DISTINCT flight_id, crew_id FROM flight_crew) fc JOIN flight fl ON fc.flight_id = fl.flight_id
           WHERE (fl.flight_status IS NULL OR fl.flight_status <> 'Cancelled') AND fl.arrival_time > fl.departure_time)
SELECT a.crew_id, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b
FROM f a JOIN f b ON a.crew_id = b.crew_id AND a.flight_id < b.flight_id
WHERE a.s < b.e AND b.s < a.e
"""


MIN_CONNECTION_MINUTES = 45


def connection_misses(db, min_connection_minutes: int = MIN_CONNECTION_MINUTES) -> DataFrame:
    """Connections between a passenger's consecutive legs that change airport or leave too little time.

    Legs are unrefunded tickets with a passenger, a flight and both times,
    in (departure, ticket id) order per passenger, with the flight's
    airports. A leg departing between 0 and 24 hours after the previous leg
    arrives connects to it; the connection is reported when both airports
    are known and differ, or when it is shorter than
    ``min_connection_minutes``.
    """
    t = db.ticket.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull()
                        & F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
                        & F.coalesce(F.col("ticket_status") != "Refunded", F.lit(True)))
    legs = t.select("passenger_id", "ticket_id", "flight_id", micros("departure_time").alias("_s"),
                    micros("arrival_time").alias("_e")).join(
        db.flight.select("flight_id", "departure_airport_id", "arrival_airport_id"), "flight_id", "inner")
    linked = previous_in_order(legs, "passenger_id", "_s", "ticket_id", ["_e", "arrival_airport_id"])
    gap = F.col("_s") - F.col("prev._e")
    mismatch = F.coalesce(F.col("prev.arrival_airport_id") != F.col("departure_airport_id"), F.lit(False))
    short = gap < F.lit(min_connection_minutes * 60_000_000)
    return (linked.where(F.col("prev").isNotNull() & (gap >= 0) & (gap <= F.lit(TRIP_GAP_MICROS)))
            .where(mismatch | short)
            .select("passenger_id", "ticket_id", F.col("prev.ticket_id").alias("previous_ticket_id"),
                    F.col("prev.arrival_airport_id").alias("arrived_at_airport_id"),
                    F.col("departure_airport_id").alias("departs_from_airport_id"),
                    (gap / F.lit(60_000_000)).cast("double").alias("connection_minutes"),
                    mismatch.alias("airport_mismatch"), short.alias("short_connection")))


# 45 minutes and 24 hours in microseconds.
CONNECTION_MISSES_SQL = """
WITH legs AS (
  SELECT t.passenger_id, t.ticket_id, t.departure_time AS s, t.arrival_time AS e, f.departure_airport_id,
         f.arrival_airport_id
  FROM ticket t JOIN flight f ON t.flight_id = f.flight_id
  WHERE t.passenger_id IS NOT NULL AND t.flight_id IS NOT NULL AND t.departure_time IS NOT NULL
    AND t.arrival_time IS NOT NULL AND (t.ticket_status IS NULL OR t.ticket_status <> 'Refunded')),
p AS (
  SELECT *, lag(ticket_id) OVER w AS prev_ticket, lag(e) OVER w AS prev_e, lag(arrival_airport_id) OVER w AS prev_arr
  FROM legs WINDOW w AS (PARTITION BY passenger_id ORDER BY s, ticket_id)),
c AS (
  SELECT *, (epoch_us(s) - epoch_us(prev_e)) AS gap_us,
         COALESCE(prev_arr <> departure_airport_id, false) AS airport_mismatch
  FROM p WHERE prev_ticket IS NOT NULL)
SELECT passenger_id, ticket_id, prev_ticket AS previous_ticket_id, prev_arr AS arrived_at_airport_id,
       departure_airport_id AS departs_from_airport_id, gap_us / 60000000.0 AS connection_minutes,
       airport_mismatch, gap_us < 2700000000::BIGINT AS short_connection
FROM c
WHERE gap_us >= 0 AND gap_us <= 86400000000::BIGINT AND (airport_mismatch OR gap_us < 2700000000::BIGINT)
"""


MIN_TURNAROUND_MINUTES = 30


def aircraft_turnaround_misses(db, min_turnaround_minutes: int = MIN_TURNAROUND_MINUTES) -> DataFrame:
    """Consecutive flights of one aircraft that leave from another airport or after too short a turnaround.

    Flights that are not cancelled and have an aircraft and both times are
    taken in (departure, flight id) order per aircraft. A flight departing at
    or after the previous flight's arrival (overlaps are double bookings) is
    reported when both airports are known and differ, or when the ground time
    is under ``min_turnaround_minutes``.
    """
    f = _flown(db.flight).where(F.col("aircraft_id").isNotNull() & F.col("departure_time").isNotNull()
                                & F.col("arrival_time").isNotNull()).select(
        "aircraft_id", "flight_id", "departure_airport_id", "arrival_airport_id",
        micros("departure_time").alias("_s"), micros("arrival_time").alias("_e"))
    linked = previous_in_order(f, "aircraft_id", "_s", "flight_id", ["_e", "arrival_airport_id"])
    ground = F.col("_s") - F.col("prev._e")
    mismatch = F.coalesce(F.col("prev.arrival_airport_id") != F.col("departure_airport_id"), F.lit(False))
    short = ground < F.lit(min_turnaround_minutes * 60_000_000)
    return (linked.where(F.col("prev").isNotNull() & (ground >= 0) & (mismatch | short))
            .select("aircraft_id", "flight_id", F.col("prev.flight_id").alias("previous_flight_id"),
                    F.col("prev.arrival_airport_id").alias("arrived_at_airport_id"),
                    F.col("departure_airport_id").alias("departs_from_airport_id"),
                    (ground / F.lit(60_000_000)).cast("double").alias("ground_minutes"),
                    mismatch.alias("position_mismatch"), short.alias("short_turnaround")))


# 30 minutes in microseconds.
AIRCRAFT_TURNAROUND_MISSES_SQL = """
WITH f AS (
  SELECT aircraft_id, flight_id, departure_airport_id, arrival_airport_id, departure_time AS s, arrival_time AS e
  FROM flight
  WHERE (flight_status IS NULL OR flight_status <> 'Cancelled') AND aircraft_id IS NOT NULL
    AND departure_time IS NOT NULL AND arrival_time IS NOT NULL),
p AS (
  SELECT *, lag(flight_id) OVER w AS prev_flight, lag(e) OVER w AS prev_e, lag(arrival_airport_id) OVER w AS prev_arr
  FROM f WINDOW w AS (PARTITION BY aircraft_id ORDER BY s, flight_id)),
c AS (
  SELECT *, epoch_us(s) - epoch_us(prev_e) AS ground_us,
         COALESCE(prev_arr <> departure_airport_id, false) AS position_mismatch
  FROM p WHERE prev_flight IS NOT NULL)
SELECT aircraft_id, flight_id, prev_flight AS previous_flight_id, prev_arr AS arrived_at_airport_id,
       departure_airport_id AS departs_from_airport_id, ground_us / 60000000.0 AS ground_minutes,
       position_mismatch, ground_us < 1800000000::BIGINT AS short_turnaround
FROM c
WHERE ground_us >= 0 AND (position_mismatch OR ground_us < 1800000000::BIGINT)
"""
