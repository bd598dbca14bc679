"""Seats and aircraft as queues: rebooking after cancellations, and rotations that aircraft can fly.

Both follow rules that take one ticket or flight after another. Numbering what is handed
out and what asks for it turns each rule into a running maximum or minimum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import not_refunded
from skyledger.operators.graph import chain_starts
from skyledger.operators.identity import assign_dense_ids
from skyledger.operators.running import running
from skyledger.plans.maintenance import AS_OF

ROUTE = ["departure_airport_id", "arrival_airport_id"]


def free_seats(db) -> DataFrame:
    """Flights that can take passengers, with the number of their free seats."""
    sold = db.ticket.where(not_refunded()).groupBy("flight_id").agg(F.count("*").alias("sold"))
    seats = db.aircraft.select("aircraft_id", "seat_capacity")
    flights = db.flight.where(F.col("flight_status").isin("Scheduled", "Delayed")).join(seats, "aircraft_id").join(sold, "flight_id", "left")
    free = F.col("seat_capacity") - F.coalesce("sold", F.lit(0))
    return flights.select("flight_id", *ROUTE, "departure_time", "arrival_time", free.alias("free")).where("free > 0")


def rebooked_tickets(db, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Tickets of cancelled flights that were still to depart, with the flight that takes each of them.

    The free seats of a route are numbered by departure. Tickets come in the order of their
    cancelled flight, so each takes the first seat past its flight's departure, or the one after
    the last seat taken, whichever is later. For the i-th ticket, with first seat f(i), this is
    i + max(f(j) - j) over all tickets j up to i.
    """
    cancelled = db.flight.where((F.col("flight_status") == "Cancelled") & (F.col("departure_time") >= F.lit(as_of)))
    stranded = db.ticket.where(not_refunded()).select("ticket_id", "flight_id").join(
        cancelled.select("flight_id", *ROUTE, "departure_time"), "flight_id")
    on_route = [F.col(c).isNotNull() for c in ROUTE]
    seats = free_seats(db).where(on_route[0] & on_route[1])

    # Seats up to a cancelled flight's departure are out of reach for its passengers.
    marks = seats.select(*ROUTE, "departure_time", F.lit(0).alias("kind"), "flight_id", "free", "arrival_time").unionByName(
        cancelled.where(on_route[0] & on_route[1]).select(*ROUTE, "departure_time", F.lit(1).alias("kind"), "flight_id",
                                                       F.lit(0).alias("free"), "arrival_time"))
    marks = assign_dense_ids(marks, [*ROUTE, "departure_time", "kind", "flight_id"], 0, "place")
    marks = running(marks, ROUTE, "place", {"seats": (F.sum, F.col("free"))}).checkpoint()

    queue = assign_dense_ids(stranded.join(marks.where("kind = 1").select("flight_id", "seats"), "flight_id"),
                             [*ROUTE, "departure_time", "ticket_id"], 0, "turn")
    queue = running(queue, ROUTE, "turn", {"lead": (F.max, F.col("seats") + 1 - F.col("turn"))})
    asked = queue.select(*ROUTE, (F.col("turn") + F.col("lead")).alias("seat"), F.lit(1).alias("kind"), F.col("ticket_id").alias("id"))

    # A seat belongs to the last flight whose first seat is not past it.
    offered = F.struct(F.col("seats").alias("last"), F.col("flight_id").alias("new_flight_id"), F.col("departure_time").alias("new_departure_time"),
                       F.col("arrival_time").alias("new_arrival_time"))
    starts = marks.where("kind = 0").select(*ROUTE, (F.col("seats") - F.col("free") + 1).alias("seat"), F.lit(0).alias("kind"),
                                            F.col("flight_id").alias("id"), offered.alias("offer"))
    both = assign_dense_ids(starts.unionByName(asked, allowMissingColumns=True), [*ROUTE, "seat", "kind", "id"], 0, "place")
    given = running(both, ROUTE, "place", {"taken": (F.max, F.col("offer"))}).where("kind = 1 and taken.last >= seat")
    return stranded.select("ticket_id", "flight_id").join(given.select(F.col("id").alias("ticket_id"), "taken.*").drop("last"), "ticket_id", "left")


def with_new_bookings(ticket: DataFrame, rebooked: DataFrame) -> DataFrame:
    """The ticket table with rebooked tickets on their new flights, at those flights' times."""
    joined = ticket.join(rebooked.where("new_flight_id is not null").drop("flight_id"), "ticket_id", "left")
    return joined.withColumns({c: F.coalesce(f"new_{c}", c) for c in ("flight_id", "departure_time", "arrival_time")}).select(ticket.columns)


def aircraft_rotations(flight: DataFrame, turnaround_minutes: int = 30) -> DataFrame:
    """Every flight that can be flown with the flight its aircraft came from, its rotation and place in it.

    Aircraft queue up at the airport where they landed. Let L(k) aircraft have landed in time for
    the k-th departure of an airport. The departures up to it take T(k) = k + min(0, L(j) - j for
    j up to k) of them, and the first departure to reach a number takes the aircraft with it.
    """
    planned = flight.where(F.coalesce(F.col("flight_status") != "Cancelled", F.lit(True)) & F.col("departure_airport_id").isNotNull()
                           & F.col("arrival_airport_id").isNotNull() & (F.col("arrival_time") > F.col("departure_time")))
    ready = F.col("arrival_time") + F.make_dt_interval(mins=F.lit(turnaround_minutes))
    events = planned.select(F.col("arrival_airport_id").alias("airport"), ready.alias("time"), F.lit(0).alias("leaves"), "flight_id").union(
        planned.select("departure_airport_id", "departure_time", F.lit(1), "flight_id"))
    events = assign_dense_ids(events, ["airport", "time", "leaves", "flight_id"], 0, "place")
    events = running(events, ["airport"], "place", {"landed": (F.sum, 1 - F.col("leaves")), "left": (F.sum, F.col("leaves"))}).checkpoint()
    departures = running(events.where("leaves = 1"), ["airport"], "place", {"short": (F.min, F.col("landed") - F.col("left"))})
    takers = (departures.select("airport", (F.col("left") + F.least("short", F.lit(0))).alias("landed"), "left", "flight_id")
              .where("landed > 0").groupBy("airport", "landed").agg(F.min_by("flight_id", "left").alias("node")))
    landings = events.where("leaves = 0").select("airport", "landed", F.col("flight_id").alias("previous"))
    taken = takers.join(landings, ["airport", "landed"]).select("node", "previous")
    links = planned.select(F.col("flight_id").alias("node")).join(taken, "node", "left").checkpoint()
    return links.join(chain_starts(links), "node").select(
        F.col("node").alias("flight_id"), F.col("previous").alias("previous_flight_id"), F.col("start").alias("rotation_id"),
        (F.col("steps") + 1).cast("int").alias("leg_no"))
