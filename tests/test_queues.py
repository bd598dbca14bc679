"""Merging, deleting, rebooking and rotations against plain Python that takes one row after another."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.graph import chain_starts, connected_groups
from skyledger.operators.running import running, with_next
from skyledger.plans import rotation
from skyledger.sources.tables import Database, from_frames
from tests.conftest import data_root

AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def out(monkeypatch, tmp_path) -> str:
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: str(tmp_path))
    return str(tmp_path)


def test_running_totals_across_blocks(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 3 == 0], i * 37 % 11 if i % 5 else None) for i in range(60)], "n long, k string, v long")
    found = running(rows, ["k"], "n", {"total": (F.sum, F.col("v")), "top": (F.max, F.col("v"))}, block=7)
    after = {r.n: r.after for r in with_next(rows, ["k"], "n", "v", "after", block=7).collect()}
    seen = defaultdict(list)
    for r in sorted(found.collect()):
        seen[r.k].append(r)
        values = [x.v for x in seen[r.k] if x.v is not None]
        assert (r.total, r.top) == (sum(values), max(values, default=None))
    assert all(after[a.n] == b.v for rows in seen.values() for a, b in zip(rows, rows[1:])) and after[59] is after[57] is None


def test_groups_and_chains(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (5, 90), (90, 31), (5, 31), (200, 139)]
    groups = {r.node: r.group for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert groups == {i: 100 for i in [*range(101, 141), 200]} | {31: 5, 90: 5}
    links = [(i, i - 1 if i % 20 else None) for i in range(50)]
    starts = {r.node: (r.start, r.steps) for r in chain_starts(spark.createDataFrame(links, "node long, previous long")).collect()}
    assert starts == {i: (i - i % 20, i % 20) for i in range(50)}


def test_records_of_one_person_are_merged(spark, root, out):
    people, owner = table(root, "passenger"), {}

    def master(i: int) -> int:
        while owner.setdefault(i, i) != i:
            i = owner[i]
        return i

    holders: dict[tuple, int] = {}
    for p in people:
        for column in ("email", "passport_no"):
            value = (p[column] or "").strip(" ").lower()
            if value:
                a, b = master(p["passenger_id"]), master(holders.setdefault((column, value), p["passenger_id"]))
                owner[max(a, b)] = min(a, b)
    masters = {p["passenger_id"]: master(p["passenger_id"]) for p in people}
    sizes = Counter(masters.values())
    found = jobs.passenger_record_merge(spark, root).collect()
    assert sorted(map(tuple, found)) == sorted((i, m, sizes[m]) for i, m in masters.items()) and max(sizes.values()) > 1
    stored = Database(spark, out)
    assert sorted(r.passenger_id for r in stored.passenger.collect()) == sorted(sizes)
    for name in ("reservation", "ticket"):
        expected = Counter(masters.get(r["passenger_id"], r["passenger_id"]) for r in table(root, name))
        assert Counter(r.passenger_id for r in stored.table(name).collect()) == expected


def test_expired_passengers_are_deleted_where_nothing_blocks_it(spark, root, out):
    tickets, bags = table(root, "ticket"), table(root, "baggage")
    owner = {r["reservation_id"]: r["passenger_id"] for r in table(root, "reservation")}
    requested = {p["passenger_id"] for p in table(root, "passenger") if p["passport_expiry"] and p["passport_expiry"] < AS_OF.date()}
    deleted = set(requested)
    while blocked := {t["passenger_id"] for t in tickets if t["passenger_id"] in deleted and owner.get(t["reservation_id"]) not in deleted}:
        deleted -= blocked
    gone = {t["ticket_id"]: owner[t["reservation_id"]] for t in tickets if owner.get(t["reservation_id"]) in deleted}
    counts = [Counter(p for r, p in owner.items() if p in deleted), Counter(gone.values()), Counter(gone[b["ticket_id"]] for b in bags if b["ticket_id"] in gone),
              Counter(t["passenger_id"] for t in tickets if t["ticket_id"] not in gone and t["passenger_id"] in requested)]
    found = jobs.passenger_delete_plan(spark, root).collect()
    assert sorted(map(tuple, found)) == sorted((p, p in deleted, *(c[p] for c in counts)) for p in requested)
    stored = Database(spark, out)
    assert stored.ticket.count() == len(tickets) - len(gone) and stored.baggage.where(F.col("ticket_id").isin(list(gone)[:500])).count() == 0
    assert not {r.passenger_id for r in stored.passenger.collect()} & deleted
    assert spark.read.parquet(f"{out}/blocking_tickets.parquet").count() == sum(counts[3].values())


def plain_rebooking(tickets: list[dict], flights: list[dict], aircraft: list[dict]) -> dict[int, int | None]:
    seats = {a["aircraft_id"]: a["seat_capacity"] for a in aircraft}
    sold = Counter(t["flight_id"] for t in tickets if t["ticket_status"] != "Refunded")
    free = {f["flight_id"]: seats.get(f["aircraft_id"], 0) - sold[f["flight_id"]] for f in flights}
    cancelled = {f["flight_id"]: f for f in flights if f["flight_status"] == "Cancelled" and f["departure_time"] >= AS_OF}
    routes, new = defaultdict(list), {}
    for f in sorted(flights, key=lambda f: (f["departure_time"], f["flight_id"])):
        if f["flight_status"] in ("Scheduled", "Delayed") and None not in (f["departure_airport_id"], f["arrival_airport_id"]):
            routes[f["departure_airport_id"], f["arrival_airport_id"]].append(f)
    stranded = [t for t in tickets if t["flight_id"] in cancelled and t["ticket_status"] != "Refunded"]
    for t in sorted(stranded, key=lambda t: (cancelled[t["flight_id"]]["departure_time"], t["ticket_id"])):
        old = cancelled[t["flight_id"]]
        fits = (f["flight_id"] for f in routes[old["departure_airport_id"], old["arrival_airport_id"]]
                if f["departure_time"] > old["departure_time"] and free[f["flight_id"]] > 0)
        new[t["ticket_id"]] = next(fits, None)
        if new[t["ticket_id"]] is not None:
            free[new[t["ticket_id"]]] -= 1
    return new


def test_tickets_of_cancelled_flights_are_rebooked(spark, root, out):
    expected = plain_rebooking(*(table(root, t) for t in ("ticket", "flight", "aircraft")))
    found = jobs.cancelled_flight_rebooking(spark, root).collect()
    assert {r.ticket_id: r.new_flight_id for r in found} == expected and len(found) == len(expected) > 0
    flights = {f["flight_id"]: f for f in table(root, "flight")}
    stored = {r.ticket_id: r for r in Database(spark, out).ticket.collect()}
    for r in found:
        if r.new_flight_id:
            new = flights[r.new_flight_id]
            assert stored[r.ticket_id].flight_id == r.new_flight_id
            assert stored[r.ticket_id].departure_time.timestamp() == r.new_departure_time.timestamp() == new["departure_time"].timestamp()


def test_one_busy_route_fills_up(spark, sf0001):
    """Made-up flights of one route with few seats, most of them cancelled or full."""
    hour = dt.timedelta(hours=1)
    flights = [{"flight_id": i, "flight_number": "X", "aircraft_id": i % 4 if i < 42 else None, "departure_airport_id": 1, "arrival_airport_id": 2,
                "departure_time": AS_OF + (i // 2) * hour, "arrival_time": AS_OF + (i // 2 + 2) * hour, "actual_departure": None,
                "actual_arrival": None, "flight_status": ["Cancelled", "Scheduled", "Delayed"][i * 7 % 3]} for i in range(60)]
    aircraft = [{"aircraft_id": i, "seat_capacity": i} for i in (1, 2, 3)]
    tickets = [{"ticket_id": i, "flight_id": i * i % 60, "ticket_status": [None, "Valid", "Refunded"][i % 7 % 3]} for i in range(120)]
    full = Database(spark, sf0001)
    frames = {"flight": spark.createDataFrame(flights, full.flight.schema), "aircraft": spark.createDataFrame(aircraft, "aircraft_id long, seat_capacity int"),
              "ticket": spark.createDataFrame(tickets, "ticket_id long, flight_id long, ticket_status string")}
    expected = plain_rebooking(tickets, flights, aircraft)
    assert {r.ticket_id: r.new_flight_id for r in rotation.rebooked_tickets(from_frames(spark, frames)).collect()} == expected
    assert None in expected.values() and len(set(expected.values())) > 5


def test_rotations_match_a_queue_per_airport(spark, root):
    planned = [f for f in table(root, "flight") if f["flight_status"] != "Cancelled" and f["arrival_time"] > f["departure_time"]
               and None not in (f["departure_airport_id"], f["arrival_airport_id"])]
    landings = sorted(planned, key=lambda f: (f["arrival_time"], f["flight_id"]))
    waiting, expected, landed = defaultdict(deque), {}, 0
    for f in sorted(planned, key=lambda f: (f["departure_time"], f["flight_id"])):
        while landed < len(landings) and landings[landed]["arrival_time"] + dt.timedelta(minutes=30) <= f["departure_time"]:
            waiting[landings[landed]["arrival_airport_id"]].append(landings[landed]["flight_id"])
            landed += 1
        queue = waiting[f["departure_airport_id"]]
        previous = queue.popleft() if queue else None
        _, start, leg = expected.get(previous, (None, f["flight_id"], 0))
        expected[f["flight_id"]] = (previous, start, leg + 1)
    found = jobs.aircraft_rotation_plan(spark, root).collect()
    assert {r.flight_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
