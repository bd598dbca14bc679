"""Reports against their reference SQL, on the sf0.01 tables and the odd-row copy."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger import jobs
from tests.conftest import data_root


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grouped_reports_match_plain_counting(spark, folder):
    root = os.path.join(data_root(), folder)
    flights, tickets = table(root, "flight"), table(root, "ticket")
    airports = {a["airport_id"]: a for a in table(root, "airport")}
    by_id = {f["flight_id"]: f for f in flights}
    run = lambda name: [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]

    assert dict(run("flights_by_status")) == Counter(f["flight_status"] for f in flights)
    delayed = Counter(airports[f["departure_airport_id"]]["airport_name"] for f in flights
                      if f["flight_status"] == "Delayed" and f["departure_airport_id"] in airports)
    assert dict(run("delayed_departures_by_airport")) == delayed
    arrivals = Counter(f["arrival_airport_id"] for f in flights if f["arrival_airport_id"] in airports)
    assert sorted(r[-1] for r in run("busiest_arrival_airports")) == sorted(arrivals.values())

    bookings = {tuple(r.items()): r for r in table(root, "reservation")}.values()
    months = {}
    for r in bookings:
        when = r["reservation_timestamp"]
        months.setdefault(when and when.strftime("%Y-%m"), []).append(r["total_price"])
    found = [(r[0] and str(r[0])[:7], *r[1:]) for r in run("monthly_revenue")]
    assert found == [(m, len(months[m]), sum(months[m])) for m in sorted(months, key=lambda m: (m is None, m))]
    seconds = {f["flight_id"]: (f["arrival_time"] - f["departure_time"]).total_seconds() for f in flights}
    mean = sum(seconds.values()) / len(flights)
    long = Counter(seconds[f["flight_id"]] for f in flights if seconds[f["flight_id"]] > mean
                   and f["departure_airport_id"] in airports and f["arrival_airport_id"] in airports)
    assert [r[-1] for r in run("flights_longer_than_average")] == sorted(long.elements(), reverse=True)

    if folder == "sf0.01":  # repeated ids multiply joined rows in the odd tables
        flight_of = {t["ticket_id"]: by_id.get(t["flight_id"]) for t in tickets}
        lost = Counter()
        for bag in table(root, "baggage"):
            flight = flight_of.get(bag["ticket_id"]) if bag["baggage_status"] == "Lost" else None
            if flight and flight["departure_airport_id"] in airports and flight["arrival_airport_id"] in airports:
                lost[tuple(airports[flight[f"{end}_airport_id"]]["city"] for end in ("departure", "arrival"))] += 1
        assert {r[:2]: r[2] for r in run("lost_bags_by_route")} == lost
        revenue = Counter()
        for t in tickets:
            if t["ticket_status"] not in (None, "Refunded") and t["flight_id"] in by_id:
                flight = by_id[t["flight_id"]]
                if flight["departure_airport_id"] in airports and flight["arrival_airport_id"] in airports:
                    revenue[t["flight_id"]] += t["fare"] or 0
        best = sorted(revenue, key=lambda f: (-revenue[f], f))[:10]
        assert [r[0] for r in run("top_revenue_flights")] == best
        people = {p["passenger_id"] for p in table(root, "passenger")}
        cancelled = Counter({r["reservation_id"]: r["passenger_id"] for r in table(root, "reservation")
                             if r["reservation_status"] == "Cancelled" and r["passenger_id"] in people}.values())
        assert sorted((r[-1] for r in run("top_cancelling_passengers")), reverse=True) == sorted(cancelled.values(), reverse=True)[:20]

    fleet = Counter((a["model"], a["aircraft_status"]) for a in table(root, "aircraft"))
    assert {r[:2]: r[2] for r in run("fleet_maintenance_summary")} == fleet
