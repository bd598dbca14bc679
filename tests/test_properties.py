"""Queries without a SQL statement, checked against brute force in plain Python.

Every check reads whole tables (sf0.001 or the odd-row copy) with pyarrow and
recomputes the answer row by row, the slow obvious way.
"""

from __future__ import annotations

import bisect
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger import jobs
from tests.conftest import data_root

NEG, POS = -(2 ** 62), 2 ** 62


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def micros(ts) -> int | None:
    if ts is None:
        return None
    return int(ts.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_trip_sessions_match_sequential_rule(spark, root):
    legs = defaultdict(list)
    for t in rows(root, "ticket"):
        if t["passenger_id"] is None or t["departure_time"] is None or t["arrival_time"] is None:
            continue
        if t["ticket_status"] == "Refunded":
            continue
        legs[t["passenger_id"]].append((micros(t["departure_time"]), t["ticket_id"], micros(t["arrival_time"])))
    gap = 24 * 3600 * 1_000_000
    expected = {}
    for pid, items in legs.items():
        items.sort()
        trip, cur = 0, None
        acc = {}
        for s, tid, e in items:
            if cur is None or s > cur + gap:
                trip += 1
                cur = e
                acc[trip] = [0, s, e]
            else:
                cur = max(cur, e)
            a = acc[trip]
            a[0] += 1
            a[1] = min(a[1], s)
            a[2] = max(a[2], e)
        for n, (legs_n, first, last) in acc.items():
            expected[(pid, n)] = (legs_n, first, last)
    got = {(r.passenger_id, r.trip_no): (r.legs, micros(r.first_departure), micros(r.last_arrival))
           for r in jobs.passenger_trip_sessions(spark, root).collect()}
    assert got == expected


def test_reachability_matches_bfs(spark, root):
    edges = defaultdict(set)
    for f in rows(root, "flight"):
        a, b = f["departure_airport_id"], f["arrival_airport_id"]
        if a is None or b is None or a == b or f["flight_status"] == "Cancelled":
            continue
        edges[a].add(b)
    expected = {}
    for src in list(edges):
        dist = {src: 0}
        frontier = [src]
        while frontier:
            nxt = []
            for u in frontier:
                for v in edges.get(u, ()):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        for dst, d in dist.items():
            if dst != src:
                expected[(src, dst)] = d
    got = {(r.origin, r.destination): r.min_legs for r in jobs.airport_reachability_min_legs(spark, root).collect()}
    assert got == expected


def _languages(doc):
    try:
        v = json.loads(doc)
    except (TypeError, ValueError):
        return []
    if not isinstance(v, dict) or not isinstance(v.get("languages"), list):
        return []
    return [x for x in v["languages"] if isinstance(x, str)]


def test_crew_languages_match_json_parse(spark, root):
    crew = rows(root, "crew")
    counts = defaultdict(set)
    english = set()
    for c in crew:
        for lang in _languages(c["crew_data"]):
            counts[lang].add(c["crew_id"])
            if lang == "English":
                english.add(c["crew_id"])
    got = {r.language: r.crew_count for r in jobs.crew_count_by_language(spark, root).collect()}
    assert got == {k: len(v) for k, v in counts.items()}
    assert {r.crew_id for r in jobs.crew_by_language(spark, root).collect()} == english


def test_fare_quantiles_within_rank_tolerance(spark, root):
    fares = defaultdict(list)
    for t in rows(root, "ticket"):
        if t["cabin_class"] is not None:
            fares[t["cabin_class"]].append(t["fare"])
    got = {r.cabin_class: r for r in jobs.fare_quantiles_by_cabin(spark, root).collect()}
    assert set(got) == set(fares)
    for cabin, values in fares.items():
        values.sort()
        n = len(values)
        assert got[cabin].tickets == n
        for q, v in ((0.5, got[cabin].p50), (0.9, got[cabin].p90), (0.99, got[cabin].p99)):
            exact_rank = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{v} is not a fare of {cabin}"
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark, root):
    flights = {f["flight_id"]: f for f in rows(root, "flight")}
    exact = defaultdict(set)
    for t in rows(root, "ticket"):
        f = flights.get(t["flight_id"])
        if t["passenger_id"] is None or f is None:
            continue
        if f["departure_airport_id"] is None or f["arrival_airport_id"] is None:
            continue
        exact[(f["departure_airport_id"], f["arrival_airport_id"])].add(t["passenger_id"])
    got = {(r.departure_airport_id, r.arrival_airport_id): r.passengers_estimate
           for r in jobs.approx_distinct_passengers_by_route(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def _overlaps(a, b):
    return a[0] < b[1] and b[0] < a[1] and a[1] > a[0] and b[1] > b[0]


def test_write_batch_matches_sequential_decisions(spark, root):
    flights = {}
    for f in rows(root, "flight"):
        flights.setdefault(f["flight_id"], f)
    res_ids = {r["reservation_id"] for r in rows(root, "reservation")}
    pas_ids = {p["passenger_id"] for p in rows(root, "passenger")}
    tickets = rows(root, "ticket")
    pairs = {(t["passenger_id"], t["flight_id"]) for t in tickets
             if t["passenger_id"] is not None and t["flight_id"] is not None}
    active = defaultdict(list)
    for t in tickets:
        if t["passenger_id"] is not None and t["ticket_status"] not in (None, "Refunded"):
            s, e = micros(t["departure_time"]), micros(t["arrival_time"])
            active[t["passenger_id"]].append((NEG if s is None else s, POS if e is None else e))
    seen = {}
    for c in rows(root, "ticket_change"):
        if c["op"] == "insert":
            seen.setdefault(c["change_id"], c)
    expected = {}
    for c in sorted(seen.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        a = c["after"] or dict.fromkeys(IMAGE)
        f = flights.get(a["flight_id"])
        s = micros(f["departure_time"]) if f else None
        e = micros(f["arrival_time"]) if f else None
        rng = (NEG if s is None else s, POS if e is None else e)
        is_active = a["ticket_status"] not in (None, "Refunded")
        pid = a["passenger_id"]
        if f is not None and f["flight_status"] == "Cancelled":
            reason = "cancelled_flight"
        elif a["seat_number"] is None or a["cabin_class"] is None or a["fare"] is None:
            reason = "not_null"
        elif (a["fare"] < 0 or (a["cabin_class"] is not None and a["cabin_class"] not in ("Economy", "Business", "First"))
              or (a["ticket_status"] is not None and a["ticket_status"] not in ("Valid", "Used", "Refunded"))):
            reason = "check"
        elif pid is not None and a["flight_id"] is not None and (pid, a["flight_id"]) in pairs:
            reason = "unique"
        elif pid is not None and is_active and any(_overlaps(rng, o) for o in active[pid]):
            reason = "overlap"
        elif ((a["reservation_id"] is not None and a["reservation_id"] not in res_ids)
              or (pid is not None and pid not in pas_ids) or (a["flight_id"] is not None and f is None)):
            reason = "fk"
        else:
            reason = None
            if pid is not None and a["flight_id"] is not None:
                pairs.add((pid, a["flight_id"]))
            if pid is not None and is_active:
                active[pid].append(rng)
        expected[c["change_id"]] = reason
    got = {r.change_id: r.reason for r in jobs.ticket_write_batch(spark, root).collect()}
    assert got == expected
    bulk = {r.change_id: (r.accepted, r.reason) for r in jobs.ticket_bulk_load(spark, root).collect()}
    assert bulk == {k: (v is None, v) for k, v in expected.items()}


def _latest_changes(root):
    latest = {}
    for c in rows(root, "ticket_change"):
        k = (c["changed_at"], c["change_id"])
        if c["ticket_id"] not in latest or k > latest[c["ticket_id"]][0]:
            latest[c["ticket_id"]] = (k, c)
    return {tid: c for tid, (_, c) in latest.items()}


def test_apply_stream_matches_latest_change(spark, root):
    snapshot = {t["ticket_id"]: t for t in rows(root, "ticket")}
    expected = {tid: tuple(t[c] for c in IMAGE) for tid, t in snapshot.items()}
    for tid, c in _latest_changes(root).items():
        if c["op"] == "delete":
            expected.pop(tid, None)
        else:
            after = c["after"] or dict.fromkeys(IMAGE)
            expected[tid] = tuple(after[k] for k in IMAGE)
    got = {r.ticket_id: tuple(r[c] for c in IMAGE) for r in jobs.ticket_change_apply_stream(spark, root).collect()}
    assert got == expected


IMAGE = ["reservation_id", "passenger_id", "flight_id", "seat_number", "cabin_class", "fare", "ticket_status",
         "checked_in"]


def test_checkins_per_flight_match_events(spark, root):
    seen = {}
    for c in rows(root, "ticket_change"):
        seen.setdefault(c["change_id"], c)
    first = {}
    for c in seen.values():
        a, b = c["after"], c["before"]
        if a is None or a["checked_in"] is not True or a["flight_id"] is None:
            continue
        if b is not None and b["checked_in"] is True:
            continue
        key = (a["flight_id"], c["ticket_id"])
        first[key] = min(first.get(key, c["changed_at"]), c["changed_at"])
    expected = defaultdict(lambda: [0, None])
    for (fid, _), at in first.items():
        e = expected[fid]
        e[0] += 1
        e[1] = at if e[1] is None else min(e[1], at)
    got = {r.flight_id: (r.checkins, micros(r.first_checkin_at)) for r in jobs.checkins_per_flight_stream(spark, root)
           .collect()}
    assert got == {k: (v[0], micros(v[1])) for k, v in expected.items()}


def test_ingest_invariants(spark, root):
    summary = {r.table_name: r for r in jobs.raw_ingest_validate(spark, root).collect()}
    for table, r in summary.items():
        distinct = len({tuple(sorted(x.items(), key=lambda kv: kv[0])).__repr__() for x in rows(root, table)})
        assert r.rows_loaded + r.rows_quarantined == distinct, table
        assert r.rows_read == len(rows(root, table))


def test_models_score_and_report_auc(spark, root):
    for job, prob in ((jobs.flight_delay_classifier, "disruption_probability"),
                      (jobs.reservation_cancel_classifier, "cancel_probability")):
        out = job(spark, root).collect()
        assert out, job.__name__
        assert all(0.0 <= r[prob] <= 1.0 for r in out)
        auc = out[0].holdout_auc
        assert 0.0 <= auc <= 1.0
