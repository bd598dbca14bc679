"""The load with all rules on against a plain load, row by row."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skyledger.model import LOAD_ORDER, SPECS
from skyledger.operators.acceptance import Span, accept_in_order

TODAY = dt.date(2025, 6, 1)


def plain_load(root: str, row_rules: dict[str, dict[tuple, str]]) -> tuple[Counter, dict[str, list[dict]]]:
    loaded: dict[str, list[dict]] = {}
    outcomes = Counter()
    for table in LOAD_ORDER:
        spec = SPECS[table]
        rows = {tuple(map(str, r.values())): r for r in pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()}.values()
        loaded[table], taken, trips = [], {keys: set() for keys in spec.unique}, defaultdict(list)
        parents = {fk: {r[fk.parent_column] for r in loaded[fk.parent]} for fk in spec.foreign_keys}
        flights = {f["flight_id"]: f for f in loaded.get("flight", [])}
        for row in sorted(rows, key=lambda r: tuple(r[k] for k in spec.key)):
            if table == "ticket":
                flight = flights.get(row["flight_id"], {})
                row |= {c: flight.get(c) for c in ("departure_time", "arrival_time")}
            held = {keys: tuple(row[k] for k in keys) for keys in spec.unique}
            trip = None
            if table == "ticket" and row["passenger_id"] is not None and row["ticket_status"] not in (None, "Refunded"):
                trip = (row["departure_time"] or dt.datetime.min, row["arrival_time"] or dt.datetime.max)
                trip = tuple(t.replace(tzinfo=None) for t in trip)
            if table == "ticket" and flight.get("flight_status") == "Cancelled":
                outcome = "cancelled_flight"
            elif rule := row_rules[table].get(tuple(row[k] for k in spec.key)):
                outcome = rule
            elif any(None not in value and value in taken[keys] for keys, value in held.items()):
                outcome = "unique"
            elif trip and any(s < trip[1] and trip[0] < e for s, e in trips[row["passenger_id"]]):
                outcome = "overlap"
            elif any(row[fk.column] is not None and row[fk.column] not in known for fk, known in parents.items()):
                outcome = "fk"
            else:
                outcome = "loaded"
                loaded[table].append(row)
                for keys, value in held.items():
                    taken[keys].add(value)
                if trip:
                    trips[row["passenger_id"]].append(trip)
            outcomes[table, outcome] += 1
    return outcomes, loaded


def test_accepted_rows_match_one_by_one_acceptance(spark):
    rows = [(i, i * 7919 % 40 // 3, i % 3 or None, (s := i * 104729 % 900) * 10**9, (s + (5000 if i % 50 == 7 else 9 + i % 30)) * 10**9)
            for i in range(600)]
    expected, codes, trips = [], set(), defaultdict(list)
    for i, code, key, start, end in rows:
        if code * 50 + i % 50 not in codes and not any(s < end and start < e for s, e in trips[key]):
            expected.append(i)
            codes.add(code * 50 + i % 50)
            if key:
                trips[key].append((start, end))
    frame = spark.createDataFrame([(i, c * 50 + i % 50, k, s, e) for i, c, k, s, e in rows], "i long, code long, k long, s long, e long")
    assert sorted(r.i for r in accept_in_order(frame, "i", [("code",)], Span("k", "s", "e")).collect()) == expected


def test_claims_that_share_a_hash_change_no_outcome(spark, monkeypatch):
    exact = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *values: exact(*values) % 5)
    frame = spark.createDataFrame([(i, i * 7 % 20) for i in range(60)], "i long, code long")
    assert sorted(r.i for r in accept_in_order(frame, "i", [("code",)]).collect()) == list(range(20))
