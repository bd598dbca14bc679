"""Operators on small rows built by each test, including NULLs, ties and repeated keys.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions.columns import exact_mean, json_lists_language, range_bounds
from skyledger.model import SPECS, TICKET
from skyledger.operators import quality
from skyledger.operators.identity import assign_dense_ids
from skyledger.plans import maintenance
from skyledger.plans.write_path import DECISION_SCHEMA, decide_partition, with_time_clusters

H = 3_600 * 1_000_000
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def ticket_rows(spark, rows):
    """rows: (ticket_id, passenger_id, status, dep_hours, arr_hours)."""
    full = [(tid, None, pid, None, "1A", "Economy", Decimal("1.00"), status, None,
             None if d is None else ts(d), None if a is None else ts(a)) for tid, pid, status, d, a in rows]
    return spark.createDataFrame(full, TICKET)


def test_dense_ids_are_consecutive_and_ordered(spark):
    rows = [(i, T0 + dt.timedelta(minutes=(i * 37) % 50)) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "change_id long, changed_at timestamp").repartition(7)
    got = sorted((r.changed_at, r.change_id, r.new_id) for r in assign_dense_ids(df, ["changed_at", "change_id"], 100)
                 .collect())
    assert [g[2] for g in got] == list(range(101, 101 + len(rows)))


def test_dense_ids_split_a_hot_first_value_and_keep_nulls_last(spark):
    rows = [(i, None if i % 97 == 0 else T0 if i % 3 == 0 else T0 + dt.timedelta(minutes=i % 40))
            for i in range(1, 3_000)]
    df = spark.createDataFrame(rows, "change_id long, changed_at timestamp").repartition(5)
    got = {r.change_id: r.new_id for r in assign_dense_ids(df, ["changed_at", "change_id"], 7, partitions=6).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or T0, r[0]))
    assert got == {cid: 8 + n for n, (cid, _) in enumerate(order)}


def test_row_rules_pass_null_and_bounds_and_fail_zero_weight(spark):
    airport = spark.createDataFrame([(1, "AAA", "x", Decimal("90"), None, "c", "k"),
                                     (2, "BBB", "y", Decimal("-90.5"), Decimal("0"), "c", "k")],
                                    SPECS["airport"].schema)
    got = {(r.rule_name, r.row_key) for r in quality.row_rule_violations(airport, SPECS["airport"]).collect()}
    assert got == {("chk_airport_latitude", 2)}
    bags = spark.createDataFrame([(1, 1, "T1", Decimal("0.00"), None, None, None),
                                  (2, 1, "T2", Decimal("0.01"), None, "Lost", None)], SPECS["baggage"].schema)
    got = {(r.rule_name, r.row_key) for r in quality.row_rule_violations(bags, SPECS["baggage"]).collect()}
    assert got == {("chk_baggage_weight", 1)}


def test_unique_keys_ignore_nulls_and_count_distinct_rows(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "L1"), (4, "L1"), (4, "L1")], "crew_id long, license_no string")
    dup = {tuple(r) for r in quality.duplicate_key_values(df, ("license_no",)).collect()}
    assert dup == {("L1", 2)}
    ids = {tuple(r) for r in quality.duplicate_key_values(df, ("crew_id",)).collect()}
    assert ids == set()


def test_distinct_rows_matches_full_distinct(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    assert sorted(map(tuple, quality.distinct_rows(df, ("k",)).collect()), key=str) == sorted(set(rows), key=str)


def test_distinct_rows_moves_rows_once(spark):
    df = spark.range(20).selectExpr("id % 7 as k", "id % 3 as v")
    plan = quality.distinct_rows(df, ("k",))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_exact_mean_rounds_half_away_once(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)] + [(Decimal("0.00"),)] * 0, "fare decimal(10,2)")
    got = df.agg(exact_mean(F.sum("fare"), F.count(F.lit(1)), 2, 14).alias("m")).first().m
    assert got == Decimal("0.01")
    just_under = spark.createDataFrame([(Decimal("0.01"),)] + [(Decimal("0.00"),)] * 1000, "fare decimal(10,2)")
    assert just_under.agg(exact_mean(F.sum("fare"), F.count(F.lit(1)), 4, 12).alias("m")).first().m == Decimal("0.0000")


def test_json_containment_rules(spark):
    docs = ['{"languages": ["French", "English"]}', '{"languages": ["english"]}', '{"languages": [1]}',
            '{"profile": {"languages": ["English"]}}', '{"languages": "English"}', None, "{bad", '["English"]']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    assert [r.m for r in df.select(json_lists_language("d", "English").alias("m")).collect()] == [
        True, False, False, False, False, False, False, False]


def test_range_bounds_make_null_ends_unbounded(spark):
    df = spark.createDataFrame([(None, ts(1)), (ts(2), None), (ts(3), ts(3))], "a timestamp, b timestamp")
    s, e, live = range_bounds("a", "b")
    got = [tuple(r) for r in df.select(s < 0, e > 10 ** 17, live).collect()]
    assert got == [(True, False, True), (False, True, True), (False, False, False)]


@pytest.mark.parametrize("parts", [1, 5])
def test_reprice_is_independent_of_partitioning(spark, parts):
    rows = [(i, None, None, None, "1A", c, Decimal("1.00"), "Valid", None, None, None)
            for i, c in enumerate(["Economy", "Business", "First", "economy", None] * 20, start=1)]
    t = spark.createDataFrame(rows, TICKET).repartition(parts)
    got = {r.ticket_id: (r.cabin_class, r.fare) for r in maintenance.reprice_by_cabin(t).collect()}
    for tid, (cabin, fare) in got.items():
        band = maintenance.FARE_BANDS.get(cabin)
        assert (fare is None) == (band is None)
        if band:
            assert band[0] <= fare <= band[1]
    base = {r.ticket_id: r.fare for r in maintenance.reprice_by_cabin(t.repartition(1)).collect()}
    assert base == {k: v[1] for k, v in got.items()}


def test_defaults_fill_omitted_columns_and_keep_explicit_nulls(spark):
    from skyledger.operators.tables import apply_defaults
    rows = spark.createDataFrame([(1, None), (2, "Used")], "ticket_id long, ticket_status string")
    out = {r.ticket_id: (r.ticket_status, r.checked_in) for r in apply_defaults(rows, "ticket", T0).collect()}
    assert out == {1: (None, False), 2: ("Used", False)}


def test_insert_append_numbers_new_rows_after_highest_id(spark):
    from skyledger.operators.tables import insert_append
    target = spark.createDataFrame([(7, "FL1", None, None, None, ts(0), ts(2), None, None, "Arrived")],
                                   SPECS["flight"].schema)
    rows = spark.createDataFrame([("FL2", ts(5), ts(6)), ("FL3", ts(1), ts(3))],
                                 "flight_number string, departure_time timestamp, arrival_time timestamp")
    out = {r.flight_number: (r.flight_id, r.flight_status)
           for r in insert_append(target, rows, "flight", T0, ["departure_time"]).collect()}
    assert out == {"FL1": (7, "Arrived"), "FL3": (8, "Scheduled"), "FL2": (9, "Scheduled")}


def test_create_table_refuses_rows_that_break_rules(spark, tmp_path):
    from skyledger.operators.tables import RuleViolation, create_table
    good = spark.createDataFrame([(1, "R1", "M", 100)], "aircraft_id long, registration_no string, model string, "
                                                         "seat_capacity int")
    written = create_table(good, "aircraft", str(tmp_path / "good.parquet"))
    assert written.columns == SPECS["aircraft"].columns and written.count() == 1
    bad = spark.createDataFrame([(2, None, "M", 0)], "aircraft_id long, registration_no string, model string, "
                                                      "seat_capacity int")
    with pytest.raises(RuleViolation) as err:
        create_table(bad, "aircraft", str(tmp_path / "bad.parquet"))
    assert err.value.counts == {"not_null:registration_no": 1, "chk_aircraft_capacity": 1}


def test_add_column_and_retype(spark):
    from skyledger.operators.tables import add_column, alter_column_type
    df = spark.createDataFrame([("AB   ",), (" CD",), ("ABCDEFGHIJK",), (None,)], "code string")
    df = add_column(df, "checked_in", "boolean", False)
    out, fits = alter_column_type(df, "code", "string", 10)
    assert [tuple(r) for r in out.select("code", fits.alias("fits"), "checked_in").collect()] == [
        ("AB", True, False), (" CD", True, False), ("ABCDEFGHIJK", False, False), (None, True, False)]


def test_write_decisions_split_by_time_cluster_match_one_sequential_pass(spark):
    rng = random.Random(7)
    hour = 3_600_000_000
    neg, pos = -(2 ** 62), 2 ** 62
    # Made-up flights: ordinary, reversed (arrival before departure), empty, and open-ended ranges.
    flights = {}
    for fid in range(1, 400):
        s = rng.randrange(0, 2_000) * hour
        kind = rng.random()
        e = (s - 2 * hour if kind < 0.05 else s if kind < 0.08 else pos if kind < 0.09
             else s + rng.randrange(1, 9) * hour)
        flights[fid] = (neg if kind > 0.995 else s, e)
    rows = []
    for cid in range(1, 3_001):
        pid = 1 if cid <= 2_000 else rng.randrange(2, 60)
        fid = rng.randrange(1, 400)
        s, e = flights[fid]
        missing = rng.random() < 0.01
        if missing:  # the hot passenger names unknown flights, others none at all
            fid, s, e = 999 if pid == 1 else None, neg, pos
        rows.append((cid, rng.randrange(0, 500), fid, s, e, rng.random() > 0.1, rng.random() < 0.02,
                     rng.random() < 0.02, rng.random() < 0.02, missing and pid == 1 or rng.random() < 0.05, rng.random() < 0.03,
                     rng.random() < 0.03, pid))
    schema = ("change_id long, changed_at long, flight_id long, _s long, _e long, _active boolean, "
              "_r_cancelled boolean, _r_not_null boolean, _r_check boolean, _r_fk boolean, _u_existing boolean, "
              "_o_existing boolean, passenger_id long")
    cand = spark.createDataFrame(rows, schema)
    clustered = with_time_clusters(cand)
    assert clustered.where("passenger_id = 1").select("_cluster").distinct().count() > 20
    got = {r.change_id: r.reason for r in clustered.repartition("passenger_id", "_cluster")
           .mapInPandas(decide_partition, DECISION_SCHEMA).collect()}

    expected = {}
    state = {}
    for r in sorted(rows, key=lambda r: (r[12], r[1], r[0])):
        cid, _, fid, s, e, active, cancelled, not_null, check, fk, u_existing, o_existing, pid = r
        taken, ranges = state.setdefault(pid, (set(), []))
        if cancelled:
            reason = "cancelled_flight"
        elif not_null:
            reason = "not_null"
        elif check:
            reason = "check"
        elif u_existing or fid is not None and fid in taken:
            reason = "unique"
        elif active and (o_existing or (e > s and any(s < b and a < e for a, b in ranges))):
            reason = "overlap"
        elif fk:
            reason = "fk"
        else:
            reason = None
            taken.add(fid)
            if active and e > s:
                ranges.append((s, e))
        expected[cid] = reason
    assert got == expected
