"""What jobs write: clean tables without rejected rows, appends, durations, streams that resume."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.columns import json_languages, simple_lower
from skyledger.model import LOAD_ORDER
from skyledger.plans import models
from skyledger.sources.tables import Database
from skyledger.streaming.change_feed import latest_changes
from tests.conftest import data_root


@pytest.fixture
def folders(monkeypatch):
    """Folders that jobs write to, by job name."""
    made, plain = {}, jobs.new_run_dir

    def noted(spark, name):
        made[name] = plain(spark, name)
        return made[name]

    monkeypatch.setattr(jobs, "new_run_dir", noted)
    return made


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_tables_hold_loaded_rows_only(spark, folders, folder):
    root = os.path.join(data_root(), folder)
    summary = {r.table_name: r for r in jobs.raw_ingest_validate(spark, root).collect()}
    clean = Database(spark, folders["raw_ingest_validate"])
    for table in LOAD_ORDER:
        assert clean.table(table).count() == summary[table].rows_loaded, table
    flights = {r.flight_id for r in clean.flight.collect()}
    crew = {r.crew_id for r in clean.crew.collect()}
    pairs = {(r["flight_id"], r["crew_id"]) for r in pq.read_table(os.path.join(root, "flight_crew.parquet")).to_pylist()}
    assert {tuple(r) for r in clean.flight_crew.collect()} == {(f, c) for f, c in pairs if f in flights and c in crew}

    outcomes = Counter(r.outcome for r in jobs.passenger_insert_ignore(spark, root).collect())
    assert Database(spark, folders["passenger_insert_ignore"]).passenger.count() == outcomes["inserted"]
    fits = Counter(r.fits for r in jobs.reference_code_retype(spark, root).collect())
    assert Database(spark, folders["reference_code_retype"]).reservation.count() == fits[True]


def test_appends_write_new_rows_only(spark, folders, sf0001):
    accepted = [r.ticket_id for r in jobs.ticket_write_batch(spark, sf0001).collect() if r.accepted]
    out = folders["ticket_write_batch"]
    assert sorted(r.ticket_id for r in Database(spark, out).ticket.collect()) == sorted(accepted)
    both = Database(spark, sf0001, added={"ticket": [out]}).ticket
    assert both.count() == Database(spark, sf0001).ticket.count() + len(accepted)
    assert jobs.flight_literal_insert(spark, sf0001).count() == Database(spark, folders["flight_literal_insert"]).flight.count()


def test_change_script_reports_each_step(spark, sf0001):
    steps = {(r.step, r.table_name): r.rows_affected for r in jobs.post_load_change_script(spark, sf0001).collect()}
    db = Database(spark, sf0001)
    reservations, flights = db.reservation.select("reservation_id").distinct().count(), db.flight.count()
    assert len(steps) == 14 and steps[7, "flight"] == flights and steps[12, "flight"] == flights + steps[11, "flight"] == flights + 10
    assert steps[2, "reservation"] == min(5000, reservations)
    assert steps[4, "aircraft"] == steps[5, "passenger"] == 1
    assert steps[8, "ticket"] == db.ticket.count() - steps[3, "ticket"]


def test_flights_are_written_with_their_duration(spark, folders, sf0001):
    for job in (jobs.flight_arrival_reroute, jobs.cancelled_flight_delete, jobs.flight_literal_insert, jobs.post_load_change_script):
        job(spark, sf0001)
        flight = spark.read.parquet(f"{folders[job.__name__]}/flight.parquet")
        seconds = F.unix_timestamp("arrival_time") - F.unix_timestamp("departure_time")
        assert flight.where(~F.col("flight_duration_seconds").eqNullSafe(seconds)).count() == 0 and flight.count() > 0


def test_streams_go_on_where_they_stopped(spark, tmp_path, sf0001):
    root = tmp_path / "tables"
    (root / "ticket_change.parquet").mkdir(parents=True)
    for name in ("reservation", "ticket", "flight", "baggage"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
    feed = pq.read_table(f"{sf0001}/ticket_change.parquet")
    half = feed.num_rows // 2
    checked_in: dict[int, set] = {}
    for number, part in enumerate((feed.slice(0, half), feed.slice(half))):
        pq.write_table(part, root / "ticket_change.parquet" / f"part-{number}.parquet")
        bags = jobs.baggage_checkin_stream(spark, str(root)).collect()
        totals = {r.reservation_id: r for r in jobs.reservation_total_refresh_stream(spark, str(root)).collect()}
        seen = feed.slice(0, half if number == 0 else feed.num_rows).to_pylist()
        touched = {image["reservation_id"] for c in seen for image in (c["before"], c["after"]) if image and (
            c["op"] != "update" or c["before"]["fare"] != c["after"]["fare"] or c["before"]["reservation_id"] != c["after"]["reservation_id"])}
        assert {i for i, r in totals.items() if r.recomputed} == touched & totals.keys()
        checked_in[number] = {c["ticket_id"] for c in seen if c["op"] == "update" and c["after"]["checked_in"] and not c["before"]["checked_in"]}
        assert all(b.baggage_status is not None for b in bags if b.ticket_id in checked_in[number])
    assert checked_in[0] < checked_in[1]


def test_damaged_stream_output_is_an_error(spark, tmp_path):
    assert latest_changes(spark, str(tmp_path)).count() == 0
    (tmp_path / "latest").mkdir()
    (tmp_path / "latest" / "part-0.parquet").write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        latest_changes(spark, str(tmp_path)).count()


def test_disruption_probabilities_match_later_flights(spark):
    db = Database(spark, os.path.join(data_root(), "sf0.1"))
    features = models.flight_features(db).cache()
    model, _ = models.train_flight_model(db, features)
    later = models.flight_split(features)[1]
    observed, expected = model.transform(later).select(F.avg("label"), F.avg(models.vector_to_array("probability")[1])).first()
    assert abs(observed - expected) < 0.03


def test_strict_documents_and_simple_lower_case(spark):
    docs = ['{"languages":["English"]}', '{"languages":["English"]} trailing', '{"languages":["English"]}, 1', '{"languages":["English"]}]', None]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string").orderBy("i")
    assert [r[0] for r in rows.select(json_languages("d")).collect()] == [["English"], [], [], [], []]
    assert spark.createDataFrame([("İSTANBUL ΟΔΟΣ",)], "t string").select(simple_lower(F.col("t"))).first()[0] == "istanbul οδοσ"
