"""Runnable jobs: one function per query, each taking (spark, tables_dir).

``tables_dir`` is a folder holding one Parquet file per table
(``ticket.parquet`` and so on). Each job scans the tables it needs with
their declared schemas and returns the result as a lazy DataFrame. Jobs that
change tables also write the new tables to a fresh folder under the
session's shared checkpoint folder and return a scan of their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import LOAD_ORDER, SPECS
from skyledger.operators.quality import union_all
from skyledger.plans import audit, generate, history, ingest, load, maintenance, models, people, reports, rotation, schedule, seed, write_path
from skyledger.session import checkpoint_dir, new_run_dir, prepare, stream_state_dir
from skyledger.sources.sinks import write_accepted, write_table, write_tables
from skyledger.sources.tables import Database, from_frames, table_path
from skyledger.streaming import change_feed


def open_db(spark: SparkSession, tables_dir: str) -> Database:
    return Database(prepare(spark), tables_dir)


# ---------------------------------------------------------------- reports

def fare_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_by_cabin(open_db(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(open_db(spark, tables_dir))


def delayed_departures_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delayed_departures_by_airport(open_db(spark, tables_dir))


def lost_bags_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lost_bags_by_route(open_db(spark, tables_dir))


def top_revenue_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_revenue_flights(open_db(spark, tables_dir))


def flights_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flights_by_status(open_db(spark, tables_dir))


def bag_weight_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bag_weight_by_cabin(open_db(spark, tables_dir))


def top_cancelling_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cancelling_passengers(open_db(spark, tables_dir))


def flights_longer_than_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flights_longer_than_average(open_db(spark, tables_dir))


def fleet_maintenance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fleet_maintenance_summary(open_db(spark, tables_dir))


def busiest_arrival_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_arrival_airports(open_db(spark, tables_dir))


def crew_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crew_by_language(open_db(spark, tables_dir), "English")


def crew_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crew_count_by_language(open_db(spark, tables_dir))


def reservation_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reservation_listing(open_db(spark, tables_dir))


def reservation_total_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reservation_total_drift(open_db(spark, tables_dir))


def ticket_time_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ticket_time_drift(open_db(spark, tables_dir))


def overbooked_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overbooked_flights(open_db(spark, tables_dir))


def duplicate_seat_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_seat_assignments(open_db(spark, tables_dir))


def expired_passport_travellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_passport_travellers(open_db(spark, tables_dir))


def flights_on_overdue_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flights_on_overdue_aircraft(open_db(spark, tables_dir))


def departure_delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departure_delay_by_route(open_db(spark, tables_dir))


def top_spending_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_spending_passengers(open_db(spark, tables_dir))


def airport_daily_departing_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_daily_departing_passengers(open_db(spark, tables_dir))


def crew_roles_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crew_roles_per_flight(open_db(spark, tables_dir))


def aircraft_monthly_block_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aircraft_monthly_block_hours(open_db(spark, tables_dir))


def crew_monthly_flight_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.crew_monthly_flight_hours(open_db(spark, tables_dir))


def approx_distinct_passengers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_passengers_by_route(open_db(spark, tables_dir))


def fare_quantiles_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_quantiles_by_cabin(open_db(spark, tables_dir))


def passenger_email_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_email_duplicates(open_db(spark, tables_dir))


# ---------------------------------------------------------------- integrity audit

def required_column_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.required_column_nulls(open_db(spark, tables_dir))


def row_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.row_rule_violations(open_db(spark, tables_dir))


def type_limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.type_limit_violations(open_db(spark, tables_dir))


def duplicate_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_key_violations(open_db(spark, tables_dir))


def orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.orphan_foreign_keys(open_db(spark, tables_dir))


def ticket_overlap_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ticket_overlap_violations(open_db(spark, tables_dir))


def cancelled_flight_delete_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.cancelled_flight_delete_blockers(open_db(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every rule and write the violation report as a table; return a scan of it."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "integrity_audit")
    return write_table(audit.integrity_audit(db), f"{out}/violations.parquet")


# ---------------------------------------------------------------- bulk changes

def _stored(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables as they are written: flights always carry their generated duration."""
    return {name: maintenance.with_flight_duration(df) if name == "flight" else df for name, df in tables.items()}


def _publish(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write changed tables to a fresh folder, parents first, and return scans of them."""
    out = new_run_dir(spark, job)
    order = [t for t in LOAD_ORDER if t in tables] + [t for t in tables if t not in LOAD_ORDER]
    return write_tables(_stored(tables), out, order)


def reservation_status_reclassify(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.reservation_status_by_id(db.reservation).select("reservation_id", "reservation_status")


def flight_status_by_divisor(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.flight_status_by_divisor(db.flight).select("flight_id", "flight_status")


def lost_bag_marking(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.mark_lost_bags(db.baggage).select("baggage_id", "baggage_status")


def oversize_bag_marking(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.mark_oversize_bags(db.baggage).select("baggage_id", "is_oversized", "weight_kg")


def flight_arrival_reroute(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    flight = _publish(spark, "flight_arrival_reroute", {"flight": maintenance.reroute_arrivals(db.flight)})["flight"]
    return flight.select("flight_id", "departure_airport_id", "arrival_airport_id",
                         maintenance.route_ok(flight).alias("route_ok"))


def flight_duration_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    flight = _publish(spark, "flight_duration_generate",
                      {"flight": db.flight})["flight"]
    return flight.select("flight_id", "flight_duration_seconds")


def reference_code_retype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retype codes; rows that do not fit go to quarantine, the rest to the new reservation table."""
    db = open_db(spark, tables_dir)
    retyped = maintenance.retype_reference_codes(db.reservation)
    out = new_run_dir(spark, "reference_code_retype")
    written = write_accepted(retyped, out, "reservation", "fits", True, db.reservation.columns)
    return written.select("reservation_id", "reference_code", "fits")


def crew_json_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.rebuild_crew_json(db.crew).select("crew_id", "crew_data")


def aircraft_maintenance_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    flagged = maintenance.aircraft_maintenance_flag(db.aircraft)
    out = new_run_dir(spark, "aircraft_maintenance_flag")
    written = write_table(flagged, f"{out}/aircraft_flagged.parquet")
    write_table(written.drop("flagged"), f"{out}/aircraft.parquet")
    return written.select("aircraft_id", "registration_no", "aircraft_status", "flagged")


def ticket_flight_time_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    filled = maintenance.backfill_ticket_times(db.ticket, db.flight)
    out = new_run_dir(spark, "ticket_flight_time_backfill")
    written = write_table(filled, f"{out}/ticket_backfill.parquet")
    write_table(written.drop("changed"), f"{out}/ticket.parquet")
    return written.select("ticket_id", "flight_id", "departure_time", "arrival_time", "changed")


def reservation_total_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    res = maintenance.recompute_reservation_totals(db.reservation, db.ticket)
    out = new_run_dir(spark, "reservation_total_recompute")
    written = write_table(res, f"{out}/reservation_totals.parquet")
    write_table(written.select(*db.reservation.columns).withColumn(
        "total_price", F.col("total_price").cast("decimal(10,2)")), f"{out}/reservation.parquet")
    return written.select("reservation_id", "total_price", F.col("ticket_count").alias("tickets"))


def ticket_reprice_by_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New fares per cabin band, then every reservation total set to its new fare sum."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "ticket_reprice_by_cabin")
    tickets = write_table(maintenance.reprice_by_cabin(db.ticket), f"{out}/ticket.parquet")
    totals = maintenance.recompute_reservation_totals(db.reservation, tickets)
    write_table(totals.select(*db.reservation.columns).withColumn(
        "total_price", F.col("total_price").cast("decimal(10,2)")), f"{out}/reservation.parquet")
    return tickets.select("ticket_id", "cabin_class", "fare")


def reservation_purge_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    survivors, deleted = maintenance.purge_reservations(db)
    out = new_run_dir(spark, "reservation_purge_cascade")
    report = write_table(deleted, f"{out}/deleted_rows.parquet")
    write_tables(survivors, out, ["reservation", "ticket", "baggage"])
    return report


def cancelled_flight_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    survivors, report = maintenance.delete_cancelled_flights(db)
    out = new_run_dir(spark, "cancelled_flight_delete")
    written = write_table(report, f"{out}/deleted_flights.parquet")
    write_tables(_stored(survivors), out, ["flight", "flight_crew"])
    return written


def aircraft_registration_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    merged = maintenance.upsert_by_registration(db.aircraft)
    out = new_run_dir(spark, "aircraft_registration_upsert")
    written = write_table(merged, f"{out}/aircraft_by_registration.parquet")
    write_table(written.select(*db.aircraft.columns), f"{out}/aircraft.parquet")
    return written


def passenger_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    outcomes = maintenance.insert_ignore_passengers(db.passenger)
    out = new_run_dir(spark, "passenger_insert_ignore")
    written = write_accepted(outcomes, out, "passenger", "outcome", "inserted", db.passenger.columns)
    return written.select("passenger_id", "outcome")


def default_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.default_fill(open_db(spark, tables_dir).ticket_change)


def identity_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return maintenance.assign_ticket_ids(db.ticket, db.ticket_change)


def flight_literal_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the literal long-haul flights after the existing ids; returns the inserted rows."""
    db = open_db(spark, tables_dir)
    return _publish(spark, "flight_literal_insert", {"flight": maintenance.literal_flights(spark, db.flight, db.aircraft)})["flight"].select(db.flight.columns)


# ---------------------------------------------------------------- ticket write path

def cancelled_flight_ticket_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine insert changes on cancelled flights with their reason; pass the rest on."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "cancelled_flight_ticket_rejects")
    decided = write_table(write_path.cancelled_flight_rejects(db), f"{out}/decisions.parquet")
    changes = maintenance.insert_changes(db.ticket_change)
    write_table(changes.join(decided.where("rejected").select("change_id", "reason"), "change_id", "inner"),
                f"{out}/ticket_quarantine.parquet")
    write_table(changes.join(decided.where(~F.col("rejected")).select("change_id"), "change_id", "left_semi"),
                f"{out}/ticket_accepted_changes.parquet")
    return decided


def ticket_flight_time_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_path.flight_time_sync(open_db(spark, tables_dir))


def _run_write_batch(spark: SparkSession, tables_dir: str, job: str, recompute_totals: bool) -> DataFrame:
    db = open_db(spark, tables_dir)
    decided = write_path.decide(db)
    out = new_run_dir(spark, job)
    decided = write_table(decided, f"{out}/decisions.parquet")
    # Only the new rows are written; Database(..., added=[out]) scans them together with the old ones.
    new_rows = write_table(write_path.accepted_tickets(decided), f"{out}/ticket.parquet")
    if recompute_totals:
        ticket = Database(spark, tables_dir, added={"ticket": [out]}).ticket
        touched = new_rows.where(F.col("reservation_id").isNotNull()).select("reservation_id")
        res = maintenance.recompute_reservation_totals(db.reservation, ticket, touched)
        write_table(res.select(*db.reservation.columns).withColumn(
            "total_price", F.col("total_price").cast("decimal(10,2)")), f"{out}/reservation.parquet")
    write_table(decided.where(~F.col("accepted")).select("change_id", "ticket_id", "reason"),
                f"{out}/ticket_quarantine.parquet")
    return decided.select("change_id", "ticket_id", "accepted", "reason")


def ticket_write_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New tickets through the full write path, with reservation totals refreshed."""
    return _run_write_batch(spark, tables_dir, "ticket_write_batch", recompute_totals=True)


def ticket_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same batch loaded with the total-price rule off; totals are not replayed afterwards."""
    return _run_write_batch(spark, tables_dir, "ticket_bulk_load", recompute_totals=False)


# ---------------------------------------------------------------- schedule analyses

def aircraft_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.aircraft_double_booking(open_db(spark, tables_dir))


def crew_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.crew_double_booking(open_db(spark, tables_dir))


def crew_rest_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that leave a crew member under ten hours on the ground since the previous arrival."""
    return schedule.crew_rest_violations(open_db(spark, tables_dir))


def connection_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive legs of a passenger that connect at another airport or in under 45 minutes."""
    return schedule.connection_misses(open_db(spark, tables_dir))


def aircraft_turnaround_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive flights of an aircraft that leave from another airport or after under 30 minutes."""
    return schedule.aircraft_turnaround_misses(open_db(spark, tables_dir))


def flight_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one document per flight with its passengers, seats, bags and crew."""
    out = new_run_dir(spark, "flight_manifest")
    return write_table(schedule.flight_manifests(open_db(spark, tables_dir)), f"{out}/manifest.parquet")


def airport_reachability_min_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return schedule.airport_reachability(open_db(spark, tables_dir))


def passenger_trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule.passenger_trips(open_db(spark, tables_dir))


def aircraft_rotation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain flights into rotations without empty flights; aircraft leave from where they last landed."""
    return rotation.aircraft_rotations(open_db(spark, tables_dir).flight)


def cancelled_flight_rebooking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move passengers of cancelled flights to the next free seats on their route."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "cancelled_flight_rebooking")
    rebooked = write_table(rotation.rebooked_tickets(db), f"{out}/rebooked.parquet")
    write_table(rotation.with_new_bookings(db.ticket, rebooked), f"{out}/ticket.parquet")
    return rebooked.select("ticket_id", "flight_id", "new_flight_id", "new_departure_time")


# ---------------------------------------------------------------- passenger records

def passenger_record_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of one person and point their reservations and tickets to the merged one."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "passenger_record_merge")
    masters = write_table(people.passenger_masters(db.passenger), f"{out}/masters.parquet")
    merged = {"passenger": people.merged_passengers(db.passenger, masters)}
    merged |= {t: people.with_masters(db.table(t), masters) for t in ("reservation", "ticket")}
    write_tables(merged, out, LOAD_ORDER)
    return masters


def passenger_delete_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete passengers with an expired passport where nothing blocks it, and show what blocks the others."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "passenger_delete_plan")
    survivors, blocking, report = people.delete_expired_passengers(db)
    write_tables(survivors, out, LOAD_ORDER)
    write_table(blocking.select("passenger_id", "ticket_id", "reservation_id", "flight_id"), f"{out}/blocking_tickets.parquet")
    return write_table(report, f"{out}/requested_passengers.parquet")


# ---------------------------------------------------------------- change-feed streams

def ticket_change_apply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change feed onto the ticket snapshot and write the current ticket table."""
    db = open_db(spark, tables_dir)
    state = stream_state_dir(spark, "ticket_change_apply_stream", table_path(tables_dir, "ticket_change"))
    out = new_run_dir(spark, "ticket_change_apply_stream")
    change_feed.stream_latest_changes(spark, table_path(tables_dir, "ticket_change"), state)
    current = change_feed.current_tickets(db.ticket, change_feed.latest_changes(spark, state), db.flight)
    return write_table(current, f"{out}/ticket.parquet")


def reservation_total_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute totals of the reservations the streamed changes touch, over the current tickets."""
    db = open_db(spark, tables_dir)
    state = stream_state_dir(spark, "reservation_total_refresh_stream", table_path(tables_dir, "ticket_change"))
    out = new_run_dir(spark, "reservation_total_refresh_stream")
    feed = table_path(tables_dir, "ticket_change")
    change_feed.stream_latest_changes(spark, feed, state)
    change_feed.stream_touched_reservations(spark, feed, state)
    tickets = write_table(change_feed.current_tickets(db.ticket, change_feed.latest_changes(spark, state), db.flight),
                          f"{out}/ticket.parquet")
    refreshed = write_table(change_feed.refreshed_totals(spark, db.reservation, tickets, state),
                            f"{out}/reservation_refreshed.parquet")
    write_table(refreshed.select(*db.reservation.columns), f"{out}/reservation.parquet")
    return refreshed.select("reservation_id", "total_price", "recomputed")


def baggage_checkin_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    state = stream_state_dir(spark, "baggage_checkin_stream", table_path(tables_dir, "ticket_change"))
    out = new_run_dir(spark, "baggage_checkin_stream")
    change_feed.stream_bag_checkins(spark, table_path(tables_dir, "ticket_change"), state)
    return write_table(change_feed.checked_in_bags(spark, db.baggage, state), f"{out}/baggage.parquet")


def checkins_per_flight_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = stream_state_dir(spark, "checkins_per_flight_stream", table_path(tables_dir, "ticket_change"))
    prepare(spark)
    change_feed.stream_flight_checkins(spark, table_path(tables_dir, "ticket_change"), state)
    return change_feed.running_flight_counts(spark, state)


def seat_availability_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change feed and write the seats left on every flight."""
    db = open_db(spark, tables_dir)
    feed = table_path(tables_dir, "ticket_change")
    state = stream_state_dir(spark, "seat_availability_stream", feed)
    out = new_run_dir(spark, "seat_availability_stream")
    change_feed.stream_latest_changes(spark, feed, state)
    return write_table(change_feed.seats_left(db.flight, db.aircraft, db.ticket, change_feed.latest_changes(spark, state)), f"{out}/seats.parquet")


# ---------------------------------------------------------------- ticket history

def ticket_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all tickets, each with the time in which it held."""
    db = open_db(spark, tables_dir)
    return history.ticket_versions(db.ticket, db.ticket_change)


def ticket_change_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the feed to its archive, which every run over this feed shares, and count the changes per day."""
    db = open_db(spark, tables_dir)
    path = stream_state_dir(spark, "ticket_change_archive", table_path(tables_dir, "ticket_change"))
    return history.archived_days(history.archive_changes(spark, db.ticket_change, f"{path}/changes"))


# ---------------------------------------------------------------- generators

def _count(df: DataFrame) -> int:
    return df.count()


def gen_aircraft_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_aircraft(spark, _count(db.aircraft))


def gen_crew_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_crew(spark, _count(db.crew))


def gen_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_passengers(spark, _count(db.passenger))


def gen_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_reservations(spark, _count(db.reservation.select("reservation_id").distinct()))


def gen_flight_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    flights = generate.gen_flights(spark, _count(db.flight), _count(db.aircraft))
    return maintenance.with_flight_duration(flights)


def gen_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_tickets(spark, _count(db.ticket), _count(db.flight))


def gen_baggage(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_baggage(spark, _count(db.baggage))


def gen_flight_crew_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = open_db(spark, tables_dir)
    return generate.gen_flight_crew(spark, _count(db.flight), _count(db.crew))


def _table_counts(frames: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [frames[t].agg(F.count(F.lit(1)).alias(label)).select(F.lit(t).alias("table_name"), label)
             for t in LOAD_ORDER if t in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_changed(spark: SparkSession, tables: dict[str, DataFrame], out: str, effects: dict | None = None) -> dict[str, DataFrame]:
    """Run the post-load changes and write every final table once."""
    written: dict[str, DataFrame] = {}

    def persist(name, df):
        written[name] = write_table(_stored({name: df})[name], f"{out}/{name}.parquet")
        return written[name]

    changed = seed.post_load_changes(spark, tables, persist=persist, effects=effects)
    rest = write_tables(_stored({k: v for k, v in changed.items() if k not in written}), out, LOAD_ORDER)
    return {**rest, **written}


def seed_database_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate all tables, check every rule, then apply the change script.

    Aircraft, crew and flights are as many as in the given tables. Each generated booking is one passenger
    with one reservation, ticket and bag, so these four tables are all as long as the given ticket table.
    """
    db = open_db(spark, tables_dir)
    sizes = {t: _count(db.table(t)) for t in ("aircraft", "crew", "flight")}
    sizes |= dict.fromkeys(("passenger", "reservation", "ticket", "baggage"), _count(db.ticket))
    out = new_run_dir(spark, "seed_database_build")
    generated = write_tables(_stored(generate.generate_database(spark, sizes)), f"{out}/generated", LOAD_ORDER)
    violations = audit.integrity_audit(from_frames(spark, generated)).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations"))
    changed = _write_changed(spark, generated, f"{out}/final")
    report = (_table_counts(generated, "rows_generated").join(_table_counts(changed, "rows_final"), "table_name")
              .join(violations, "table_name", "left")
              .select("table_name", "rows_generated", F.coalesce("violations", F.lit(0)).alias("violations"),
                      "rows_final"))
    return write_table(report, f"{out}/report.parquet")


def post_load_change_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the twelve ordered changes to the given database; report the rows that each step affects."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "post_load_change_script")
    effects: dict[tuple[int, str], DataFrame] = {}
    _write_changed(spark, db.tables(LOAD_ORDER), out, effects)
    counts = [rows.agg(F.count(F.lit(1)).alias("rows_affected")).select(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), "rows_affected") for (step, table), rows in effects.items()]
    return write_table(union_all(counts), f"{out}/effects.parquet")


# ---------------------------------------------------------------- validated ingest

def raw_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every rule, quarantine violating rows and write clean tables parents first."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "raw_ingest_validate")

    def persist(table, checked):
        return write_accepted(checked, out, table, "outcome", "loaded", SPECS[table].columns)

    loaded, quarantined, rows_read = ingest.validate_and_split(db.tables(LOAD_ORDER), persist)
    return write_table(ingest.ingest_summary(rows_read, loaded, quarantined), f"{out}/summary.parquet")


def database_load_with_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extracts into an empty database with all rules and triggers on; count the outcomes per table."""
    db = open_db(spark, tables_dir)
    out = new_run_dir(spark, "database_load_with_rules")
    counts = load.load_with_rules(db.tables(LOAD_ORDER), lambda name, df: write_table(_stored({name: df})[name], f"{out}/{name}.parquet"))
    return write_table(counts, f"{out}/outcomes.parquet")


# ---------------------------------------------------------------- models

def flight_delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on finished flights, report held-out AUC, and score scheduled future flights."""
    db = open_db(spark, tables_dir)
    checkpoint_dir(spark)
    # Features are built once: every fitting stage and the scoring read them again.
    feats = models.flight_features(db).checkpoint()
    model, auc = models.train_flight_model(db, feats)
    return models.score_future_flights(db, model, features=feats).withColumn("holdout_auc", F.lit(auc))


def reservation_cancel_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on closed reservations, report held-out AUC, and score pending ones."""
    db = open_db(spark, tables_dir)
    checkpoint_dir(spark)
    # Features are built once: every fitting stage and the scoring read them again.
    feats = models.reservation_features(db).checkpoint()
    model, auc = models.train_cancel_model(db, feats)
    return models.score_open_reservations(db, model, feats).withColumn("holdout_auc", F.lit(auc))


def route_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_load_factor(open_db(spark, tables_dir))


def lost_bag_rate_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lost_bag_rate_by_airport(open_db(spark, tables_dir))
