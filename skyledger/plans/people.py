"""One record per person: merging passenger records, and deleting expired passengers with what belongs to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import simple_lower
from skyledger.operators.changes import delete_cascade, restrict_violations
from skyledger.operators.graph import connected_groups
from skyledger.plans.maintenance import AS_OF_DATE, distinct_by_key
from skyledger.session import checkpoint_dir, new_run_dir
from skyledger.sources.sinks import write_table

# ---------------------------------------------------------------- merging


def passenger_masters(passenger: DataFrame) -> DataFrame:
    """(passenger_id, master_id, records): records of one person, linked by email or passport, directly or through others.

    Values are compared without case and outer spaces; empty ones link nothing. Each row is
    linked to the smallest id with its value, so a value shared by many rows gives one link per row.
    """
    links = None
    for column in ("email", "passport_no"):
        held = passenger.select("passenger_id", simple_lower(F.trim(column)).alias("_value")).where("_value != ''")
        holder = held.groupBy("_value").agg(F.min("passenger_id").alias("_holder"), F.count("*").alias("_rows")).where("_rows > 1")
        found = held.join(holder, "_value").select("passenger_id", "_holder")
        links = found if links is None else links.union(found)
    groups = connected_groups(links).withColumnRenamed("node", "passenger_id")
    masters = passenger.select("passenger_id").distinct().join(groups, "passenger_id", "left").select(
        "passenger_id", F.coalesce("group", "passenger_id").alias("master_id"))
    sizes = groups.groupBy(F.col("group").alias("master_id")).agg((F.count("*") + 1).alias("records"))
    return masters.join(sizes, "master_id", "left").select("passenger_id", "master_id", F.coalesce("records", F.lit(1).cast("bigint")).alias("records"))


def merged_passengers(passenger: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per person under the master's id, with the master's values; missing ones come from the next record that has them."""
    others = [c for c in passenger.columns if c != "passenger_id"]
    by_person = passenger.join(masters.select("passenger_id", "master_id"), "passenger_id").groupBy("master_id")
    known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("passenger_id"))).alias(c) for c in others]
    return by_person.agg(*known).withColumnRenamed("master_id", "passenger_id").select(passenger.columns)


def with_masters(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Rows that refer to passengers, pointed to their master; unknown references stay."""
    moved = masters.where("passenger_id != master_id").select("passenger_id", "master_id")
    joined = rows.join(moved, "passenger_id", "left")
    return joined.withColumn("passenger_id", F.coalesce("master_id", "passenger_id")).select(rows.columns)


# ---------------------------------------------------------------- deleting

def undeletable(requested: DataFrame, reservation: DataFrame, ticket: DataFrame) -> DataFrame:
    """The requested passengers who have a ticket that stays.

    A ticket stays if its reservation does. So those who travel on the reservation of somebody who
    can't be deleted can't be either, and so on; each round adds the travellers of the last one's.
    """
    checkpoint_dir(requested.sparkSession)
    owners = reservation.select("reservation_id", F.col("passenger_id").alias("owner")).join(
        requested.withColumnRenamed("passenger_id", "owner"), "owner")
    travels = (ticket.join(requested, "passenger_id").join(owners, "reservation_id", "left")
               .select("passenger_id", "owner").distinct().where("not passenger_id <=> owner").checkpoint())
    held = newest = travels.where("owner is null").select("passenger_id").distinct().checkpoint()
    while not newest.isEmpty():
        newest = (travels.join(newest.withColumnRenamed("passenger_id", "owner"), "owner").select("passenger_id").distinct()
                  .join(held, "passenger_id", "left_anti").checkpoint())
        held = held.union(newest)
    return held


def delete_expired_passengers(db, as_of: dt.date = AS_OF_DATE) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Delete as many passengers with an expired passport as references allow, with their reservations, tickets and bags.

    Returns (surviving tables, blocking tickets, report with one row per requested passenger).
    """
    requested = db.passenger.where(F.col("passport_expiry") < F.lit(as_of)).select("passenger_id").distinct()
    # Written once: the steps below read it several times, each with the columns it needs.
    folder = new_run_dir(requested.sparkSession, "distinct_reservations")
    reservation = write_table(distinct_by_key(db.reservation, "reservation_id"), f"{folder}/reservation.parquet")
    held = undeletable(requested, reservation, db.ticket).checkpoint()
    deleted = requested.join(held, "passenger_id", "left_anti").checkpoint()
    owned = reservation.join(deleted, "passenger_id").select("reservation_id", F.col("passenger_id").alias("owner"))
    tables = {"reservation": reservation, "ticket": db.ticket, "baggage": db.baggage}
    survivors, _ = delete_cascade(tables, "reservation", owned.select("reservation_id"))
    survivors["passenger"] = db.passenger.join(deleted, "passenger_id", "left_anti")

    blocking = restrict_violations({"ticket": survivors["ticket"]}, "passenger", held)["ticket.passenger_id"]
    tickets = db.ticket.join(owned, "reservation_id").select("ticket_id", "owner")
    bags = db.baggage.join(tickets, "ticket_id").select("owner")
    counts = [rows.groupBy(F.col(key).alias("passenger_id")).agg(F.count("*").alias(name)) for rows, key, name in (
        (owned, "owner", "reservations"), (tickets, "owner", "tickets"), (bags, "owner", "bags"),
        (blocking, "passenger_id", "blocking_tickets"))]
    report = requested.join(deleted.withColumn("deleted", F.lit(True)), "passenger_id", "left")
    for count in counts:
        report = report.join(count, "passenger_id", "left")
    return survivors, blocking, report.fillna(0).fillna(False).select(
        "passenger_id", "deleted", "reservations", "tickets", "bags", "blocking_tickets")
