"""Loading raw extracts into an empty database with every rule and trigger on.

Tables go in parents first, rows by their first column. The outcome of a row depends
on the rows before it: a refused row frees its unique keys and its time for later ones,
and a child needs a parent that was loaded, not just one that was delivered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import range_bounds
from skyledger.model import LOAD_ORDER, SPECS
from skyledger.operators.acceptance import Span, accept_in_order, clash_with_earlier, overlap_with_earlier
from skyledger.operators.identity import assign_dense_ids
from skyledger.operators.quality import broken_row_rule, distinct_rows, union_all
from skyledger.plans.maintenance import AS_OF_DATE, aircraft_maintenance_flag, ticket_totals

#: Place of a row in its table's load.
PLACE = "_place"
TRAVEL = Span("_traveller", "_start", "_end")


def _with_flight_times(ticket: DataFrame, flight: DataFrame) -> DataFrame:
    """Tickets with the times of their loaded flight, NULL without one, and whether it is cancelled."""
    known = flight.select("flight_id", "departure_time", "arrival_time", (F.col("flight_status") == "Cancelled").alias("_cancelled"))
    joined = ticket.drop("departure_time", "arrival_time").join(known, "flight_id", "left")
    return joined.select(*ticket.columns, F.coalesce("_cancelled", F.lit(False)).alias("_cancelled"))


def _travel(table: str) -> list[Column]:
    """Who travels when, for tickets that count for the overlap rule."""
    if table != "ticket":
        return []
    start, end, _ = range_bounds("departure_time", "arrival_time")
    counts = F.coalesce(F.col("ticket_status") != "Refunded", F.lit(False))
    return [F.when(counts, F.col("passenger_id")).alias(TRAVEL.key), start.alias(TRAVEL.start), end.alias(TRAVEL.end)]


def load_outcomes(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """(place, outcome) of numbered rows: 'loaded', or the first reason to refuse them."""
    spec = SPECS[table]
    early = broken_row_rule(spec)
    if table == "ticket":
        early = F.when(F.col("_cancelled"), "cancelled_flight").otherwise(early)
    orphan = F.lit(False)
    for number, fk in enumerate(spec.foreign_keys):
        known = f"_known{number}"
        parents = loaded[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(known))
        rows = rows.join(parents, fk.column, "left")
        orphan = orphan | (F.col(fk.column).isNotNull() & F.col(known).isNull())
    keys = sorted({column for key in spec.unique for column in key})
    judged = rows.select(PLACE, *keys, early.alias("_early"), orphan.alias("_orphan"), *_travel(table)).checkpoint()

    span = TRAVEL if table == "ticket" else None
    accepted = accept_in_order(judged.where("_early is null and not _orphan"), PLACE, list(spec.unique), span)
    refused = judged.where("_early is null").join(accepted.select(PLACE), PLACE, "left_anti")
    clashes = clash_with_earlier(refused, accepted, PLACE, list(spec.unique)).withColumn("_clash", F.lit("unique"))
    refused = refused.join(clashes, PLACE, "left")
    late = F.coalesce("_clash", F.when(F.col("_orphan"), "fk").otherwise("overlap"))
    if span:
        # Other rows that clash with no key were refused for their time alone; orphans never took part.
        orphans = refused.where("_orphan and _clash is null")
        overlaps = overlap_with_earlier(orphans, accepted, PLACE, span).withColumn("_overlap", F.lit("overlap"))
        refused = refused.join(overlaps, PLACE, "left")
        late = F.coalesce("_clash", "_overlap", late)
    return (judged.where("_early is not null").select(PLACE, F.col("_early").alias("outcome"))
            .union(refused.select(PLACE, late)).union(accepted.select(PLACE, F.lit("loaded"))))


def load_with_rules(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], DataFrame],
                    as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Load all tables and return (table_name, outcome, row_count).

    Aircraft due for maintenance by ``as_of`` get that status first, and tickets the times of
    their flight. ``write(name, rows)`` stores a table and returns a scan of it. It gets every
    table with its loaded rows, and ``refused/<table>`` with the others and their reason.
    Reservations are stored last, with the fares of their loaded tickets as total.
    """
    loaded: dict[str, DataFrame] = {}
    counts = []
    for table in LOAD_ORDER:
        spec = SPECS[table]
        rows = distinct_rows(tables[table], spec.key)
        if table == "aircraft":
            rows = aircraft_maintenance_flag(rows, as_of).drop("flagged")
        if table == "ticket":
            rows = _with_flight_times(rows, loaded["flight"])
        # Rows that share their key but differ are taken in an order that depends on nothing but their values.
        rows = assign_dense_ids(rows.withColumn("_tie", F.xxhash64(*spec.columns)), [*spec.key, "_tie"], 0, PLACE)
        outcomes = load_outcomes(rows, table, loaded).checkpoint()
        counts.append(outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "outcome", "row_count"))
        decided = rows.join(outcomes, PLACE)
        write(f"refused/{table}", decided.where("outcome != 'loaded'").select(*spec.columns, F.col("outcome").alias("reason")))
        loaded[table] = decided.where("outcome = 'loaded'").select(*spec.columns)
        if table != "reservation":
            loaded[table] = write(table, loaded[table])
    totals = loaded["reservation"].join(ticket_totals(loaded["ticket"]), "reservation_id", "left")
    total = F.coalesce("ticket_total", "total_price").cast(loaded["reservation"].schema["total_price"].dataType)
    write("reservation", totals.withColumn("total_price", total).select(*SPECS["reservation"].columns))
    return union_all(counts)
