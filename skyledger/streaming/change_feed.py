"""The ticket change feed as Structured Streaming jobs.

Every job reads the feed with its declared schema and keeps a streaming
aggregation whose state lives in the checkpoint folder, so a stopped job
resumes where it left off. The aggregates are chosen so that repeated
deliveries, late rows and arrival order cannot change them: the latest
change per ticket is a ``max`` over (changed_at, change_id), check-ins
count each (flight, ticket) pair once, and first check-ins are a ``min``.
Each micro-batch writes the keys it updated to a folder named by its batch
id, with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it. The current table is the newest row per key
across those folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import not_refunded
from skyledger.model import IMAGE_COLUMNS, TICKET, TICKET_CHANGE
from skyledger.operators.quality import distinct_rows
from skyledger.plans.maintenance import recompute_reservation_totals


def stream_path(path: str) -> str:
    """A file stream needs a folder or a glob; a single local file becomes a one-file glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, name.replace(".", "[.]"))
    return path


def change_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TICKET_CHANGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(feed))


def _batch_writer(folder: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def run_update_stream(aggregated: DataFrame, state_dir: str, name: str, sink=None) -> None:
    """Run an aggregating stream to the end of the available input (resumable)."""
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(sink or _batch_writer(f"{state_dir}/{name}"))
              .option("checkpointLocation", f"{state_dir}/{name}_checkpoint")
              .trigger(availableNow=True))
    writer.start().awaitTermination()


def _read_log(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches in a folder; none if no batch was written yet. Any other failure to read is an error."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- current ticket table

_LAST_TYPE = ("struct<changed_at:timestamp,change_id:bigint,op:string,after:struct<" +
              ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in TICKET_CHANGE["after"].dataType.fields) + ">>")


def stream_latest_changes(spark: SparkSession, feed: str, state_dir: str, max_files_per_trigger: int | None = None
                          ) -> None:
    changes = change_stream(spark, feed, max_files_per_trigger)
    latest = changes.groupBy("ticket_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "after")).alias("last"))
    run_update_stream(latest, state_dir, "latest")


def latest_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    log = _read_log(spark, f"{state_dir}/latest", f"ticket_id bigint, last {_LAST_TYPE}")
    return log.groupBy("ticket_id").agg(F.max("last").alias("last"))


def current_tickets(snapshot: DataFrame, latest: DataFrame, flight: DataFrame | None = None) -> DataFrame:
    """Snapshot rows overridden by each ticket's last change; deletes remove the ticket.

    Times stay as in the snapshot while the flight is unchanged; new tickets
    and moved tickets take their flight's scheduled times.
    """
    snap = distinct_rows(snapshot, ("ticket_id",))
    untouched = snap.join(latest.select("ticket_id"), "ticket_id", "left_anti")
    live = latest.where(F.col("last.op") != "delete")
    prior = snap.select("ticket_id", F.col("flight_id").alias("_old_flight"),
                        F.col("departure_time").alias("_old_dep"), F.col("arrival_time").alias("_old_arr"),
                        F.lit(True).alias("_in_snapshot"))
    changed = live.select("ticket_id", *[F.col(f"last.after.{c}").alias(c) for c in IMAGE_COLUMNS]).join(
        prior, "ticket_id", "left")
    if flight is not None:
        times = flight.select("flight_id", F.col("departure_time").alias("_f_dep"),
                              F.col("arrival_time").alias("_f_arr")).dropDuplicates(["flight_id"])
        changed = changed.join(times, "flight_id", "left")
    else:
        changed = changed.withColumn("_f_dep", F.lit(None).cast("timestamp")).withColumn(
            "_f_arr", F.lit(None).cast("timestamp"))
    same_flight = F.coalesce(F.col("_in_snapshot"), F.lit(False)) & F.col("flight_id").eqNullSafe(F.col("_old_flight"))
    changed = changed.select(
        "ticket_id", *IMAGE_COLUMNS,
        F.when(same_flight, F.col("_old_dep")).otherwise(F.col("_f_dep")).alias("departure_time"),
        F.when(same_flight, F.col("_old_arr")).otherwise(F.col("_f_arr")).alias("arrival_time"))
    cols = [F.col(f.name).cast(f.dataType) for f in TICKET.fields]
    return untouched.select(cols).unionByName(changed.select(cols))


# ---------------------------------------------------------------- seats

def seats_left(flight: DataFrame, aircraft: DataFrame, snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Seats of every flight: capacity, sold and left.

    The snapshot's sold seats are counted once. A changed ticket then gives back the seat that it
    held in the snapshot and takes the one that its last change leaves it with, if any, so only
    these differences are added per flight.
    """
    held = snapshot.where(not_refunded()).select("ticket_id", "flight_id")
    taken = latest.where("last.op != 'delete'").select("last.after.*").where(not_refunded())
    counts = [held.groupBy("flight_id").agg(F.count("*").alias("n")),
              held.join(latest.select("ticket_id"), "ticket_id", "left_semi").groupBy("flight_id").agg((-F.count("*")).alias("n")),
              taken.groupBy("flight_id").agg(F.count("*").alias("n"))]
    sold = counts[0].union(counts[1]).union(counts[2]).groupBy("flight_id").agg(F.sum("n").alias("seats_sold"))
    sold_seats = F.coalesce("seats_sold", F.lit(0))
    return (flight.select("flight_id", "aircraft_id").join(aircraft.select("aircraft_id", "seat_capacity"), "aircraft_id", "left")
            .join(sold, "flight_id", "left")
            .select("flight_id", "seat_capacity", sold_seats.alias("seats_sold"), (F.col("seat_capacity") - sold_seats).alias("seats_left")))


# ---------------------------------------------------------------- reservation totals

def touched_reservations(changes: DataFrame) -> DataFrame:
    """Reservation ids touched by inserts, deletes, and updates of fare or reservation."""
    moved = (F.col("op") == "update") & (~F.col("before.fare").eqNullSafe(F.col("after.fare"))
                                         | ~F.col("before.reservation_id").eqNullSafe(F.col("after.reservation_id")))
    relevant = changes.where(F.col("op").isin("insert", "delete") | moved)
    ids = relevant.select(F.explode(F.array("before.reservation_id", "after.reservation_id")).alias("reservation_id"))
    return ids.where(F.col("reservation_id").isNotNull())


def stream_touched_reservations(spark: SparkSession, feed: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> None:
    touched = touched_reservations(change_stream(spark, feed, max_files_per_trigger))
    run_update_stream(touched.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("_n")), state_dir, "touched")


def refreshed_totals(spark: SparkSession, reservation: DataFrame, tickets: DataFrame, state_dir: str) -> DataFrame:
    touched = _read_log(spark, f"{state_dir}/touched", "reservation_id bigint, _n bigint").select("reservation_id")
    res = recompute_reservation_totals(reservation, tickets, touched)
    return res.select("reservation_id", F.col("total_price").cast("decimal(10,2)").alias("total_price"),
                      "recomputed", *[c for c in reservation.columns if c not in ("reservation_id", "total_price")])


# ---------------------------------------------------------------- check-ins

def checkin_events(changes: DataFrame) -> DataFrame:
    """Updates that move checked_in from false to true (NULL to true is not one)."""
    return changes.where((F.col("op") == "update") & (F.col("before.checked_in") == F.lit(False))
                         & (F.col("after.checked_in") == F.lit(True)))


def stream_bag_checkins(spark: SparkSession, feed: str, state_dir: str, max_files_per_trigger: int | None = None
                        ) -> None:
    events = checkin_events(change_stream(spark, feed, max_files_per_trigger))
    latest = events.groupBy("ticket_id").agg(F.max(F.struct("changed_at", "change_id")).alias("last"))
    run_update_stream(latest, state_dir, "checkins")


def checked_in_bags(spark: SparkSession, baggage: DataFrame, state_dir: str) -> DataFrame:
    """Bags of checked-in tickets become 'Checked-In', stamped with the latest check-in time."""
    log = _read_log(spark, f"{state_dir}/checkins",
                    "ticket_id bigint, last struct<changed_at:timestamp,change_id:bigint>")
    latest = log.groupBy("ticket_id").agg(F.max("last").alias("last")).select(
        "ticket_id", F.col("last.changed_at").alias("_at"), F.lit(True).alias("_hit"))
    joined = baggage.join(latest, "ticket_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.lit("Checked-In")).otherwise(F.col(c)).alias(c) if c == "baggage_status"
          else F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "checked_in_time"
          else F.col(c) for c in baggage.columns])


def flight_checkins(changes: DataFrame) -> DataFrame:
    """Changes that check a ticket in: after.checked_in true, before absent or not checked in."""
    before_ok = F.col("before").isNull() | ~F.coalesce(F.col("before.checked_in"), F.lit(False))
    return changes.where((F.col("after.checked_in") == F.lit(True)) & before_ok
                         & F.col("after.flight_id").isNotNull()).select(
        F.col("after.flight_id").alias("flight_id"), "ticket_id", "changed_at")


def _logged(folder: str):
    """A batch sink that tags rows with the batch id and overwrites that batch's folder on replay."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/batch={batch_id}")
    return write


def stream_flight_checkins(spark: SparkSession, feed: str, state_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Running per-flight check-in counts and earliest check-in times.

    Two resumable streams read the same check-ins. The first drops repeated
    (flight, ticket) pairs, whose state is spread over the state store by the
    pair, and counts the rest per flight; the second keeps each flight's
    earliest check-in time. Per flight, each keeps a single number, so no
    flight's tickets are ever gathered in one place. Each micro-batch writes
    the new values of the flights it touched under its batch id.
    """
    events = flight_checkins(change_stream(spark, feed, max_files_per_trigger))
    counts = (events.dropDuplicates(["flight_id", "ticket_id"])
              .groupBy("flight_id").agg(F.count(F.lit(1)).alias("checkins")))
    firsts = events.groupBy("flight_id").agg(F.min("changed_at").alias("first_checkin_at"))
    run_update_stream(counts, state_dir, "counts", _logged(f"{state_dir}/counts"))
    run_update_stream(firsts, state_dir, "firsts", _logged(f"{state_dir}/firsts"))


def running_flight_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts as of the last batch: the newest value per flight from each stream's log."""
    counts = _read_log(spark, f"{state_dir}/counts", "flight_id bigint, checkins bigint, batch_id bigint")
    firsts = _read_log(spark, f"{state_dir}/firsts", "flight_id bigint, first_checkin_at timestamp, batch_id bigint")
    newest_count = counts.groupBy("flight_id").agg(F.max(F.struct("batch_id", "checkins")).alias("n"))
    newest_first = firsts.groupBy("flight_id").agg(F.max(F.struct("batch_id", "first_checkin_at")).alias("m"))
    return newest_count.join(newest_first, "flight_id", "inner").select(
        "flight_id", F.col("n.checkins").alias("checkins"), F.col("m.first_checkin_at").alias("first_checkin_at"))