"""The ticket change feed over time: version history and a permanent archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import utc_date
from skyledger.model import IMAGE_COLUMNS, TICKET_CHANGE
from skyledger.operators.identity import assign_dense_ids
from skyledger.operators.quality import distinct_rows
from skyledger.operators.running import running, with_next
from skyledger.sources.tables import stored_or_empty

# ---------------------------------------------------------------- versions


def ticket_versions(ticket: DataFrame, ticket_change: DataFrame) -> DataFrame:
    """Every version of every ticket with the time in which it held.

    The snapshot is a ticket's first version, without a start. Each insert or update opens a
    version, which ends with the ticket's next change; a delete only ends one. Changes count
    by commit time, whenever and however often they arrived.
    """
    changes = distinct_rows(ticket_change, ("change_id",))
    opened = changes.select("ticket_id", F.col("changed_at").alias("valid_from"), "change_id", (F.col("op") != "delete").alias("opens"),
                            *[F.col(f"after.{c}").alias(c) for c in IMAGE_COLUMNS])
    first = ticket.select("ticket_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("change_id"),
                          F.lit(True).alias("opens"), *IMAGE_COLUMNS)
    events = assign_dense_ids(first.unionByName(opened), ["ticket_id", "valid_from", "change_id"], 0, "place")
    events = with_next(events, ["ticket_id"], "place", "valid_from", "valid_to")
    events = running(events, ["ticket_id"], "place", {"version_no": (F.sum, F.col("opens").cast("int"))})
    return events.where("opens").select("ticket_id", F.col("version_no").cast("int"), "valid_from", "valid_to", *IMAGE_COLUMNS)


def tickets_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ticket table as it was at a moment: at most one version of each ticket."""
    holds = F.coalesce(F.col("valid_from") <= F.lit(moment), F.lit(True)) & F.coalesce(F.col("valid_to") > F.lit(moment), F.lit(True))
    return versions.where(holds).select("ticket_id", *IMAGE_COLUMNS)


# ---------------------------------------------------------------- archive

def archive_changes(spark: SparkSession, ticket_change: DataFrame, path: str) -> DataFrame:
    """Add the changes that the archive under ``path`` lacks, and return the whole archive.

    The archive keeps one folder per UTC day of commit. Only the days that the feed touches are
    compared, and nothing stored is rewritten. A write that failed halfway is completed by the
    next run: whatever it left behind is found there like any other change.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKET_CHANGE.fields) + ", day date"
    fed = distinct_rows(ticket_change, ("change_id",)).withColumn("day", utc_date("changed_at"))
    days = [r.day for r in fed.select("day").distinct().collect()]
    stored = stored_or_empty(spark, path, schema).where(F.col("day").isin(days))
    new = fed.join(stored.select("day", "change_id"), ["day", "change_id"], "left_anti").select(*ticket_change.columns, "day")
    if not new.isEmpty():
        new.repartition("day", F.pmod(F.col("change_id"), F.lit(8))).write.mode("append").partitionBy("day").parquet(path)
    return stored_or_empty(spark, path, schema)


def archived_days(archive: DataFrame) -> DataFrame:
    """Per day of the archive: changes by kind, tickets changed, and changes that arrived on a later day."""
    kinds = {"inserts": "insert", "updates": "update", "deletes": "delete"}
    per_ticket = archive.groupBy("day", "ticket_id").agg(
        F.count("*").alias("changes"), *[F.count(F.when(F.col("op") == op, 1)).alias(name) for name, op in kinds.items()],
        F.count(F.when(utc_date("received_at") > F.col("day"), 1)).alias("late_changes"))
    return per_ticket.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("changes", *kinds)], F.count("*").alias("tickets"),
                                         F.sum("late_changes").alias("late_changes"))
