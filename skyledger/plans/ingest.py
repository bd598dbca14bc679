"""Validated ingest of raw extracts: check every rule, quarantine, load parents first.

Tables are read with their declared schemas and processed in load order.
A row is quarantined when it breaks a row-level rule (required column, row
check, type limit, reference), when it repeats a unique key value held by a
row with a smaller row key, or when it points at a quarantined parent. The
time-overlap rule is reported by the audit but quarantines nothing. Exact
repeated rows load once.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import LOAD_ORDER, SPECS, TableSpec
from skyledger.operators import quality


#: Numbers the rows of a table whose first column alone does not name a row.
ROW = "_row"


@dataclass(frozen=True)
class _NumberedSpec(TableSpec):
    """A table's rules, with rows named by their number."""

    @property
    def row_key(self) -> str:
        return ROW


def _row_rules(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(row_key, rule) for the row-level rules of one table, in one pass."""
    out = quality.row_level_failures(df, spec)
    return None if out is None else out.select("row_key", "rule")


def _unique_rules(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(row_key, rule) for rows holding a repeated key value, except the smallest row key per value."""
    parts = []
    for keys in spec.unique:
        holders = df.select(*keys, F.col(spec.row_key).cast("long").alias("row_key")).dropna(subset=list(keys))
        smallest = holders.groupBy(*keys).agg(F.min("row_key").alias("_min"), F.max("row_key").alias("_max")).where("_min < _max").drop("_max")
        losers = holders.join(smallest, list(keys), "inner").where(F.col("row_key") > F.col("_min"))
        parts.append(losers.select("row_key", F.lit("unique:" + ",".join(keys)).alias("rule")))
    return quality.union_all(parts)


def validate_and_split(tables: dict[str, DataFrame], persist=None) -> tuple[dict, dict, dict]:
    """Split each table into loaded rows and quarantined rows (with the rules they broke).

    Returns (loaded, quarantined, rows_read). Parents are decided before
    children, so a child of a quarantined parent is quarantined too.
    ``persist(table, checked)`` may write the checked rows and return a scan
    of them, which keeps each child's plan from carrying its parents'. The
    checked rows carry ``rules`` (NULL for rows that load) and ``outcome``
    ('loaded' or 'quarantined'), which a writer can partition by so both
    results come from one pass.
    """
    loaded: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    rows_read: dict[str, DataFrame] = {}
    bad_keys: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        spec = SPECS[table]
        raw = tables[table]
        rows_read[table] = raw
        # Deduplicated once and checkpointed: the rule checks below read it several times.
        rows = quality.distinct_rows(raw, spec.key)
        if len(spec.key) > 1:
            spec = _NumberedSpec(**{f.name: getattr(spec, f.name) for f in fields(spec)})
            rows = rows.withColumn(ROW, F.monotonically_increasing_id())
        rows = rows.checkpoint()
        key = F.col(spec.row_key).cast("long")
        keyed = rows.withColumn("_row_key", key)
        rules = [_row_rules(rows, spec), _unique_rules(rows, spec)]
        for fk in spec.foreign_keys:
            parent = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            missing = quality.orphans(rows, fk.column, parent, fk.column).select(
                key.alias("row_key"), F.lit("fk:" + fk.column).alias("rule"))
            rules.append(missing)
            if fk.parent in bad_keys:
                hit = rows.join(bad_keys[fk.parent].select(F.col("_key").alias(fk.column)), fk.column, "left_semi")
                rules.append(hit.select(key.alias("row_key"), F.lit("parent_quarantined:" + fk.column).alias("rule")))
        broken = quality.union_all(rules).groupBy("row_key").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
        marked = (keyed.join(broken, keyed["_row_key"].eqNullSafe(broken["row_key"]), "left")
                  .drop("row_key", "_row_key", ROW)
                  .withColumn("outcome", F.when(F.col("rules").isNull(), "loaded").otherwise("quarantined")))
        if persist is not None:
            marked = persist(table, marked)
        quarantined[table] = marked.where(F.col("outcome") == "quarantined").drop("outcome")
        loaded[table] = marked.where(F.col("outcome") == "loaded").drop("rules", "outcome")
        if len(spec.key) == 1:  # only tables with a single key have children
            bad_keys[table] = quarantined[table].select(F.col(spec.row_key).alias("_key")).distinct()
    return loaded, quarantined, rows_read


def ingest_summary(rows_read: dict, loaded: dict, quarantined: dict) -> DataFrame:
    """table_name, rows_read, rows_loaded, rows_quarantined, one row per table in load order."""
    parts = []
    for table in LOAD_ORDER:
        for metric, frames in (("rows_read", rows_read), ("rows_loaded", loaded), ("rows_quarantined", quarantined)):
            parts.append(frames[table].agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), "n"))
    counts = quality.union_all(parts)
    order = F.array_position(F.array(*[F.lit(t) for t in LOAD_ORDER]), F.col("table_name"))
    return (counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("n"))).cast("long").alias(m)
          for m in ("rows_read", "rows_loaded", "rows_quarantined")])
        .orderBy(order))
