"""Declared rules as data-quality jobs.

A database aborts a statement on the first violation; these checks instead
return every violating row with the rule it broke, so a load can quarantine
rows and a report can list them. Each check is one pass over its table:
row-level rules build an array of failed rule names per row and explode it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model import WEIGHT_LIMIT, TableSpec


def _explode_failures(df: DataFrame, spec: TableSpec, failures: list, label: str) -> DataFrame:
    if not failures:
        return None
    flagged = df.select(F.col(spec.row_key).cast("long").alias("row_key"),
                        F.array_compact(F.array(*failures)).alias("_failed"))
    return (flagged.where(F.size("_failed") > 0)
            .select(F.lit(spec.name).alias("table_name"), "row_key", F.explode("_failed").alias(label)))


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, row_key, column_name) for NULLs in required columns."""
    fails = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]
    out = _explode_failures(df, spec, fails, "column_name")
    return None if out is None else out.distinct()


def row_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, rule_name, row_key) for checks that evaluate to false (NULL passes)."""
    fails = [F.when(~F.coalesce(c.predicate(), F.lit(True)), F.lit(c.name)) for c in spec.checks]
    out = _explode_failures(df, spec, fails, "rule_name")
    return None if out is None else out.select("table_name", "rule_name", "row_key").distinct()


def type_limit_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, row_key) for text too long or weights that overflow.

    Length counts code points after trailing spaces are cut, as a padded
    fixed-width value would be.
    """
    fails = [F.when(F.char_length(F.rtrim(F.col(c))) > n, F.lit(c)) for c, n in spec.limits]
    if "weight_kg" in df.columns:
        fails.append(F.when(F.abs(F.col("weight_kg")) >= WEIGHT_LIMIT, F.lit("weight_kg")))
    out = _explode_failures(df, spec, fails, "column_name")
    return None if out is None else out.select("table_name", "column_name", "row_key").distinct()


def row_level_failures(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, row_key, rule) for every row-level rule in one pass over the table.

    Rules are named 'not_null:<column>', the check's constraint name, and
    'limit:<column>'.
    """
    fails = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    fails += [F.when(~F.coalesce(c.predicate(), F.lit(True)), F.lit(c.name)) for c in spec.checks]
    fails += [F.when(F.char_length(F.rtrim(F.col(c))) > n, F.lit(f"limit:{c}")) for c, n in spec.limits]
    if "weight_kg" in df.columns:
        fails.append(F.when(F.abs(F.col("weight_kg")) >= WEIGHT_LIMIT, F.lit("limit:weight_kg")))
    out = _explode_failures(df, spec, fails, "rule")
    return None if out is None else out.select("table_name", "row_key", "rule")


def broken_row_rule(spec: TableSpec) -> Column:
    """The kind of the first row-level rule that a row breaks: 'not_null', 'check' or 'limit'; NULL if none."""
    either = lambda tests: reduce(Column.__or__, tests, F.lit(False))
    nulls = either(F.col(c).isNull() for c in spec.required)
    checks = either(~F.coalesce(c.predicate(), F.lit(True)) for c in spec.checks)
    limits = either(F.coalesce(F.char_length(F.rtrim(F.col(c))) > n, F.lit(False)) for c, n in spec.limits)
    if "weight_kg" in spec.columns:
        limits = limits | F.coalesce(F.abs(F.col("weight_kg")) >= WEIGHT_LIMIT, F.lit(False))
    return F.when(nulls, "not_null").when(checks, "check").when(limits, "limit")


def duplicate_key_values(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more distinct rows, with the distinct-row count.

    A first aggregation shuffles only the key columns (combined map-side);
    only rows holding a repeated key are deduplicated in full.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*keys)
    holders = present.join(repeated, list(keys), "left_semi").distinct()
    return holders.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)


def duplicate_key_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The distinct rows holding a repeated key value."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    values = duplicate_key_values(present, keys).select(*keys)
    return present.join(values, list(keys), "left_semi").distinct()


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (NULL references pass)."""
    return (child.where(F.col(column).isNotNull())
            .join(parent.select(F.col(parent_column).alias(column)), column, "left_anti"))


def missing_references(references: list[tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Ids that a child column holds and its parent column lacks, as (reference, id).

    ``references`` lists (child, column, parent, parent column) with whole-number keys; ``reference`` is
    the place in that list. NULLs are left out. Ids are compared as sets of 64 neighbours, one bit each,
    that the scanning tasks combine: a run of ids moves as one row and is never sorted, while scattered
    ids take one row each.
    """
    parts = []
    for number, (child, column, parent, parent_column) in enumerate(references):
        for frame, name, is_child in ((child, column, True), (parent, parent_column, False)):
            key = F.col(name).cast("long")
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
            none = F.lit(0).cast("long")
            parts.append(frame.where(key.isNotNull()).select(
                F.lit(number).alias("reference"), F.shiftright(key, 6).alias("block"),
                (bit if is_child else none).alias("held"), (none if is_child else bit).alias("known")))
    blocks = union_all(parts).groupBy("reference", "block").agg(F.bit_or("held").alias("held"), F.bit_or("known").alias("known"))
    lacking = blocks.select("reference", "block", F.col("held").bitwiseAND(F.bitwise_not("known")).alias("bits")).where("bits != 0")
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit("bits", place) == 1)
    return (lacking.select("reference", "block", F.explode(places).alias("place"))
            .select("reference", F.shiftleft("block", 6).bitwiseOR(F.col("place")).alias("id")))


def distinct_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Drop exact repeated rows of a table with these ``keys``; rows that share a key but differ all stay.

    Whole rows are compared at once, so each moves once, and copies are
    combined map-side. Looking for repeated keys first would move rows twice.
    """
    return df.distinct()


def union_all(frames: list[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
