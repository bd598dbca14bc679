"""Table-level operations: create, append, add a column, change a column's type.

File tables have no DDL beyond their schema, so each operation returns a new
DataFrame (or writes a new folder) that follows the declared spec.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from skyledger.model import SPECS
from skyledger.operators.identity import assign_dense_ids
from skyledger.operators.quality import row_level_failures
from skyledger.sources.sinks import write_table


class RuleViolation(ValueError):
    """Rows broke declared rules; ``counts`` maps each rule to its number of rows."""

    def __init__(self, table: str, counts: dict[str, int]):
        super().__init__(f"{table}: rows break declared rules {counts}")
        self.counts = counts


def conform(df: DataFrame, table: str) -> DataFrame:
    """The table's columns in declared order and types; absent columns become NULL."""
    fields = SPECS[table].schema.fields
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in fields])


def create_table(df: DataFrame, table: str, path: str, check: bool = True) -> DataFrame:
    """Write ``df`` as a new typed table; with ``check``, refuse rows that break row-level rules."""
    typed = conform(df, table)
    if check:
        failures = row_level_failures(typed, SPECS[table])
        if failures is not None:
            counts = {r.rule: r.n for r in failures.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
            if counts:
                raise RuleViolation(table, counts)
    return write_table(typed, path)


def apply_defaults(rows: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Declared defaults for the columns a batch omits; columns present, NULLs included, are kept."""
    spec = SPECS[table]
    types = {f.name: f.dataType for f in spec.schema.fields}
    out = rows
    for col, value in spec.defaults.items():
        if col not in rows.columns:
            out = out.withColumn(col, (F.lit(as_of) if value == "now" else F.lit(value)).cast(types[col]))
    return out


def insert_append(target: DataFrame, rows: DataFrame, table: str, as_of: dt.datetime,
                  order: list[str] | None = None) -> DataFrame:
    """INSERT rows by column list: defaults fill omitted columns, and a missing id is numbered.

    When the batch has no id column, rows get dense ids after the highest id
    in ``target``, in ``order``.
    """
    key = SPECS[table].row_key
    batch = apply_defaults(rows, table, as_of)
    if key not in batch.columns:
        highest = F.coalesce(target.select(F.max(key)).scalar(), F.lit(0))
        batch = assign_dense_ids(batch, order or [batch.columns[0]], highest, key)
    return target.unionByName(conform(batch, table))


def add_column(df: DataFrame, name: str, dtype: DataType | str, default=None) -> DataFrame:
    """ALTER TABLE ADD COLUMN: existing rows get the default, or NULL."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def alter_column_type(df: DataFrame, name: str, dtype: DataType | str, max_chars: int | None = None
                      ) -> tuple[DataFrame, Column]:
    """Convert a padded fixed-width text column: trailing spaces cut, then cast.

    Returns the converted rows and a column that is false for values longer
    than ``max_chars`` (such rows must be rejected or quarantined).
    """
    value = F.rtrim(F.col(name)).cast(dtype)
    out = df.withColumn(name, value)
    fits = F.lit(True) if max_chars is None else F.coalesce(F.char_length(F.col(name)) <= max_chars, F.lit(True))
    return out, fits
