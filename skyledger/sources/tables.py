"""Reading the airline tables and building typed rows.

Every table is read with its declared schema, so a file whose columns drift
fails at the scan instead of deep inside a join, and Parquet pushes filters
and column pruning down into the read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.model import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(root, name))


def stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table under ``path``, or an empty one if nothing was written yet. Any other failure to read is an error."""
    try:
        # A first attempt that failed leaves the folder without a file.
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def values_source(spark: SparkSession, rows: Iterable[tuple], schema: StructType) -> DataFrame:
    """Typed rows from literals; NULLs are allowed in any column."""
    return spark.createDataFrame(list(rows), schema)


def series_source(spark: SparkSession, lo: int, hi: int, name: str = "g") -> DataFrame:
    """The integers from lo to hi inclusive, generated in parallel."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


class Database:
    """Lazily scanned airline tables under one folder.

    Attribute access (``db.ticket``) returns the scan of that table. Nothing
    is read until a plan runs. ``added`` names, by table, further folders whose
    rows belong to it, as appends write them.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 added: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._added = dict(added or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            paths = [table_path(root, name) for root in (self.root, *self._added.get(name, ()))]
            self._frames[name] = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Database":
        merged = dict(self._frames)
        merged.update(frames)
        return Database(self.spark, self.root, merged, self._added)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Database:
    """A database made of given DataFrames (for tests and chained jobs)."""
    return Database(spark, "", frames)


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
