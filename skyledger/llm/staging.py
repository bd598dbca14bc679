"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from skyledger.session import new_run_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet and scan it from there.

    Costly steps run once, later reads take only the columns they need, and a
    lost executor costs no more than a new scan.
    """
    spark = frame.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned, once nothing still to run scans them."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
