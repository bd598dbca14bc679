"""Writing tables.

A change never overwrites the table it reads: Spark cannot overwrite a path
it is scanning, and a failed job must leave the old table intact. Each write
goes to a new folder chosen by the caller, and the returned DataFrame scans
the written files, which also cuts the lineage of long change chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a scan of it."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(frames: dict[str, DataFrame], root: str, order: list[str] | tuple[str, ...] | None = None
                 ) -> dict[str, DataFrame]:
    """Write several tables under ``root`` (parents first when an order is given)."""
    names = list(order) if order else list(frames)
    out = {}
    for name in names:
        if name in frames:
            out[name] = write_table(frames[name], f"{root.rstrip('/')}/{name}.parquet")
    return out


def write_accepted(df: DataFrame, root: str, table: str, column: str, accepted, columns: list[str]) -> DataFrame:
    """Write decided rows to ``root/checked``, and the accepted ones alone as a clean table under ``root``.

    The checked rows are partitioned by the outcome ``column`` and keep every
    row, the rejected ones included. The clean table has only ``columns``.
    Returns the scan of the checked rows.
    """
    checked = write_split(df, f"{root}/checked/{table}.parquet", column)
    write_table(checked.where(checked[column] == accepted).select(*columns), f"{root}/{table}.parquet")
    return checked


def write_split(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` once, partitioned by a low-cardinality ``column``, and return a scan of it.

    Each value lands in its own ``column=value`` folder, so a reader that
    filters on ``column`` lists and reads only that folder (partition
    pruning). This replaces writing the same rows again per outcome.
    """
    return write_table(df, path, partition_by=[column])
