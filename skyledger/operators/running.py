"""Running totals and next rows per key, with busy keys spread over many tasks.

Rows carry a number that follows their order (``operators.identity`` assigns it). Each
key is cut into blocks of consecutive numbers: windows run within a block, and a table
with one row per key and block adds what comes from the other blocks. Keys hold no NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000

#: How to put two partial results together, by aggregate.
_COMBINED = {F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.max: F.greatest, F.min: F.least}


def running(rows: DataFrame, keys: list[str], number: str, totals: Mapping[str, tuple[Callable, Column]],
            block: int = BLOCK) -> DataFrame:
    """Add, per key, the totals over all rows up to each one by ``number``.

    ``totals`` maps new columns to (F.sum, F.max or F.min, value). NULL values are skipped.
    """
    values = {f"_{name}": value for name, (_, value) in totals.items()}
    cut = rows.withColumns({"_block": F.floor(F.col(number) / block)} | values)
    within = Window.partitionBy(*keys, "_block").orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy(*keys, "_block").agg(*[total(f"_{name}").alias(f"_{name}") for name, (total, _) in totals.items()])
    blocks = blocks.select(*keys, "_block", *[total(f"_{name}").over(earlier).alias(f"_{name}_before") for name, (total, _) in totals.items()])
    cut = cut.withColumns({f"_{name}": total(f"_{name}").over(within) for name, (total, _) in totals.items()})
    return cut.join(blocks, [*keys, "_block"]).select(*rows.columns, *[
        _COMBINED[total](F.col(f"_{name}"), F.col(f"_{name}_before")).alias(name) for name, (total, _) in totals.items()])


def with_next(rows: DataFrame, keys: list[str], number: str, value: str, name: str, block: int = BLOCK) -> DataFrame:
    """Add the ``value`` of the key's next row by ``number``; NULL for its last one."""
    cut = rows.withColumn("_block", F.floor(F.col(number) / block))
    inside = F.lead(F.struct(value)).over(Window.partitionBy(*keys, "_block").orderBy(number))
    firsts = cut.groupBy(*keys, "_block").agg(F.min_by(F.struct(value), number).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    firsts = firsts.select(*keys, "_block", later.alias("_later"))
    return (cut.withColumn("_inside", inside).join(firsts, [*keys, "_block"])
            .select(*rows.columns, F.coalesce("_inside", "_later").getField(value).alias(name)))
