"""Dense identity assignment without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the whole order (Spark samples the full sort key, so one
hot value of the first column is split by the columns after it), sorted
inside each partition, and numbered by position. Each partition then adds
the sizes of the earlier ones, from a table with one row per partition. The
ranged rows are checkpointed once, so the sizes and the positions come from
the same data and a task recomputed after an executor loss reads the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir


def assign_dense_ids(rows: DataFrame, order_cols: list[str], start_after, id_col: str = "new_id",
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1.. in ``order_cols`` order and add ``start_after`` (a Column or int).

    Rows are ordered ascending with NULLs of the first column last; later
    columns break ties and must make the order total. ``partitions``
    defaults to the session's shuffle partition count.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(order_cols[0]).asc_nulls_last(), *[F.col(c).asc() for c in order_cols[1:]]]
    part = F.spark_partition_id().cast("long")
    # monotonically_increasing_id is (partition << 33) + position inside the partition.
    position = F.monotonically_increasing_id() - F.shiftleft(part, 33) + 1
    ranged = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", part).withColumn("_rn", position).checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a table bounded by the partition count, cheap to order in one task.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).drop("_n")
    start = start_after if not isinstance(start_after, (int, float)) else F.lit(int(start_after))
    return (ranged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(id_col, (start + F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_part", "_rn", "_off"))
