"""Dense, order-preserving sequence numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the ordering columns and sorted within
each partition; each partition then numbers its own rows, the per-partition
row counts (one small row per partition) give running offsets, and the
offsets are broadcast back. The result is 1..n in the requested order with
no gaps, whatever the input partitioning.

The range bounds come from sampling, and a sample of shuffled input depends
on the order rows arrive in. The numbered partitions are therefore written
once with a reliable checkpoint (to ``spark.checkpoint.dir``) before the
counts and the rows are read: both then see the same partitions, and a task
re-run after a lost executor reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlift.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_sequence(df: DataFrame, order_by: list[str | Column], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of rows that sort before each row.

    The ordering columns must give a total order (no two rows equal on all
    of them), as a natural key does. Without ``num_partitions`` the range
    shuffle starts from the session's shuffle partition count and adaptive
    execution coalesces neighbouring ranges to its advisory size, so the
    partition count follows the data; coalescing keeps ranges in order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    shared_dir(df.sparkSession)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *cols)
    else:
        ranged = df.repartitionByRange(*cols)
    ranged = ranged.sortWithinPartitions(*cols)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = (numbered
              .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_part", "_pos", "_offset"))


def count_below(df: DataFrame, value: str, name: str = "below") -> DataFrame:
    """Per distinct ``value``, the number of rows with a smaller one.

    Rows are first counted per value, so ties, however many, are one row. The
    counts are range-partitioned and stored; running sums then stay within a
    partition, and one total per partition leads to the next.
    """
    shared_dir(df.sparkSession)
    ranged = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(value)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum("_rows").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before.orderBy("_part")), F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum("_rows").over(before.partitionBy("_part").orderBy(value)), F.lit(0))
    return ranged.withColumn(name, within).join(F.broadcast(offsets), "_part").select(
        value, (F.col(name) + F.col("_offset")).alias(name))
