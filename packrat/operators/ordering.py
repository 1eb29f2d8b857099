"""Key order and global positions.

Archive keys are ``Text``: they sort by the unsigned bytes of their UTF-8
encoding. Spark's default string ordering (``UTF8_BINARY`` collation) is the
same order, so plain ``orderBy``/``sortWithinPartitions`` on a string column
give the archive order with no custom comparator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# monotonically_increasing_id() keeps the record number inside its partition
# in the lower 33 bits and the partition id above them.
_RECORD_BITS = 33


def _in_order(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """All rows range-partitioned and sorted, tagged with ``_part`` and ``_mono``, their place in it.

    They are checkpointed to the shared checkpoint folder, so every later pass sees the same partitioning.
    """
    from packrat.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return (df.orderBy(*order_cols)
            .select("*", F.spark_partition_id().alias("_part"),
                    F.monotonically_increasing_id().alias("_mono"))
            .checkpoint(eager=True))


def _part_offsets(tagged: DataFrame, amount: Column) -> DataFrame:
    """The sum of ``amount`` over all partitions before each one: one small row per partition."""
    sums = tagged.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))


def with_global_position(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """Number all rows 0, 1, ... in the order of ``order_cols``, without one-task windows.

    A global sort range-partitions the rows; each partition then numbers its
    own rows, and a per-partition offset (one small row per partition) turns
    local numbers into global ones.
    """
    tagged = _in_order(df, order_cols)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return (tagged.join(F.broadcast(_part_offsets(tagged, F.lit(1))), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def with_running_total(df: DataFrame, order_cols: list[str], amount: str, name: str = "before") -> DataFrame:
    """Add the sum of the whole numbers ``amount`` over all rows before each row in the order of ``order_cols``.

    Each partition of a global sort sums up its own rows, on top of the total of the partitions before it.
    """
    tagged = _in_order(df, order_cols)
    within = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_local", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(_part_offsets(tagged, F.col(amount))), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_mono", "_offset", "_local"))
