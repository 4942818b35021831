"""Dense surrogate ids over a sort order, computed in parallel.

Rows are range-partitioned and sorted on the order keys, and each row gets its
partition index and position within the partition.  That placement is
written once with a reliable ``checkpoint()`` in the session's checkpoint
folder: Spark's range partitioner samples its input with a seed tied to the
plan, so two evaluations could place rows differently, and the offsets must
describe the very rows they number.  Each partition's row count then gives its
starting offset (a running sum over one row per partition, broadcast back),
and a row's id is its partition offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewell.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_ids(df: DataFrame, order: list[str | Column], id_col: str,
               start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in ``order`` without gaps.

    ``start`` may be a scalar column (for example a scalar subquery giving the
    largest existing id + 1).  Ties in ``order`` are numbered in an
    unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
              .checkpoint(eager=True))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range partition: a bounded table
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_row") + first).cast("bigint"))
            .drop("_part", "_row", "_offset"))
