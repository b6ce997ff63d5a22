"""Dense, order-following row numbers without a single-partition window.

`row_number()` over a window with no partition moves the whole table into
one task.  Instead the rows are range-partitioned and sorted, the result is
checkpointed so that both passes see the same partitions, and each partition
adds the row count of the partitions before it.  The table of offsets has one
row per partition, so broadcasting it is always safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_root


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str,
                start: int = 0) -> DataFrame:
    """Add `name` = start + position of the row in `order` (must be total).

    Range partitioning samples `df` first, so store it if it is costly to make.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    work_root(df.sparkSession)  # makes sure checkpoints have a shared folder
    ordered = (df.repartitionByRange(*cols)
               .sortWithinPartitions(*cols)
               .checkpoint(eager=True))
    tagged = (ordered
              .withColumn("_ix_part", F.spark_partition_id())
              .withColumn("_ix_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_ix_part").agg(F.count(F.lit(1)).alias("_ix_n"))
    before = Window.orderBy("_ix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ix_part",
        F.coalesce(F.sum("_ix_n").over(before), F.lit(0)).alias("_ix_off"))
    # monotonically_increasing_id is (partition << 33) + position in partition.
    pos = F.col("_ix_mono") - F.shiftleft(F.col("_ix_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_ix_part")
            .withColumn(name, F.lit(start) + F.col("_ix_off") + pos)
            .drop("_ix_part", "_ix_mono", "_ix_off"))
