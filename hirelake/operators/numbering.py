"""Row numbering over a whole table without moving it into one task.

``Window.orderBy`` without a partition sends every row to a single task. Instead the
rows are range-partitioned and sorted, each partition's size is counted, and a row's
number is its position within its partition plus the sizes of all earlier partitions.
The per-partition offsets (one row per partition) are broadcast back to the rows, which
stay spread out; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import shared_folder

_PART = "_hl_part"
_OFFSET = "_hl_offset"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, its lineage cut.

    An eager checkpoint runs the plan once to count and once more to write the files;
    persisting first lets the second pass read the first one's output."""
    shared_folder(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def number_rows(df: DataFrame, order: list[Column], name: str = "IDX") -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order`` over all rows (ties broken arbitrarily)."""
    # Keep the input so the range partitioner's sampling pass and the sort do not each
    # recompute the plan that produced it.
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The range partitioning comes from sampling; checkpointing the sorted rows fixes
        # each row's partition so that the counts below and the numbering agree.
        ordered = materialised(rows.orderBy(*order).withColumn(_PART, F.spark_partition_id()))
    finally:
        rows.unpersist()
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    within = Window.partitionBy(_PART).orderBy(*order)
    return (ordered.join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.row_number().over(within) + F.col(_OFFSET)).cast("bigint"))
            .drop(_PART, _OFFSET))
