"""Dense 1-based positions in a global order, computed without a single-task window.

``row_number()`` over a window without ``partitionBy`` moves every row to one task. Instead
the rows are range-partitioned and sorted by ``orderBy``; each row gets its index inside its
sorted partition from ``monotonically_increasing_id`` (partition index in the high bits,
row index in the low bits), and a partition's offset is the number of rows in the partitions
before it. The per-partition counts form a table with one row per partition, a size bounded
by the partition count, so they are broadcast back.

The sorted rows are checkpointed before the ids are read, so a recomputation after a lost
executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoscope.session import checkpoint_dir

_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a ``long`` column numbering the rows 1, 2, 3, ... in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbering to be
    deterministic.
    """
    checkpoint_dir(df.sparkSession)
    staged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint()
    )
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_seq", "_offset")
    )
