"""Consecutive row positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition. Instead
each partition numbers its own rows (``monotonically_increasing_id`` is consecutive within a
partition), a tiny per-partition count table gives each partition its offset, and a broadcast
join of that table (one row per partition) adds the offset back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recforge.sources.paths import ensure_checkpoint_dir


def with_position(df: DataFrame, name: str = "pos", order: list[Column] | None = None) -> DataFrame:
    """Add a 1-based consecutive ``name`` column following ``order`` (or the current row order).

    With ``order`` the rows are range-partitioned and sorted by it first; the result keeps that
    order within and across partitions. The sorted, tagged rows are then checkpointed, so the
    upstream work runs once and the per-partition counts and the rows see the same partitions.
    Without ``order`` the input's own partitions (file splits) are numbered as they are.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    if order:
        ensure_checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_local") + 1)
    return out.drop("_pid", "_local", "_off")
