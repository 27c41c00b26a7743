"""Size-checked broadcasting.

A side is broadcast only when its row count times a known row width stays under a budget;
beyond it the join is left to a shuffle, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default budget for a broadcast matrix, in bytes.
BROADCAST_BUDGET = 256 * 1024 * 1024
# The same for joins: while Spark builds a table of rows for one, the driver holds them several times, and it
# keeps those of earlier steps until its memory is cleaned.
JOIN_BUDGET = 32 * 1024 * 1024
# Rows that one task is meant to group.
TASK_ROWS = 1_000_000
# Most partitions that a small scan is spread over.
SPREAD = 64


def factor_row_bytes(rank: int) -> int:
    """Bytes of one factor row: id, array header and float elements, with row overhead."""
    return 8 + 16 + 4 * rank + 32


def fits(df: DataFrame, row_bytes: int, budget: int = JOIN_BUDGET) -> bool:
    """Count ``df`` and tell whether it fits the broadcast budget."""
    return df.count() * row_bytes <= budget


def maybe_broadcast(df: DataFrame, row_bytes: int, budget: int = JOIN_BUDGET) -> DataFrame:
    """``broadcast(df)`` when it fits the budget, else ``df`` unchanged (shuffle join)."""
    return F.broadcast(df) if fits(df, row_bytes, budget) else df



def spread(df: DataFrame) -> DataFrame:
    """Give the plain scan ``df`` of a small table enough partitions for CPU-heavy work.

    A small table stored as one row group scans as a single task; round-robin it over the
    cluster's cores, up to ``SPREAD`` (an explicit count, which adaptive execution keeps). Larger
    tables are returned unchanged without a shuffle. Only for scans and persisted tables: counting
    the partitions of anything else would run its shuffles.
    """
    if df.isStreaming:
        return df
    cores = min(SPREAD, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` so that no task groups much more than ``TASK_ROWS`` of its ``rows``.

    Where the session's shuffle partitions are enough for that, ``df`` stays as it is: a grouping then combines
    its rows before the shuffle.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
