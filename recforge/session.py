"""A SparkSession configured the way the engine's jobs expect.

Adaptive execution re-plans joins and aggregates at runtime from real shuffle sizes, coalesces
small shuffle partitions and splits skewed join partitions (a very active account); Arrow
batches are sized so a top-N or solve task holds a bounded number of vectors; RDD checkpoints
and job outputs go to a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.parquet.filterPushdown": "true",
}


def build(
    app_name: str = "recforge",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    **extra: str,
) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``checkpoint_dir`` must be a folder every executor can reach (a distributed file system on
    a cluster); without it the cluster's ``spark.checkpoint.dir`` is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
