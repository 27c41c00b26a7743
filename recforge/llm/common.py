"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recforge.sources.paths import new_run_dir

# Stands for a null id where ids are compared; it sorts before every other id.
NO_ID = -(2**63)


def id_or_lowest(column: str) -> Column:
    """The id as BIGINT, a null id as the lowest one."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def null_if_no_id(column: str) -> Column:
    return F.when(F.col(column) != F.lit(NO_ID), F.col(column))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared output folder and read it back.

    Cuts the lineage: a lost executor costs later steps only their own work, and several readers
    see the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def groups_for(spark: SparkSession, amount: int, per_group: int) -> int:
    """How many groups hold ``amount`` at ``per_group`` each: at least two per shuffle partition,
    so that hashing them over the partitions stays even."""
    return max(2 * shuffle_partitions(spark), -(-amount // per_group), 1)
