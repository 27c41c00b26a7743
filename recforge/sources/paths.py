"""Where jobs write their outputs when the caller gives no path.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``; without it,
under the SQL warehouse folder. Each run takes a fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def if_found(read: Callable[[], DataFrame], *also: str) -> DataFrame | None:
    """``read()``, or None if its path does not exist. Any other failure is raised, except those whose
    conditions ``also`` lists."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", *also):
            return None
        raise


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/recforge/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints (``DataFrame.checkpoint``) at the shared root if none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/recforge/rdd-checkpoints")
