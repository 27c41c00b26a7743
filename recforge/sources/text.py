"""Plain-text rating files and log directories.

A line's position is exact however its file is divided for reading: lines of one split come in order, so
the number of lines in the splits before it is all that is missing. These counts are one row a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: ``file STRING, pos BIGINT, line_no BIGINT, line STRING``.

    A line ends at a line feed, a carriage return or both together. ``pos`` is its position in its file,
    ``line_no`` that in the whole export, files in order of their paths; both count from 1.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "block").agg(F.min("n").alias("first"), F.count("*").alias("lines"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("in_export"),
        F.coalesce(F.sum("lines").over(earlier.partitionBy("file").orderBy("block")), F.lit(0)).alias("in_file"),
    )
    place = F.col("n") - F.col("first") + 1
    return lines.join(F.broadcast(starts), ["file", "block"]).select(  # a row for each split: 100 bytes for 128 MB
        "file", (place + F.col("in_file")).alias("pos"), (place + F.col("in_export")).alias("line_no"), "line"
    )


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text export, one file or a folder, as ``line_no BIGINT, line STRING`` in file order."""
    return read_export_folder(spark, path).select("line_no", "line")


def read_log_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a log directory as ``log_file STRING, line STRING``.

    The directory is listed again on every call, so files added since the last run are read.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.input_file_name().alias("log_file"), F.col("value").alias("line"))
    )
