"""Named Parquet tables under a base folder, read with their stored (declared) schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recforge.operators.sizing import spread


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Declared schemas of the input tables; files are read with these, never with inferred ones.
SCHEMAS = {
    "rating_lines": "line_no bigint, line string",
    "history_lines": "log_file string, line string",
    "rating_messages": "topic_partition int, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp",
    "user_vectors": "user_id bigint, features array<float>",
    "item_vectors": "item_id bigint, features array<float>",
    "audience": "list_name string, user_id int, added_at timestamp",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` (with its declared schema if any)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(base, name))


def rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ``::`` ratings export: ``line_no BIGINT, line STRING``."""
    return spread(read_table(spark, base, "rating_lines")).select("line_no", "line")


def history_lines(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour-log directory as landed lines: ``log_file STRING, line STRING``."""
    return spread(read_table(spark, base, "history_lines")).select("log_file", "line")


def rating_messages(spark: SparkSession, base: str) -> DataFrame:
    """The rating topic as landed: partition, offset, key, value and broker time."""
    return spread(read_table(spark, base, "rating_messages")).select(
        "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_time"
    )


def user_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Published user factors as ``id INT, features ARRAY<FLOAT>``."""
    df = read_table(spark, base, "user_vectors")
    return df.select(df.user_id.cast("int").alias("id"), df.features.cast("array<float>").alias("features")).where(
        df.user_id.between(-(2**31), 2**31 - 1)
    )


def item_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Published item factors as ``id INT, features ARRAY<FLOAT>``."""
    df = read_table(spark, base, "item_vectors")
    return df.select(df.item_id.cast("int").alias("id"), df.features.cast("array<float>").alias("features")).where(
        df.item_id.between(-(2**31), 2**31 - 1)
    )


def audience(spark: SparkSession, base: str) -> DataFrame:
    """Recommendation lists: ``list_name, user_id (null for guests), added_at``."""
    return read_table(spark, base, "audience").select("list_name", "user_id", "added_at")
