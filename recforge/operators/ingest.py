"""Ingest jobs: raw lines to typed rating rows plus a quarantine of rejected lines.

Each parser is a chain of projections fused into one code-generated stage, so it streams
through any amount of text at scan speed and serves batch and streaming DataFrames alike. (A
small batch input stored as a single row group is first spread over the cores; large inputs
are parsed where they are scanned.) ``on_error="fail"`` stops the job at the
first rejected line it meets, as a strict loader would; ``"quarantine"`` keeps going and returns
rejects separately.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recforge.functions import parsing
from recforge.operators.sizing import deal
from recforge.sources.text import read_export_folder

RATING_COLS = ["user_id", "item_id", "rating", "ts"]


class Parsed(NamedTuple):
    """Accepted rows and rejected rows of one parse, and ``lines``, both together as parsed."""

    accepted: DataFrame
    rejected: DataFrame
    lines: DataFrame


def _parse(df: DataFrame, line_col: str, dialect: str, on_error: str) -> DataFrame:
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parsing.parse(df, line_col, dialect)
    if on_error == "fail":
        message = F.concat(
            F.lit("rejected rating line ("),
            F.col("reason"),
            F.lit("): "),
            F.coalesce(F.substring(F.col(line_col), 1, 200), F.lit("<null>")),
        )
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason")).otherwise(F.raise_error(message)))
    return parsed


def _split(parsed: DataFrame, line_col: str, keep: list[str]) -> Parsed:
    accepted = parsed.where(F.col("reason").isNull()).select(*keep, *RATING_COLS)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")
    return Parsed(accepted, rejected, parsed)


def parse_export_strict(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Strict ``::`` parse of ``line_no, line`` rows into ``line_no, user_id, item_id, rating, ts``."""
    return _split(_parse(lines, "line", "strict", on_error), "line", ["line_no"])


def parse_export_lenient(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Lenient ``::`` parse of ``line_no, line`` rows; ``ts`` is null when absent or malformed."""
    return _split(_parse(lines, "line", "export", on_error), "line", ["line_no"])


def parse_history(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Comma parse of behaviour-log rows ``log_file, line``; exact repeats stay repeated."""
    return _split(_parse(lines, "line", "comma", on_error), "line", ["log_file"])


def parse_messages(messages: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Comma parse of topic payloads; the key is ignored and retried messages each give a row.

    Accepted: ``topic_partition, msg_offset, user_id, item_id, rating, ts, msg_time``.
    Rejected: ``topic_partition, msg_offset, msg_value, reason``.
    """
    parsed = _parse(messages, "msg_value", "comma", on_error)
    accepted = parsed.where(F.col("reason").isNull()).select(
        "topic_partition", "msg_offset", *RATING_COLS, "msg_time"
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("topic_partition", "msg_offset", "msg_value", "reason")
    return Parsed(accepted, rejected, parsed)


def import_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a folder of ``::`` exports under the strict format, with where it stands.

    ``file, pos, line, accepted, user_id, item_id, rating, ts, reason``; the fields are null if the line
    isn't accepted, and ``reason`` says why.
    """
    parsed = parsing.parse(read_export_folder(spark, path), "line", "strict")
    return parsed.select("file", "pos", "line", F.col("reason").isNull().alias("accepted"), *RATING_COLS, "reason")


def as_ratings(df: DataFrame, user: str, item: str, rating: str, ts: str | None = None) -> DataFrame:
    """Typed rating table from any frame: ``user_id INT, item_id INT, rating DOUBLE, ts BIGINT``.

    Ids outside 32-bit range and null ids or ratings become rejected rows rather than wrapped
    values: such rows are left out, since an ALS fit cannot take them.
    """
    u = F.col(user).try_cast("int")
    i = F.col(item).try_cast("int")
    r = F.col(rating).try_cast("double")
    t = F.col(ts).try_cast("bigint") if ts else F.lit(None).cast("bigint")
    typed = df.select(u.alias("user_id"), i.alias("item_id"), r.alias("rating"), t.alias("ts"))
    return typed.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))


def ratings_only(df: DataFrame, *extra: str) -> DataFrame:
    """Project any parsed frame to the rating columns (plus ``extra``)."""
    return df.select(*extra, *RATING_COLS)


def validate_export(lines: DataFrame) -> DataFrame:
    """One-row verdict of the strict format over a whole export.

    ``n_lines, n_accepted, n_rejected, first_rejected_line_no, verdict`` ('pass' or 'fail').
    """
    rejected = F.col("reason").isNotNull()
    return parsing.parse(lines, "line", "strict").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~rejected).alias("n_accepted"),
        F.count_if(rejected).alias("n_rejected"),
        F.min(F.when(rejected, F.col("line_no"))).alias("first_rejected_line_no"),
    ).withColumn("verdict", F.when(F.col("n_rejected") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def quality_report(parses: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per source and parser: rows read, accepted, rejected, distinct users, items and pairs,
    and accepted rows without a timestamp.

    ``parses`` holds ``(source, input rows, accepted rows)``. Distinct counts run in two stages
    (first per source and id, then per source), so a heavy user or item is combined map-side and
    never lands in one task with all of its rows.
    """
    from functools import reduce

    totals = reduce(DataFrame.unionByName, [t.select(F.lit(s).alias("source")) for s, t, _ in parses])
    accepted = reduce(
        DataFrame.unionByName,
        [a.select(F.lit(s).alias("source"), "user_id", "item_id", "ts") for s, _, a in parses],
    )
    rows = totals.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    # One shuffle of accepted rows, reduced to one row per (source, user, item): map-side, unless there are very many.
    pairs = deal(accepted, totals.count(), "source", "user_id", "item_id").groupBy("source", "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ts").isNull()).alias("_null_ts")
    )
    acc = pairs.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("n_accepted"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum("_null_ts").cast("bigint").alias("n_null_ts"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    out = rows.join(acc, "source", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source",
        "n_rows",
        F.coalesce("n_accepted", zero).alias("n_accepted"),
        (F.col("n_rows") - F.coalesce("n_accepted", zero)).alias("n_rejected"),
        F.coalesce("n_users", zero).alias("n_users"),
        F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("n_pairs", zero).alias("n_pairs"),
        F.coalesce("n_null_ts", zero).alias("n_null_ts"),
    )
