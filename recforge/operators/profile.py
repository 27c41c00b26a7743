"""Profiles of rating tables: volumes, spread, activity, popularity, repeats and coverage.

Distinct counts are computed in two stages (deduplicate per key and id, then count per key).
Each stage combines map-side, so an account or item that holds a large share of all rows is
reduced to one row per task before any shuffle and never overloads a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.functions import parsing
from recforge.operators.sizing import deal, maybe_broadcast


def ratings_profile(unified: DataFrame, rows: int = 0) -> DataFrame:
    """Per source: rows, distinct users, items and pairs, repeated pairs and rating spread.

    One scan: rows are first reduced to one row per (source, user, item) holding the count,
    sum, sum of squares, min and max of its ratings (combined map-side); every figure is then
    derived from those pair rows, which Spark shuffles once and reuses for the distinct ids. Told about
    how many ``rows`` there are, it takes as many tasks as they need.
    """
    pairs = deal(unified, rows, "source", "user_id", "item_id").groupBy("source", "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("rating").alias("_s"),
        F.sum(F.col("rating") * F.col("rating")).alias("_s2"),
        F.min("rating").alias("_min"),
        F.max("rating").alias("_max"),
    )
    n = F.sum("_n")
    mean = F.sum("_s") / n
    # Several distinct counts in one aggregate: Spark expands each pair row once per distinct
    # column and aggregates partially before shuffling, all in one pipeline over one scan.
    return pairs.groupBy("source").agg(
        n.cast("bigint").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("_n") >= 2).alias("n_repeated_pairs"),
        F.min("_min").alias("rating_min"),
        F.max("_max").alias("rating_max"),
        mean.alias("rating_mean"),
        F.greatest(F.lit(0.0), F.sum("_s2") / n - mean * mean).alias("rating_var"),
    )


def rating_value_counts(unified: DataFrame) -> DataFrame:
    """Rows per (source, rating value); values compare as numbers."""
    return unified.groupBy("source", "rating").agg(F.count(F.lit(1)).alias("n_rows"))


def ratings_per_user(unified: DataFrame) -> DataFrame:
    """Per user: rows, distinct items and the time range of rows with a timestamp."""
    per_pair = unified.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_min"), F.max("ts").alias("_max")
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_items"),
        F.min("_min").alias("first_ts"),
        F.max("_max").alias("last_ts"),
    )


def ratings_per_item(unified: DataFrame) -> DataFrame:
    """Per item: rows, distinct users and the mean rating over rows."""
    per_pair = unified.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")
    )
    return per_pair.groupBy("item_id").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
    )


def repeated_pairs(unified: DataFrame) -> DataFrame:
    """(user, item) pairs with two or more rows: row count, distinct sources, rating range."""
    per_source = unified.groupBy("user_id", "item_id", "source").agg(
        F.count(F.lit(1)).alias("_n"), F.min("rating").alias("_min"), F.max("rating").alias("_max")
    )
    return (
        per_source.groupBy("user_id", "item_id")
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("int").alias("n_sources"),
            F.min("_min").alias("min_rating"),
            F.max("_max").alias("max_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def approx_distinct_counts(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct users, items and pairs per source, in one pass."""
    return unified.groupBy("source").agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).alias("n_pairs"),
    )


def cold_start_report(unified: DataFrame, user_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Per source: rows and distinct ids that have no published vector.

    ``user_ids`` / ``item_ids`` hold the ids with a vector (column ``id``). Rows are first reduced
    to distinct (source, user, item) with a count, so the joins see each pair once.
    """
    pairs = unified.groupBy("source", "user_id", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    known_u = maybe_broadcast(user_ids.select(F.col("id").alias("user_id"), F.lit(True).alias("_ku")).distinct(), 24)
    known_i = maybe_broadcast(item_ids.select(F.col("id").alias("item_id"), F.lit(True).alias("_ki")).distinct(), 24)
    flagged = pairs.join(known_u, "user_id", "left").join(known_i, "item_id", "left")
    cu, ci = F.col("_ku").isNull(), F.col("_ki").isNull()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    return flagged.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        rows_where(cu).alias("n_cold_user"),
        rows_where(ci).alias("n_cold_item"),
        rows_where(cu | ci).alias("n_cold_any"),
        F.count_distinct(F.when(cu, F.col("user_id"))).alias("n_users_cold"),
        F.count_distinct(F.when(ci, F.col("item_id"))).alias("n_items_cold"),
    )


def audience_coverage(audience: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Per list: entries, guest entries, distinct users and how many of them the model knows."""
    known = user_ids.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    flagged = audience.select("list_name", "user_id").join(known, "user_id", "left")
    n_users = F.count_distinct("user_id")
    n_known = F.count_distinct(F.when(F.col("_known").isNotNull(), F.col("user_id")))
    return flagged.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("user_id").isNull()).alias("n_null"),
        n_users.alias("n_users"),
        n_known.alias("n_known"),
        (n_users - n_known).alias("n_unknown"),
    )


def history_file_report(lines: DataFrame) -> DataFrame:
    """Per log file: lines, accepted, rejected, blank and repeated lines, and the ts range.

    Equal lines of a file parse alike, so lines are grouped per (file, line) first and parsed
    once per distinct line.
    """
    distinct_lines = lines.groupBy("log_file", "line").agg(F.count(F.lit(1)).alias("_n"))
    parsed = parsing.parse(distinct_lines, "line", "comma").select(
        "log_file", "_n",
        F.col("reason").isNull().alias("_ok"),
        (F.coalesce(parsing.trim_control(F.col("line")), F.lit("")) == "").alias("_blank"),
        F.col("ts").alias("_ts"),
    )
    return parsed.groupBy("log_file").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_accepted"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("_blank"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_blank"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("n_repeated"),
        F.min(F.when(F.col("_ok"), F.col("_ts"))).alias("first_ts"),
        F.max(F.when(F.col("_ok"), F.col("_ts"))).alias("last_ts"),
    )


def training_counts(history_raw: DataFrame, history: DataFrame, new: DataFrame) -> DataFrame:
    """Raw history lines, parsed history, new ratings and the merged total, in one row."""
    counts = [
        history_raw.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("n_history_lines")),
        history.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("n_history")),
        new.agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("n_new")),
    ]
    stacked = counts[0].unionByName(counts[1]).unionByName(counts[2])
    wide = stacked.groupBy().pivot("k", ["n_history_lines", "n_history", "n_new"]).agg(F.first("n"))
    return wide.select(
        "n_history_lines", "n_history", "n_new", (F.col("n_history") + F.col("n_new")).alias("n_merged")
    )
