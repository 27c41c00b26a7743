"""Preparing rating tables for training: split, merge, combine sources, derive ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.functions.hashing import md5_bucket
from recforge.schema import INT32_MAX, INT32_MIN


def split_train_test(ratings: DataFrame, seed: int = 42, train_percent: int = 80, method: str = "hash") -> DataFrame:
    """Add ``is_train``: a row is train when md5('seed:user:item') mod 100 < ``train_percent``.

    The decision depends only on the pair, so every row of a (user, item) pair falls on the same
    side and the split does not change with partitioning or re-execution. ``method="random"``
    draws each row independently instead (seeded, but it changes with the partitioning and can
    put two rows of one pair on different sides).
    """
    if method == "random":
        return ratings.withColumn("is_train", F.rand(seed) < train_percent / 100.0)
    if method != "hash":
        raise ValueError("method must be 'hash' or 'random'")
    bucket = md5_bucket(F.lit(str(seed)), F.col("user_id"), F.col("item_id"))
    return ratings.withColumn("is_train", bucket < train_percent)


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Each (user, item)'s newest row by ``ts``, then ``line_no``: ``user_id, item_id, rating, ts, line_no``.

    A maximum over structs, so repeated pairs combine before the shuffle.
    """
    newest = F.max(F.struct("ts", "line_no", "rating")).alias("r")
    return ratings.groupBy("user_id", "item_id").agg(newest).select("user_id", "item_id", "r.rating", "r.ts", "r.line_no")


def merge_bag(history: DataFrame, batch: DataFrame, history_tag: str = "history", batch_tag: str = "new") -> DataFrame:
    """Bag union of stored history and newly arrived ratings; nothing is de-duplicated."""
    cols = ["user_id", "item_id", "rating", "ts"]
    return history.select(F.lit(history_tag).alias("origin"), *cols).unionByName(
        batch.select(F.lit(batch_tag).alias("origin"), *cols)
    )


def unify(sources: dict[str, DataFrame]) -> DataFrame:
    """One typed rating table tagged by ``source``; every accepted row of every source stays."""
    out = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), "user_id", "item_id", "rating", "ts")
        out = part if out is None else out.unionByName(part)
    return out


def _in_int32(c):
    return c.between(INT32_MIN, INT32_MAX)


def _wall_seconds(c):
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp read as wall-clock time (no zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, c.cast("timestamp_ntz")).cast("bigint")


def ratings_from_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers rate parts by quantity: ``ceil(l_quantity / 10)``, not clamped.

    One row per lineitem row with a matching order; rows with a null or out-of-range id or a null
    rating are left out. ``ts`` is the order date in epoch seconds.
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity").where(
        F.col("l_partkey").isNotNull() & _in_int32(F.col("l_partkey")) & F.col("l_quantity").isNotNull()
    )
    od = orders.select("o_orderkey", "o_custkey", "o_orderdate").where(
        F.col("o_custkey").isNotNull() & _in_int32(F.col("o_custkey"))
    )
    joined = li.join(od, li.l_orderkey == od.o_orderkey)
    return joined.select(
        F.col("o_custkey").cast("int").alias("user_id"),
        F.col("l_partkey").cast("int").alias("item_id"),
        F.ceil(F.col("l_quantity") / 10).cast("double").alias("rating"),
        _wall_seconds(F.col("o_orderdate")).alias("ts"),
    )


# Rating given by each behaviour event type.
EVENT_RATINGS = {"purchase": 5.0, "signup": 4.0, "click": 3.0, "view": 2.0, "error": 1.0}


def ratings_from_events(events: DataFrame) -> DataFrame:
    """Behaviour events as ratings: the type sets the rating, the item is JSON key ``k`` of props.

    Rows with another type, unreadable props, a missing or non-integer ``k``, a null user or ids
    outside 32-bit range are left out.
    """
    k = F.get_json_object(F.col("props"), "$.k")
    rating = None
    for name, value in EVENT_RATINGS.items():
        rating = (F.when if rating is None else rating.when)(F.col("event_type") == name, F.lit(value))
    item = F.when(k.rlike(r"^-?[0-9]+\z"), k.try_cast("int"))
    out = events.select(
        F.col("user_id").alias("_user"),
        item.alias("item_id"),
        rating.alias("rating"),
        _wall_seconds(F.col("ts")).alias("ts"),
    )
    return out.where(
        F.col("_user").isNotNull() & _in_int32(F.col("_user")) & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    ).select(F.col("_user").cast("int").alias("user_id"), "item_id", "rating", "ts")
