"""The 'popular today' list of the live topic: retried messages count once, late ratings don't count.

Whether a message is a retry depends only on the messages around it in time. So each batch looks at the
stored messages near its own and writes what it changes in the sums: new ratings, and ratings taken back
because a message that arrived late turned them into retries. The lists are the totals of these changes,
whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recforge.functions import parsing
from recforge.streaming.jobs import start
from recforge.streaming.store import StreamStore, read_batches, write_batch

SEEN = "topic_partition int, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp, item_id int, rating double, ts bigint"
CHANGES = "outcome string, day date, item_id int, score double, n_ratings bigint"
DAY = 24 * 3600


def _outcome(previous: Column, retry_seconds: int, late_seconds: int) -> Column:
    """What becomes of a rating whose last equal message came at ``previous`` (seconds, null if none)."""
    age = F.col("at") - F.col("ts")
    return (
        F.when(F.col("at") - previous <= retry_seconds, "retry").when(F.col("ts").isNull() | (age < 0), "undated")
        .when(age > late_seconds, "late").otherwise("counted")
    )


def rating_changes(new: DataFrame, stored: DataFrame, retry_seconds: int = 60, late_seconds: int = 2 * DAY) -> DataFrame:
    """What ``new`` messages change in the sums over ``stored`` ones: ``outcome, day, item_id, score, n_ratings``.

    A message is a retry if its topic partition holds one with equal key and value at most
    ``retry_seconds`` before it; a second copy of a stored message is one too. ``late`` ratings arrive more
    than ``late_seconds`` after their time, ``undated`` ones have no time or one to come. Only ``counted``
    rows have a day (UTC) and an item.
    """
    at = F.unix_micros("msg_time") / 1_000_000
    rows = new.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False))).withColumn("at", at)
    # Each message also stands in the next slot of time, as the past of the messages there: a message that is
    # repeated for hours is then spread over many groups.
    slot = F.floor(F.col("at") / max(retry_seconds, 1))
    rows = rows.withColumn("own", slot).withColumn("slot", F.explode(F.array("own", F.col("own") + 1)))
    order = Window.partitionBy("topic_partition", "msg_key", "msg_value", "slot").orderBy("at", "msg_offset", "is_new")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*", F.lag("at").over(order).alias("previous"),
        F.last(F.when(~F.col("is_new"), F.col("at")), ignorenulls=True).over(earlier).alias("previous_stored"),
    ).where(F.col("slot") == F.col("own"))
    now = _outcome(F.col("previous"), retry_seconds, late_seconds)
    before = F.when(~F.col("is_new"), _outcome(F.col("previous_stored"), retry_seconds, late_seconds))
    rows = rows.withColumn("now", now).withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("now").alias("outcome"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("outcome"), F.lit(-1).alias("sign")))
    counted = F.col("outcome") == "counted"
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / DAY).cast("int"))
    return rows.select("item_id", "rating", "ts", F.inline(sides)).where("outcome is not null").groupBy(
        "outcome", F.when(counted, day).alias("day"), F.when(counted, F.col("item_id")).alias("item_id")
    ).agg(F.sum(F.col("sign") * F.col("rating")).alias("score"), F.sum("sign").alias("n_ratings"))


def track_trending(
    messages: DataFrame, store: StreamStore, checkpoint: str, retry_seconds: int = 60, late_seconds: int = 2 * DAY,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Keep the sums behind :func:`trending_items` up to date with every micro-batch of ``messages``.

    The limits are those of :func:`rating_changes`. A batch that runs again replaces what it wrote.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parsing.parse(batch, "msg_value", "comma").where("reason is null")
        write_batch(parsed.select(*[c.split()[0] for c in SEEN.split(", ")]), store, store.stream, batch_id)
        new = spark.read.schema(SEEN).parquet(store.batch_dir(store.stream, batch_id))
        first, last = new.agg(F.min(F.unix_micros("msg_time")), F.max(F.unix_micros("msg_time"))).first()
        reach = retry_seconds * 1_000_000
        start_of, end_of = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in ((first or 0) - reach, (last or 0) + reach))
        # Files hold the messages of one batch, so their statistics rule out all but the recent ones.
        near = read_batches(spark, store.stream, SEEN, upto=batch_id - 1).drop("batch_id").where(
            F.col("msg_time").between(start_of, end_of)
        )
        write_batch(rating_changes(new, near, retry_seconds, late_seconds), store, store.changes, batch_id)

    return start(messages, handle, checkpoint, trigger or {"processingTime": "6 seconds"}, name)


def trending_items(store: StreamStore, spark: SparkSession, n: int = 10) -> DataFrame:
    """The ``n`` items with the largest sum of ratings on each day: ``day, rank, item_id, score, n_ratings``."""
    sums = read_batches(spark, store.changes, CHANGES).where("outcome = 'counted'").groupBy("day", "item_id").agg(
        F.sum("score").alias("score"), F.sum("n_ratings").alias("n_ratings")
    )
    best = Window.partitionBy("day").orderBy(F.desc("score"), "item_id")
    ranked = sums.where("n_ratings > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "item_id", "score", "n_ratings")


def left_out(store: StreamStore, spark: SparkSession) -> DataFrame:
    """How many ratings count and how many don't: ``outcome`` (counted, retry, late, undated), ``n_ratings``."""
    return read_batches(spark, store.changes, CHANGES).groupBy("outcome").agg(F.sum("n_ratings").alias("n_ratings"))
