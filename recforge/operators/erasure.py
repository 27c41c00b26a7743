"""Erasing all stored data of given users, with a receipt for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.operators.sizing import maybe_broadcast

# Where each table names users: the columns, and the count that its erased rows have in the receipt.
NAMED_IN = {
    "rating_lines": (["line"], "n_export"),
    "history_lines": (["line"], "n_history"),
    "rating_messages": (["msg_value", "msg_key"], "n_messages"),
    "user_vectors": (["user_id"], "n_vectors"),
}


def named_user(text: Column) -> Column:
    """The first run of digits in a text as a number, negative behind a minus sign; null if there is none
    or it is too large for an id. Lines that don't parse as ratings name their user all the same."""
    return F.regexp_extract(text, "-?[0-9]+", 0).try_cast("bigint")


def erase(users: DataFrame, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` without the rows of ``users`` (``user_id``), all others unchanged.

    ``stored`` maps the names of ``NAMED_IN`` to their tables. Returns one row for each distinct user:
    ``user_id, n_export, n_history, n_messages, had_vector``. A message that names two of them counts for both.
    """
    ids = users.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("bigint").alias("named")).distinct()
    ids = maybe_broadcast(ids, 24)
    erased = []
    for name, table in stored.items():
        columns, count = NAMED_IN[name]
        who = [named_user(F.col(c).cast("string")) for c in columns]
        kept = table
        for user in who:
            kept = kept.withColumn("named", user).join(ids, "named", "left_anti").drop("named")
        kept.select(*table.columns).write.parquet(f"{out_dir}/{name}")
        found = table.select(F.explode(F.array_distinct(F.array(*who))).alias("named")).join(ids, "named", "left_semi")
        erased.append(found.groupBy("named").agg(F.count("*").alias("n")).select("named", F.lit(count).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, erased)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)
    return ids.join(counts, "named", "left").groupBy(F.col("named").cast("int").alias("user_id")).agg(
        *[of(count) for _, count in NAMED_IN.values()]
    ).select("user_id", "n_export", "n_history", "n_messages", (F.col("n_vectors") > 0).alias("had_vector"))
