"""Scoring rating rows with factor tables and measuring the error.

A prediction is the dot product of the user's and the item's vectors (double precision, no
clamping). Factor tables are ``id, features``. Joins are plain equi-joins: Catalyst broadcasts a
factor table after counting it against a broadcast budget (a catalogue of items usually fits, so
the ratings are never shuffled by item); a side beyond the budget is joined by shuffling both
sides, where adaptive execution splits skewed keys such as a very active account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.functions.vectors import dot, usable
from recforge.operators.sizing import factor_row_bytes, maybe_broadcast


def _sides(users: DataFrame, items: DataFrame, rank: int):
    """Factor tables keyed for the join; each is broadcast when its checked size fits."""
    row = factor_row_bytes(rank)
    u = maybe_broadcast(users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf")), row)
    i = maybe_broadcast(items.select(F.col("id").alias("item_id"), F.col("features").alias("_if")), row)
    return u, i


def score_pairs(rows: DataFrame, users: DataFrame, items: DataFrame, cold: str = "nan", rank: int = 10) -> DataFrame:
    """Add ``prediction`` to every row of ``rows`` (which holds ``user_id`` and ``item_id``).

    ``cold="nan"`` keeps rows whose user or item has no vector, with NaN; ``cold="drop"`` drops
    them. A prediction is null when both vectors exist but differ in length or hold a null.
    """
    u, i = _sides(users, items, rank)
    if cold == "drop":
        joined = rows.join(u, "user_id").join(i, "item_id")
        pred = dot(F.col("_uf"), F.col("_if"), rank)
    elif cold == "nan":
        joined = rows.join(u, "user_id", "left").join(i, "item_id", "left")
        pred = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan"))).otherwise(
            dot(F.col("_uf"), F.col("_if"), rank)
        )
    else:
        raise ValueError("cold must be 'nan' or 'drop'")
    return joined.select(*rows.columns, pred.alias("prediction"))


def score_as_served(ratings: DataFrame, publications: DataFrame, users: DataFrame, items: DataFrame, rank: int = 10) -> DataFrame:
    """Add ``version``, the model that was live at each rating's ``msg_time``, and its ``prediction``.

    Live is the last of ``publications`` (``version, attempt, published_at``) at or before that time; of
    several at one time, the highest version. ``users`` and ``items`` hold the vectors of all of them
    (``attempt, id, features``). ``version`` is null before the first publication. ``prediction`` is null
    if that model lacks the user or the item, or was removed; no other model steps in. Vectors that hold
    nulls or are not of length ``rank`` count as absent.
    """
    from pyspark.ml.feature import Bucketizer

    # One row for each published model. Times are the limits of buckets, which Spark finds by binary search.
    known = publications.select(F.unix_micros("published_at").alias("at"), "version", "attempt").orderBy("at", "version", "attempt").collect()
    live = {float(r["at"]): (r["version"], r["attempt"]) for r in known}
    if not live:
        return ratings.select("*", F.lit(None).cast("bigint").alias("version"), F.lit(None).cast("double").alias("prediction"))
    periods = ratings.sparkSession.createDataFrame(
        [(float(n), *v) for n, v in enumerate(live.values(), 1)], "_period double, version bigint, _attempt string"
    )
    limits = Bucketizer(splits=[float("-inf"), *live, float("inf")], inputCol="_at", outputCol="_period")
    rows = limits.transform(ratings.withColumn("_at", F.unix_micros("msg_time").cast("double"))).join(F.broadcast(periods), "_period", "left")
    for side, key, name in ((users, "user_id", "_uf"), (items, "item_id", "_if")):
        vectors = side.where(usable(F.col("features"), rank)).select(
            F.col("attempt").alias("_attempt"), F.col("id").alias(key), F.col("features").alias(name)
        )
        rows = rows.join(maybe_broadcast(vectors, factor_row_bytes(2 * rank) + 48), ["_attempt", key], "left")
    return rows.select(*[rows[c] for c in ratings.columns], "version", dot(F.col("_uf"), F.col("_if"), rank).alias("prediction"))


def _is_scored():
    c = F.col("prediction")
    return c.isNotNull() & ~F.isnan(c)


def error_metrics(scored: DataFrame) -> DataFrame:
    """One row: ``n_scored, n_cold, mse, rmse, mae, max_abs_error`` over rows with a prediction.

    Each row counts once; rows whose prediction is NaN or null are cold and left out.
    """
    ok = _is_scored()
    err = F.when(ok, F.col("rating") - F.col("prediction"))
    return scored.agg(
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_cold"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.max(F.abs(err)).alias("max_abs_error"),
    ).select("n_scored", "n_cold", "mse", F.sqrt("mse").alias("rmse"), "mae", "max_abs_error")


def error_by_user(scored: DataFrame) -> DataFrame:
    """Per user with at least one scored row: ``n_scored, mse, rmse, mae, max_abs_error``."""
    err = F.col("rating") - F.col("prediction")
    return (
        scored.where(_is_scored())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.avg(err * err).alias("mse"),
            F.avg(F.abs(err)).alias("mae"),
            F.max(F.abs(err)).alias("max_abs_error"),
        )
        .select("user_id", "n_scored", "mse", F.sqrt("mse").alias("rmse"), "mae", "max_abs_error")
    )


def holdout_error(test_rows: DataFrame, users: DataFrame, items: DataFrame, rank: int = 10) -> DataFrame:
    """RMSE over test rows with a prediction, and how many test rows were cold."""
    scored = score_pairs(test_rows, users, items, "nan", rank)
    ok = _is_scored()
    err = F.when(ok, F.col("rating") - F.col("prediction"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_cold"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def actual_vs_predicted(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Plain inner join of actual ratings and predictions on (user, item).

    A pair with n rating rows and n predictions gives n x n rows, as a keyed join of the two
    does; metrics should use :func:`error_metrics` on scored rows instead.
    """
    a = ratings.select("user_id", "item_id", "rating")
    p = predictions.select("user_id", "item_id", "prediction")
    return a.join(p, ["user_id", "item_id"]).select("user_id", "item_id", "rating", "prediction")


def mean_predictor(ratings: DataFrame) -> DataFrame:
    """Error of always predicting the mean rating: ``n_ratings, mean_rating, mse, rmse``."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.var_pop("rating").alias("mse"),
    ).select("n_ratings", "mean_rating", "mse", F.sqrt("mse").alias("rmse"))
