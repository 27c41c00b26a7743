"""Recommendation lists of unseen items, also for users that the model doesn't know, and their quality.

A bestseller list is a recommendation too: with the item's number of ratings as its only factor, the
same top-N search ranks it and leaves out what each user has seen.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.functions.vectors import dot, usable
from recforge.operators import foldin, topk
from recforge.operators.sizing import factor_row_bytes, maybe_broadcast
from recforge.sources.paths import ensure_checkpoint_dir


def bestsellers(user_ids: DataFrame, ratings: DataFrame, seen: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with the most rows in ``ratings``, for each ``id`` without those it has in ``seen``:
    ``user_id, rank, item_id, score``."""
    one = user_ids.select("id", F.array(F.lit(1.0)).alias("features"))
    sold = ratings.groupBy(F.col("item_id").alias("id")).agg(F.array(F.count("*").cast("double")).alias("features"))
    return topk.recommend_unseen(one, sold.checkpoint(), seen, n, rank=1)


def serve_lists(lists: DataFrame, ratings: DataFrame, users: DataFrame, items: DataFrame, n: int = 10, rank: int = 10,
                reg: float = 0.01) -> DataFrame:
    """``n`` unseen items for every user on every list: ``list_name, user_id, rank, item_id, score, basis``.

    Users with a vector get the model's items (basis ``model``). Others are folded in from their ratings
    (``fold_in``); who has rated no item of the model gets bestsellers (``bestseller``).
    """
    ensure_checkpoint_dir(lists.sparkSession)
    members = lists.where(F.col("user_id").isNotNull()).select("list_name", "user_id").distinct()
    listed = members.select("user_id").distinct().checkpoint()
    ratings = ratings.select("user_id", "item_id", "rating").persist()
    own = ratings.join(listed, "user_id", "left_semi")
    known = users.where(usable(F.col("features"), rank)).join(listed.select(F.col("user_id").alias("id")), "id", "left_semi").select(
        "id", F.col("features").cast("array<double>").alias("features"), F.lit("model").alias("basis")
    )
    new = own.join(known.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    folded = foldin.fold_in(new, items, "user", rank, reg).select(F.col("user_id").alias("id"), "features", F.lit("fold_in").alias("basis"))
    vectors = known.unionByName(folded).checkpoint()
    others = listed.select(F.col("user_id").alias("id")).join(vectors.select("id"), "id", "left_anti").checkpoint()
    found = topk.recommend_unseen(vectors, items, own, n, rank).join(vectors.select(F.col("id").alias("user_id"), "basis"), "user_id")
    found = found.unionByName(bestsellers(others, ratings, own, n).withColumn("basis", F.lit("bestseller"))).checkpoint()
    ratings.unpersist()
    return members.join(found, "user_id").select("list_name", "user_id", "rank", "item_id", "score", "basis")


def explain_lists(user_ids: DataFrame, ratings: DataFrame, items: DataFrame, n: int = 10, rank: int = 10, reg: float = 0.01) -> DataFrame:
    """``n`` unseen items for each ``user_id``, each with the rated item that speaks for it most:
    ``user_id, rank, item_id, score, reason_item_id, reason_share``.

    Users are folded in from ``ratings``, so a score is a sum over their ratings: a rating r of an item with
    vector y adds r (w . y) to the score of the item with vector z, where w solves the user's normal equation
    for z. ``reason_share`` is what all ratings of the reason add; of equal ones the smallest id is named.
    Users who have rated no item with a vector get no rows.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    listed = user_ids.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    # Used twice; the ratings of all other users are read only for this.
    rows = ratings.join(listed, "user_id", "left_semi").select("user_id", "item_id", "rating").checkpoint()
    own = rows.groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating")).checkpoint()
    items = items.where(usable(F.col("features"), rank)).select("id", F.col("features").cast("array<double>").alias("features"))
    sums = foldin.normal_equation_sums(rows, items, "user_id", "item_id", rank).checkpoint()
    vectors = foldin.solve_sums(sums, "user_id", rank, reg).withColumnRenamed("user_id", "id").checkpoint()
    found = topk.recommend_unseen(vectors, items, own, n, rank).withColumnRenamed("rank", "place").checkpoint()
    vector_of = maybe_broadcast(items.withColumnRenamed("id", "item_id"), factor_row_bytes(2 * rank))
    wanted = found.join(vector_of, "item_id").join(sums.drop(*[f"b_{p}" for p in range(rank)]), "user_id")
    wanted = wanted.withColumns({f"b_{p}": F.col("features")[p] for p in range(rank)})
    weights = foldin.solve_sums(wanted, "user_id", rank, reg, also=("place",)).withColumnRenamed("features", "w")
    rated = own.join(vector_of, "item_id")
    share = F.struct((F.col("rating") * dot(F.col("w"), F.col("features"), rank)).alias("share"), (-F.col("item_id").cast("bigint")).alias("item"))
    # Only the shares are sorted, without the vectors they come from.
    shares = rated.join(weights, "user_id").select("user_id", "place", share.alias("share"))
    best = shares.groupBy("user_id", "place").agg(F.max("share").alias("best"))
    return found.join(best, ["user_id", "place"]).select(
        "user_id", F.col("place").alias("rank"), "item_id", "score",
        (-F.col("best.item")).cast("int").alias("reason_item_id"), F.col("best.share").alias("reason_share"),
    )


def ranking_quality(train: DataFrame, test: DataFrame, users: DataFrame, items: DataFrame, n: int = 10, rank: int = 10,
                    liked_from: float = 4.0) -> DataFrame:
    """How many liked test items reach a user's top ``n``, for the factors and for bestsellers.

    Judged are users with a vector and a liked item, a test item rated ``liked_from`` or more. Lists leave
    out what the user has in ``train``. One row a method: ``method, n_users, n_hits`` and the means of
    ``precision``, ``recall`` and ``ndcg`` over the judged users (null without any).
    """
    ensure_checkpoint_dir(train.sparkSession)
    liked = test.where(F.col("rating") >= liked_from).select("user_id", "item_id").distinct()
    vectors = users.where(usable(F.col("features"), rank)).join(
        liked.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
    ).select("id", "features").checkpoint()
    judged = liked.join(vectors.select(F.col("id").alias("user_id")), "user_id", "left_semi").checkpoint()
    seen = train.join(vectors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    lists = {"factors": topk.recommend_unseen(vectors, items, seen, n, rank), "bestsellers": bestsellers(vectors, train, seen, n)}
    gains = [1 / log2(r + 1) for r in range(1, n + 1)]
    best = F.array(*[F.lit(sum(gains[: r + 1])) for r in range(n)])
    sizes = judged.groupBy("user_id").agg(F.count("*").alias("liked"))

    def judge(method: str, found: DataFrame) -> DataFrame:
        hits = found.join(judged, ["user_id", "item_id"]).groupBy("user_id").agg(
            F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain")
        )
        none = lambda c: F.coalesce(c, F.lit(0))
        each: dict[str, Column] = {
            "precision": none("hits") / n, "recall": none("hits") / F.col("liked"),
            "ndcg": none("gain") / F.element_at(best, F.least("liked", F.lit(n)).cast("int")),
        }
        return sizes.join(hits, "user_id", "left").agg(
            F.count("*").alias("n_users"), none(F.sum("hits")).alias("n_hits"), *[F.avg(c).alias(name) for name, c in each.items()]
        ).select(F.lit(method).alias("method"), "*")

    return judge("factors", lists["factors"]).unionByName(judge("bestsellers", lists["bestsellers"]))
