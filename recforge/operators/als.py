"""Fitting matrix-factorisation models with Spark's alternating least squares.

The objective is ALS-WR: sum over rating rows of (r - x_u . y_i)^2 + lambda (sum n_u |x_u|^2 +
sum n_i |y_i|^2), explicit feedback, no bias terms, random start, users solved last in each
iteration. Seed and block counts are always set so a fit is reproducible.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.functions.vectors import dot
from recforge.sources.paths import ensure_checkpoint_dir

# Ratings that one block is meant to hold, and the least number of blocks.
BLOCK_RATINGS = 2_000_000
LEAST_BLOCKS = 8


def fit(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 6,
    reg: float = 0.01,
    seed: int = 42,
    blocks: int | None = None,
    alpha: float | None = None,
) -> ALSModel:
    """Fit ALS on ``user_id, item_id, rating``; every row counts, repeats included.

    With ``alpha`` the ratings are strengths of interest, not stars: see :func:`fit_preferences`.

    ``blocks`` defaults to one for each ``BLOCK_RATINGS`` ratings, so the same data, seed and blocks
    give the same model on any cluster. Raises ``ValueError`` on empty input, which ALS would
    otherwise reject with a less helpful error.
    """
    ratings = ratings.select("user_id", "item_id", "rating").persist()  # counted, then fitted
    n = ratings.count()
    if n == 0:
        raise ValueError("no ratings to fit")
    ensure_checkpoint_dir(ratings.sparkSession)
    n_blocks = blocks or max(LEAST_BLOCKS, -(-n // BLOCK_RATINGS))
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        seed=seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        coldStartStrategy="nan",
        implicitPrefs=alpha is not None,
        alpha=alpha if alpha is not None else 1.0,
        nonnegative=False,
    )
    model = als.fit(ratings)
    ratings.unpersist()
    return model


def fit_preferences(
    ratings: DataFrame, rank: int = 10, iterations: int = 6, reg: float = 0.01, alpha: float = 1.0, seed: int = 42, blocks: int | None = None
) -> ALSModel:
    """Fit behaviour scores as strength of interest (Hu, Koren and Volinsky, 2008).

    A pair's scores are added up; pairs whose sum r isn't positive are left out. The loss runs over all
    combinations of the remaining users and items: (1 + alpha r) (p - x_u . y_i)^2, where p is 1 for a
    remaining pair, and p and r are 0 for any other. One Gram matrix a half-step stands for the others,
    so the cost is that of the remaining pairs. An account with very many rows has one a pair here.
    """
    pairs = ratings.groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating")).where("rating > 0")
    return fit(pairs, rank, iterations, reg, seed, blocks, alpha)


def fit_factors(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 6,
    reg: float = 0.01,
    seed: int = 42,
    blocks: int | None = None,
    method: str = "blocked",
) -> tuple[DataFrame, DataFrame]:
    """Fit and return (users, items) factor tables ``id, features ARRAY<FLOAT>``.

    ``method="blocked"`` uses Spark's blocked ALS (fastest when activity is spread out);
    ``method="sums"`` alternates fold-in half-steps over distinct pairs, which stays balanced
    when one account rates the same items very often.
    """
    if method == "blocked":
        model = fit(ratings, rank, iterations, reg, seed, blocks)
        return model.userFactors, model.itemFactors
    if method == "sums":
        from recforge.operators.foldin import alternating_fit

        u, i = alternating_fit(ratings, rank, iterations, reg, seed)
        as_float = F.col("features").cast("array<float>").alias("features")
        return u.select("id", as_float), i.select("id", as_float)
    raise ValueError("method must be 'blocked' or 'sums'")


def factor_rows(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both factor tables as ``side, id, features``."""
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features")
    )


def model_factor_rows(model: ALSModel) -> DataFrame:
    """A fitted model's factors as ``side, id, features ARRAY<FLOAT>``."""
    return factor_rows(model.userFactors, model.itemFactors)


def fit_invariants(ratings: DataFrame, users: DataFrame, items: DataFrame, rank: int = 10) -> DataFrame:
    """Facts about a fit that hold without knowing its values, one row per side.

    ``n_ids`` vs ``n_expected`` (distinct ids in the training rows), vectors of the wrong length,
    non-finite vectors, training MSE and the population variance of the ratings.
    """
    f = F.col("features")
    nonfinite = F.exists(f, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    null_d = F.lit(None).cast("double")

    def ids(side: str, factors: DataFrame) -> DataFrame:
        return factors.select(
            F.lit(side).alias("side"), F.lit(1).alias("is_id"), (F.size(f) != rank).alias("wrong"),
            nonfinite.alias("nonfinite"), F.lit(0).alias("is_expected"), null_d.alias("sq_err"), null_d.alias("rating"),
        )

    def expected(side: str, key: str) -> DataFrame:
        return ratings.select(key).distinct().select(
            F.lit(side).alias("side"), F.lit(0).alias("is_id"), F.lit(False).alias("wrong"), F.lit(False).alias("nonfinite"),
            F.lit(1).alias("is_expected"), null_d.alias("sq_err"), null_d.alias("rating"),
        )

    u = users.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    err = F.col("rating") - dot(F.col("_uf"), F.col("_if"), rank)
    # Training rows are scored once and counted on both sides' rows.
    train = ratings.join(u, "user_id", "left").join(i, "item_id", "left").select(
        F.explode(F.array(F.lit("user"), F.lit("item"))).alias("side"), F.lit(0).alias("is_id"), F.lit(False).alias("wrong"),
        F.lit(False).alias("nonfinite"), F.lit(0).alias("is_expected"), (err * err).alias("sq_err"), "rating",
    )
    parts = ids("user", users).unionByName(ids("item", items)).unionByName(expected("user", "user_id"))
    parts = parts.unionByName(expected("item", "item_id")).unionByName(train)
    return parts.groupBy("side").agg(
        F.sum("is_id").cast("bigint").alias("n_ids"),
        F.sum("is_expected").cast("bigint").alias("n_expected"),
        F.count_if("wrong").alias("n_wrong_length"),
        F.count_if("nonfinite").alias("n_nonfinite"),
        F.avg("sq_err").alias("train_mse"),
        F.var_pop("rating").alias("rating_var"),
    )
