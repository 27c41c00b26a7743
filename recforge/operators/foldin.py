"""Fold-in: solve one side's vectors with the other side held fixed (one ALS half-step).

For an id with rating rows r_k against fixed vectors y_k the regularised least-squares solution
is ``x = (sum y y^T + lambda n I)^-1 (sum r y)`` with n the number of rows (repeats count).

The sums are sufficient statistics: one hash aggregate computes, per id, the upper triangle of
``sum y y^T``, ``sum r y`` and n as plain ``sum`` columns. Spark combines them map-side, so the
shuffle carries one small row per id and task, however many rows a heavy user has. The solve
then runs on Arrow batches of ids with one batched NumPy call.

Refits that repeat half-steps keep the ratings in blocks instead, and send only vectors around.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recforge.functions.vectors import usable
from recforge.operators.sizing import SPREAD, maybe_broadcast
from recforge.sources.paths import ensure_checkpoint_dir

# Task code of this module is shipped by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# An id with more rows than this has its rows summed where they lie.
BUSY = 100_000


def busy_ids(ratings: DataFrame, key: str) -> list[int]:
    """The ids with more than ``BUSY`` rows in ``ratings``, so at most one for each ``BUSY`` rows."""
    return [r[0] for r in ratings.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > BUSY).select(key).collect()]


def _pairs(rank: int) -> list[tuple[int, int]]:
    return [(p, q) for p in range(rank) for q in range(p, rank)]


def normal_equation_sums(
    ratings: DataFrame, fixed: DataFrame, key: str, fixed_key: str, rank: int = 10, broadcast: bool | None = None,
    keep_unknown: bool = False, busy: list[int] | None = None,
) -> DataFrame:
    """Per ``key``: n, the upper triangle of sum y y^T (``a_p_q``) and sum r y (``b_p``).

    ``fixed`` is a factor table ``id, features``; vectors not of length ``rank`` or holding
    nulls are ignored, and rows whose fixed id has no usable vector are skipped. The fixed side
    is broadcast when ``broadcast`` says so, or, when it is None, when its counted size fits.
    ``keep_unknown`` keeps a key without usable rows, with n = 0 and sums of zero.

    A row of sums is several times as wide as a rating with its vector. Given the :func:`busy_ids`, only
    those are summed before the shuffle; of all others the ratings are shuffled.
    """
    f = fixed.where(usable(F.col("features"), rank)).select(
        F.col("id").alias(fixed_key), *[F.col("features")[j].cast("double").alias(f"y{j}") for j in range(rank)]
    )
    if broadcast is None:
        side = maybe_broadcast(f, 8 * rank + 48)
    else:
        side = F.broadcast(f) if broadcast else f
    rows = ratings.select(key, fixed_key, "rating").join(side, fixed_key, "left" if keep_unknown else "inner")

    def total(x: Column) -> Column:
        return F.sum(F.coalesce(x, F.lit(0.0)) if keep_unknown else x)

    aggs = [F.count("y0").alias("n")]
    aggs += [total(F.col(f"y{p}") * F.col(f"y{q}")).alias(f"a_{p}_{q}") for p, q in _pairs(rank)]
    aggs += [total(F.col("rating") * F.col(f"y{p}")).alias(f"b_{p}") for p in range(rank)]
    if busy is None:
        return rows.groupBy(key).agg(*aggs)
    is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False)) if busy else F.lit(False)
    sums = rows.where(~is_busy).repartition(key).groupBy(key).agg(*aggs)
    return sums.unionByName(rows.where(is_busy).groupBy(key).agg(*aggs)) if busy else sums


def _solve(n: np.ndarray, upper: np.ndarray, rhs: np.ndarray, reg: float) -> np.ndarray:
    """Solutions of normal equations, a row each; ``upper`` holds the upper triangles of sum y y^T."""
    rank = rhs.shape[1]
    p, q = np.triu_indices(rank)
    a = np.empty((len(n), rank, rank))
    a[:, p, q] = a[:, q, p] = upper
    a += (reg * n)[:, None, None] * np.eye(rank)
    return np.linalg.solve(a, rhs[:, :, None])[:, :, 0]


def solve_sums(sums: DataFrame, key: str, rank: int = 10, reg: float = 0.01, also: tuple[str, ...] = ()) -> DataFrame:
    """Solve each row's regularised normal equation: ``key, features ARRAY<DOUBLE>``.

    The INT columns ``also`` are returned too, after ``key``.
    """
    pairs = _pairs(rank)
    keys = [key, *also]
    cols = [*keys, "n"] + [f"a_{p}_{q}" for p, q in pairs] + [f"b_{p}" for p in range(rank)]

    def run(batches):
        for rb in batches:
            m = rb.num_rows
            if m == 0:
                continue
            ids = rb.columns[:len(keys)]
            n = rb.column(len(keys)).to_numpy(zero_copy_only=False).astype(np.float64)
            upper = np.column_stack(
                [rb.column(len(keys) + 1 + j).to_numpy(zero_copy_only=False) for j in range(len(pairs))]
            ).astype(np.float64)
            rhs = np.column_stack(
                [rb.column(len(keys) + 1 + len(pairs) + p).to_numpy(zero_copy_only=False) for p in range(rank)]
            ).astype(np.float64)
            x = _solve(n, upper, rhs, reg)
            offsets = pa.array(np.arange(0, (m + 1) * rank, rank, dtype=np.int32))
            feats = pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays([*ids, feats], names=[*keys, "features"])

    schema = ", ".join(f"{k} int" for k in keys) + ", features array<double>"
    return sums.select(*cols).mapInArrow(run, schema)


def fold_in(
    ratings: DataFrame,
    fixed: DataFrame,
    side: str = "user",
    rank: int = 10,
    reg: float = 0.01,
    broadcast: bool | None = None,
    busy: list[int] | None = None,
) -> DataFrame:
    """Refit ``side`` ('user' or 'item') vectors from ``ratings`` against fixed other-side vectors.

    Returns ``user_id, features`` or ``item_id, features`` (doubles) for every id with at least
    one usable row. ``busy`` is that of :func:`normal_equation_sums`.
    """
    key, fixed_key = ("user_id", "item_id") if side == "user" else ("item_id", "user_id")
    sums = normal_equation_sums(ratings, fixed, key, fixed_key, rank, broadcast, busy=busy)
    return solve_sums(sums, key, rank, reg)


# Distinct pairs of user and item that one block is meant to hold, and the fewest that are worth a block.
BLOCK_PAIRS = 4_000_000
LEAST_PAIRS = 100_000
# Pairs whose products are held at once.
TOGETHER = 100_000

_SENT = "block int, id int, features array<double>"


def _block_sums(pairs: dict[str, np.ndarray], place: np.ndarray, n_keys: int, ids: np.ndarray, mat: np.ndarray) -> np.ndarray:
    """For each key the upper triangle of sum y y^T, sum r y and n; ``place`` is that of each pair's key and ascends."""
    p, q = np.triu_indices(mat.shape[1])
    order = np.argsort(ids, kind="stable")
    ids, mat = ids[order], mat[order]
    sums = np.zeros((n_keys, len(p) + mat.shape[1] + 1))
    for start in range(0, len(place), TOGETHER):
        part = slice(start, start + TOGETHER)
        first, last = (np.searchsorted(ids, pairs["other"][part], side) for side in ("left", "right"))
        times = last - first
        rows = np.repeat(np.arange(len(times)), times)
        if len(rows) == 0:
            continue
        y = mat[first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)]
        n, total, key = (x[part][rows] for x in (pairs["n"], pairs["total"], place))
        products = np.column_stack([y[:, p] * y[:, q] * n[:, None], y * total[:, None], n])
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        sums[key[starts]] += np.add.reduceat(products, starts, axis=0)
    return sums


def _half_step(pairs: DataFrame, sent: DataFrame | None, own: DataFrame, blocks: int, rank: int, reg: float) -> DataFrame:
    """Solve the ids of each block from the vectors ``sent`` to it, and send the results on.

    An id without a usable row keeps its vector in ``own``. Results go once to every block of the other side
    that needs them, and once to block -1, which stands for the whole table.
    """
    own = own.select(_block("id", blocks), "id", "features", F.lit(True).alias("own"))
    if sent is not None:
        own = own.unionByName(sent.where("block >= 0").withColumn("own", F.lit(False)))

    def meet(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = {c: pairs[c].to_numpy() for c in ("id", "other", "goes_to", "n", "total")}
        order = np.argsort(rows["id"], kind="stable")
        rows = {c: x[order] for c, x in rows.items()}
        keys, place = np.unique(rows["id"], return_inverse=True)
        ids, is_own = vectors["id"].to_numpy(), vectors["own"].to_numpy()
        mat = vectors["features"].combine_chunks().flatten().to_numpy().reshape(-1, rank)
        sums = _block_sums(rows, place, len(keys), ids[~is_own], mat[~is_own])
        solved = sums[:, -1] > 0
        sums = sums[solved]
        x = _solve(sums[:, -1], sums[:, : -rank - 1], sums[:, -rank - 1 : -1], reg)
        kept = is_own & ~np.isin(ids, keys[solved])
        ids, mat = np.concatenate([keys[solved], ids[kept]]), np.concatenate([x, mat[kept]])
        needed = np.unique(place * blocks + rows["goes_to"])
        by, to = keys[needed // blocks], needed % blocks
        first, last = (np.searchsorted(by, ids, side) for side in ("left", "right"))
        times = last - first
        vector = np.repeat(np.arange(len(ids)), times)
        to = to[first[vector] + np.arange(len(vector)) - np.repeat(np.cumsum(times) - times, times)]
        vector, to = np.concatenate([np.arange(len(ids)), vector]), np.concatenate([np.full(len(ids), -1), to])
        offsets = pa.array(np.arange(0, (len(vector) + 1) * rank, rank, dtype=np.int32))
        features = pa.ListArray.from_arrays(offsets, pa.array(mat[vector].reshape(-1), pa.float64()))
        return pa.table([pa.array(to, pa.int32()), pa.array(ids[vector], pa.int32()), features], names=["block", "id", "features"])

    return pairs.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(meet, _SENT)


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")


def _alternate(ratings: DataFrame, users: DataFrame | None, items: DataFrame | None, iterations: int, reg: float, rank: int,
               seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Half-steps from the given vectors, or from :func:`hashed_start` users without any.

    Repeated pairs count as often as they occur, but are stored once, so an id has at most one row for each id
    of the other side. Both sides are dealt to blocks. The pairs stay where they are; only vectors travel, each
    once to a block however many pairs there need it.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = ratings.where("user_id is not null and item_id is not null").groupBy("user_id", "item_id").agg(
        F.count("*").cast("double").alias("n"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total")
    ).persist()
    n = pairs.count()
    blocks = max(1, -(-n // BLOCK_PAIRS), min(2 * spark.sparkContext.defaultParallelism, SPREAD, n // LEAST_PAIRS))

    def dealt(key: str, other: str) -> DataFrame:
        rows = pairs.select(
            _block(key, blocks), F.col(key).alias("id"), F.col(other).alias("other"), _block(other, blocks).alias("goes_to"), "n", "total"
        )
        # Several partitions for each block, so that few blocks share one.
        return rows.repartition(4 * blocks, "block").sortWithinPartitions("block", "id").persist()

    by_user, by_item = dealt("user_id", "item_id"), dealt("item_id", "user_id")
    by_user.count(), by_item.count()
    pairs.unpersist()
    if users is None:
        users = hashed_start(by_user.select("id").distinct().checkpoint(), rank, seed).checkpoint()
        items = users.limit(0)
    u, i = (side.where(usable(F.col("features"), rank)).select("id", F.col("features").cast("array<double>").alias("features")) for side in (users, items))
    to_items = _half_step(by_user, None, u, blocks, rank, reg)
    for step in range(iterations):
        to_users = _half_step(by_item, to_items, i, blocks, rank, reg)
        if step == iterations - 1:
            to_users = to_users.checkpoint()  # for the last users and the table of items
        to_items = _half_step(by_user, to_users, u, blocks, rank, reg)
    u, i = (side.where("block = -1").select("id", "features") for side in (to_items, to_users))
    u = u.checkpoint()
    by_user.unpersist(), by_item.unpersist()
    return u, i


def warm_start(
    ratings: DataFrame, users: DataFrame, items: DataFrame, iterations: int = 2, reg: float = 0.01, rank: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Alternating least squares started from given factors instead of a random start.

    Each iteration solves items from the current users, then users from the new items; an id
    with no usable row keeps its vector. Vectors not of length ``rank`` or holding nulls count
    as absent, and so do ratings without a user or an item. Returns (users, items) as
    ``id, features ARRAY<DOUBLE>``.
    """
    return _alternate(ratings, users, items, iterations, reg, rank)


def hashed_start(ids: DataFrame, rank: int = 10, seed: int = 42) -> DataFrame:
    """Deterministic random unit vectors per ``id`` from a seeded hash of (seed, id, component).

    Unlike ``rand()`` the values do not depend on partitioning, so a fit is reproducible on any
    cluster layout.
    """
    comps = [F.xxhash64(F.lit(seed), F.col("id"), F.lit(j)).cast("double") / float(2**63) for j in range(rank)]
    norm = F.sqrt(sum((c * c for c in comps[1:]), comps[0] * comps[0]))
    return ids.select("id", F.array(*[c / norm for c in comps]).alias("features"))


def alternating_fit(
    ratings: DataFrame, rank: int = 10, iterations: int = 6, reg: float = 0.01, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """ALS-WR as alternating fold-in half-steps: items from users, then users from items.

    An account holding a large share of all ratings counts once for each of its items, so it doesn't
    overload its block. Starts from :func:`hashed_start` user vectors; users are solved last. Returns
    (users, items) as ``id, features ARRAY<DOUBLE>``.
    """
    return _alternate(ratings, None, None, iterations, reg, rank, seed)
