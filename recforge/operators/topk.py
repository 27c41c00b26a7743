"""Top-N by dot product between two factor tables, exact or approximate.

Scoring every (query, candidate) pair as DataFrame rows would emit |queries| x |candidates|
rows. Instead one side is broadcast as a dense matrix and the other side streams through
Arrow batches; each task multiplies blocks of both in NumPy and keeps only a running top-N per
query, so memory per task is bounded by the block sizes and no pair is ever materialised as a
row.

* Few queries (one user, a user list): the queries are broadcast, candidates stream, each task
  emits its local top-N per query and a window keeps the global top-N (N x tasks rows per query).
* Many queries (all users): the candidates are broadcast and queries stream; each query's
  result is complete within its task. Most candidates are ruled out in groups (:mod:`recforge.operators.leaves`).

The broadcast side is size-checked. Beyond the budget nothing is broadcast: both sides are dealt to
blocks, the executors meet every pair of blocks, and a window merges each query's results. Order is by score descending,
then by candidate id ascending, so ties resolve the same way everywhere.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recforge.functions.vectors import usable
from recforge.operators.leaves import Candidates
from recforge.operators.sizing import BROADCAST_BUDGET, SPREAD

# Task code of this module is shipped by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# Up to this many queries are broadcast and merged across tasks; each task then emits at most
# FEW_QUERIES x N rows.
FEW_QUERIES = 4096
# Of more queries, a task gets between these numbers where the cores allow it.
LEAST_IN_TASK = 1000
MOST_IN_TASK = 200_000

_OUT_SCHEMA = "qid int, rank int, cid int, score double"
_PARTIAL_SCHEMA = "qid int, cid int, score double"


def select_top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``k`` best (score desc, id asc) of ``scores``; ``ids`` is 1-D or row-aligned 2-D."""
    m, n = scores.shape
    kk = min(k, n)
    ids2 = np.broadcast_to(ids, scores.shape) if ids.ndim == 1 else ids
    if kk == 0:
        return np.empty((m, 0), dtype=ids2.dtype), np.empty((m, 0))
    if n > kk:
        part = np.argpartition(-scores, kk - 1, axis=1)[:, :kk]
        sel_s = np.take_along_axis(scores, part, 1)
        sel_i = np.take_along_axis(ids2, part, 1)
        thresh = sel_s.min(axis=1)
        ties = np.nonzero((scores >= thresh[:, None]).sum(axis=1) > kk)[0]
        if len(ties):
            r, c = np.nonzero(scores[ties] >= thresh[ties, None])
            order = np.lexsort((ids2[ties[r], c], -scores[ties[r], c], r))
            r, c = r[order], c[order]
            best = np.arange(len(r)) - np.searchsorted(r, r) < kk
            r, c = ties[r[best]], c[best]
            sel_s[ties], sel_i[ties] = scores[r, c].reshape(-1, kk), ids2[r, c].reshape(-1, kk)
    else:
        sel_s, sel_i = scores.copy(), np.array(ids2, copy=True)
    order = np.lexsort((sel_i, -sel_s), axis=1)
    return np.take_along_axis(sel_i, order, 1), np.take_along_axis(sel_s, order, 1)


def _block_top(qmat, cids, cmat, k):
    """Running top-k of ``qmat`` against all of ``cmat`` in candidate blocks."""
    best_i, best_s = np.empty((len(qmat), 0), dtype=np.int32), np.empty((len(qmat), 0))
    for start in range(0, len(cids), CANDIDATE_BLOCK):
        block = slice(start, start + CANDIDATE_BLOCK)
        bi, bs = select_top(qmat @ cmat[block].T, cids[block], k)
        best_i, best_s = select_top(np.concatenate([best_s, bs], 1), np.concatenate([best_i, bi], 1), k)
    return best_i, best_s


def _matrix(batch_col: pa.Array, rank: int, keep_precision: bool = False) -> np.ndarray:
    """Dense matrix of a list column; float vectors may stay float32 (exact) to save memory."""
    values = batch_col.flatten().to_numpy(zero_copy_only=False)
    if not (keep_precision and values.dtype == np.float32):
        values = values.astype(np.float64)
    return values.reshape(-1, rank)


def _collect_side(df: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Bring a size-checked side to the driver as (ids ascending, dense matrix)."""
    table = df.select("id", "features").toArrow()
    ids = table.column("id").to_numpy().astype(np.int32)
    if len(ids) == 0:
        return ids, np.empty((0, rank))
    mat = _matrix(table.column("features").combine_chunks(), rank, keep_precision=True)
    order = np.argsort(ids, kind="stable")
    return ids[order], mat[order]


def _best(candidates: Candidates, features: pa.Array, seen: pa.Array | None, k: int, rank: int):
    """Row number, candidate id and score of the ``k`` best for each row of ``features``."""
    if seen is not None:
        times = pc.list_value_length(seen).to_numpy(zero_copy_only=False)
        seen = np.repeat(np.arange(len(times)), times), seen.flatten().to_numpy(zero_copy_only=False)
    return candidates.best(_matrix(features, rank), k, seen)


def _stream_queries(queries: DataFrame, bc, k: int, rank: int, approx_extra: int) -> DataFrame:
    def run(batches):
        candidates = None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            candidates = candidates or Candidates(*bc.value, approx_extra)
            y, cids, scores = _best(candidates, rb.column(1), rb.column(2) if rb.num_columns == 3 else None, k, rank)
            qids = rb.column(0).to_numpy(zero_copy_only=False)[y]
            ranks = np.arange(1, len(y) + 1) - np.searchsorted(y, y)
            yield pa.RecordBatch.from_arrays(
                [pa.array(qids, pa.int32()), pa.array(ranks, pa.int32()), pa.array(cids, pa.int32()), pa.array(scores, pa.float64())],
                names=["qid", "rank", "cid", "score"],
            )

    return queries.mapInArrow(run, _OUT_SCHEMA)


def _stream_candidates(candidates: DataFrame, bc, k: int, rank: int) -> DataFrame:
    def run(batches):
        qids, qmat = bc.value
        best_i = best_s = None
        for rb in batches:
            cids = rb.column(0).to_numpy(zero_copy_only=False).astype(np.int32)
            if len(cids) == 0:
                continue
            order = np.argsort(cids, kind="stable")
            cids, cmat = cids[order], _matrix(rb.column(1), rank)[order]
            parts_i, parts_s = [], []
            for start in range(0, len(qids), QUERY_BLOCK):
                bi, bs = _block_top(qmat[start : start + QUERY_BLOCK], cids, cmat, k)
                parts_i.append(bi)
                parts_s.append(bs)
            bi, bs = np.concatenate(parts_i, 0), np.concatenate(parts_s, 0)
            if best_i is None:
                best_i, best_s = bi, bs
            else:
                best_i, best_s = select_top(np.concatenate([best_s, bs], 1), np.concatenate([best_i, bi], 1), k)
        if best_i is None or best_i.shape[1] == 0:
            return
        kk = best_i.shape[1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(qids, kk), pa.int32()),
                pa.array(best_i.reshape(-1).astype(np.int32), pa.int32()),
                pa.array(best_s.reshape(-1), pa.float64()),
            ],
            names=["qid", "cid", "score"],
        )

    return candidates.select("cid", "features").mapInArrow(run, _PARTIAL_SCHEMA)


def _rerank(partial: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("qid", F.col("rank").cast("int").alias("rank"), "cid", "score")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    rank: int = 10,
    budget: int = BROADCAST_BUDGET,
    approx_extra: int = 0,
) -> DataFrame:
    """For every query vector, the ``k`` candidates with the highest dot product.

    ``queries`` and ``candidates`` are factor tables ``id, features``; vectors that are not of
    length ``rank`` or hold nulls are skipped. Returns ``qid, rank, cid, score`` with ``rank``
    counting from 1. With ``approx_extra > 0`` candidates are shortlisted in single precision
    (``k + approx_extra`` per query) and the shortlist is re-scored exactly in double.
    """
    spark = queries.sparkSession
    q = queries.where(usable(F.col("features"), rank)).select(F.col("id").alias("qid"), "features")
    c = candidates.where(usable(F.col("features"), rank)).select(F.col("id").alias("cid"), "features")
    n_q, n_c = q.count(), c.count()
    if n_q == 0 or n_c == 0:
        return spark.createDataFrame([], _OUT_SCHEMA)
    if n_q <= min(n_c, FEW_QUERIES) and approx_extra == 0:
        bc = spark.sparkContext.broadcast(_collect_side(q.withColumnRenamed("qid", "id"), rank))
        return _rerank(_stream_candidates(c, bc, k, rank), k)
    return _many_queries(q, c, n_q, n_c, k, rank, budget, approx_extra)


def _many_queries(q: DataFrame, c: DataFrame, n_q: int, n_c: int, k: int, rank: int, budget: int, approx_extra: int = 0) -> DataFrame:
    """Top-``k`` of the rows ``qid, features[, seen]``; candidates in a row's ``seen`` are left out."""
    sc, row_bytes = q.sparkSession.sparkContext, 8 * rank + 64
    cores = min(SPREAD, sc.defaultParallelism)
    tasks = max(1, min(cores, -(-n_q // LEAST_IN_TASK)), -(-n_q // MOST_IN_TASK))
    if n_c * row_bytes > budget:
        c_blocks = -(-n_c * row_bytes // budget)
        return _meet_blocks(q, c, k, rank, max(1, -(-tasks // c_blocks), -(-n_q // MOST_IN_TASK)), c_blocks, approx_extra)
    bc = sc.broadcast(_collect_side(c.withColumnRenamed("cid", "id"), rank))
    return _stream_queries(q.repartition(tasks), bc, k, rank, approx_extra)


def _meet_blocks(q: DataFrame, c: DataFrame, k: int, rank: int, q_blocks: int, c_blocks: int, approx_extra: int) -> DataFrame:
    """Top-``k`` with both sides in blocks by hash."""

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    columns = q.columns
    left = q.withColumn("i", F.pmod(F.xxhash64("qid"), F.lit(q_blocks))).withColumn("j", every(c_blocks))
    right = c.withColumn("j", F.pmod(F.xxhash64("cid"), F.lit(c_blocks))).withColumn("i", every(q_blocks))

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [], [], []
        if candidates.num_rows and queries.num_rows:
            mat = _matrix(candidates["features"].combine_chunks(), rank)
            block = Candidates(candidates["cid"].to_numpy().astype(np.int32), mat, approx_extra)
            seen = queries["seen"].combine_chunks() if "seen" in columns else None
            y, cids, scores = _best(block, queries["features"].combine_chunks(), seen, k, rank)
            found = queries["qid"].to_numpy()[y], cids, scores
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int32(), pa.int32(), pa.float64()))], names=["qid", "cid", "score"])

    met = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(meet, _PARTIAL_SCHEMA)
    return _rerank(met, k)


def recommend_unseen(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10, rank: int = 10,
                     budget: int = BROADCAST_BUDGET) -> DataFrame:
    """Top-``k`` items per user without those in ``rated`` (``user_id, item_id``):
    ``user_id, rank, item_id, score``. A user's distinct rated items must fit into a task."""
    seen = rated.select("user_id", "item_id").distinct().groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    q = users.where(usable(F.col("features"), rank)).select(F.col("id").alias("user_id"), "features")
    c = items.where(usable(F.col("features"), rank)).select(F.col("id").alias("cid"), "features")
    n_q, n_c = q.count(), c.count()
    q = q.join(seen, "user_id", "left").select(
        F.col("user_id").alias("qid"), "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen")
    )
    # The lists of a user with several vectors are merged.
    out = _rerank(_many_queries(q, c, n_q, n_c, k, rank, budget), k)
    return out.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


def similar_items(items: DataFrame, k: int = 10, rank: int = 10) -> DataFrame:
    """The ``k`` other items with the largest cosine to each: ``item_id, rank, similar_item_id,
    similarity``. Vectors of zeros take no part."""
    x = F.transform("features", lambda v: v.cast("double"))
    length = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    unit = items.where(usable(F.col("features"), rank)).withColumn("length", length).where("length > 0").select(
        "id", F.transform(x, lambda v: v / F.col("length")).alias("features")
    )
    # One more than asked for, as an item is among its own best; copies may put it anywhere.
    near = top_k(unit, unit, k + 1, rank)
    order = Window.partitionBy("qid").orderBy("rank")
    return (
        near.where(F.col("qid") != F.col("cid")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("similar_item_id"), F.col("score").alias("similarity"))
    )


def recommend_items(users: DataFrame, items: DataFrame, k: int = 10, rank: int = 10, **kw) -> DataFrame:
    """Top-``k`` items per user: ``user_id, rank, item_id, score``."""
    out = top_k(users, items, k, rank, **kw)
    return out.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id"), "score")


def recommend_users(items: DataFrame, users: DataFrame, k: int = 10, rank: int = 10, **kw) -> DataFrame:
    """Top-``k`` users per item: ``item_id, rank, user_id, score``."""
    out = top_k(items, users, k, rank, **kw)
    return out.select(F.col("qid").alias("item_id"), "rank", F.col("cid").alias("user_id"), "score")
