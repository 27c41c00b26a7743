"""Top-N by dot product against a brute-force ranking."""

from __future__ import annotations

import numpy as np
import pytest

from recforge.operators import topk


def _factors(spark, n, rank, seed, integer=False, bad=0):
    rng = np.random.default_rng(seed)
    vals = rng.integers(-2, 3, size=(n, rank)) if integer else rng.normal(size=(n, rank))
    rows = [(int(i * 7 + 3), [float(x) for x in vals[i]]) for i in range(n)]
    # Unusable vectors: a short one and one holding a null.
    for j in range(bad):
        rows.append((100000 + 2 * j, [1.0] * (rank - 1)))
        rows.append((100001 + 2 * j, [None] + [1.0] * (rank - 1)))
    return spark.createDataFrame(rows, "id int, features array<float>"), {r[0]: r[1] for r in rows[:n]}


def _brute(queries, candidates, k):
    out = {}
    for qid, qv in queries.items():
        q = np.asarray(qv, dtype=np.float32).astype(np.float64)
        scored = [(-float(np.dot(q, np.asarray(cv, dtype=np.float32).astype(np.float64))), cid) for cid, cv in candidates.items()]
        scored.sort()
        out[qid] = [(cid, -s) for s, cid in scored[:k]]
    return out


def _as_lists(df, q="qid", c="cid"):
    got = {}
    for r in df.orderBy(q, "rank").collect():
        got.setdefault(r[q], []).append((r[c], r["score"], r["rank"]))
    return got


@pytest.mark.parametrize(
    "n_q,n_c,budget",
    [(40, 300, 1 << 28), (300, 40, 1 << 28), (300, 500, 20_000), (5, 500, 1 << 28), (120, 9000, 1 << 28)],
)
def test_exact_matches_brute_force_with_ties(spark, n_q, n_c, budget):
    q_df, q = _factors(spark, n_q, 4, 1, integer=True, bad=2)
    c_df, c = _factors(spark, n_c, 4, 2, integer=True, bad=2)
    got = _as_lists(topk.top_k(q_df, c_df, k=10, rank=4, budget=budget))
    want = _brute(q, c, 10)
    assert set(got) == set(want)
    for qid, rows in want.items():
        g = got[qid]
        assert [r[2] for r in g] == list(range(1, len(rows) + 1))
        assert [r[0] for r in g] == [cid for cid, _ in rows], qid
        assert np.allclose([r[1] for r in g], [s for _, s in rows])


def test_fewer_candidates_than_k(spark):
    q_df, q = _factors(spark, 3, 5, 3)
    c_df, c = _factors(spark, 4, 5, 4)
    got = _as_lists(topk.top_k(q_df, c_df, k=10, rank=5))
    assert all(len(v) == 4 for v in got.values()) and len(got) == 3


def test_unknown_user_gives_no_rows(spark):
    q_df, _ = _factors(spark, 3, 5, 3)
    c_df, _ = _factors(spark, 10, 5, 4)
    assert topk.top_k(q_df.where("id = -1"), c_df, 10, 5).count() == 0


def test_approx_recall(spark):
    q_df, q = _factors(spark, 200, 10, 5)
    c_df, c = _factors(spark, 3000, 10, 6)
    got = _as_lists(topk.top_k(q_df, c_df, k=10, rank=10, approx_extra=10))
    want = _brute(q, c, 10)
    recalls = [len({r[0] for r in got[u]} & {cid for cid, _ in want[u]}) for u in want]
    assert np.mean(recalls) / 10 >= 0.9 and min(recalls) >= 5
    for u, rows in got.items():
        scores = [r[1] for r in rows]
        assert scores == sorted(scores, reverse=True)
        qv = np.asarray(q[u], dtype=np.float32).astype(np.float64)
        for cid, s, _ in rows:
            exact = float(np.dot(qv, np.asarray(c[cid], dtype=np.float32).astype(np.float64)))
            assert abs(s - exact) <= 1e-6 * max(1.0, abs(exact))


def test_approx_with_skewed_norms_stops_early_and_stays_exact(spark):
    rng = np.random.default_rng(9)
    # Made-up catalogue with a few long vectors, as popular items have: the norm bound ends the
    # scan after the first blocks.
    scale = np.where(rng.random(20000) < 0.01, 5.0, 0.2)
    vecs = rng.normal(size=(20000, 10)) * scale[:, None]
    c_rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vecs)]
    c_df = spark.createDataFrame(c_rows, "id int, features array<float>")
    q_df, q = _factors(spark, 50, 10, 10)
    got = _as_lists(topk.top_k(q_df, c_df, k=10, rank=10, approx_extra=10))
    want = _brute(q, {r[0]: r[1] for r in c_rows}, 10)
    for u in want:
        assert [r[0] for r in got[u]] == [cid for cid, _ in want[u]]


def test_select_top_matches_sorting_with_heavy_ties():
    rng = np.random.default_rng(11)
    for trial in range(200):
        m, n, k = rng.integers(1, 6), rng.integers(1, 40), rng.integers(1, 12)
        scores = rng.integers(-3, 4, size=(m, n)).astype(np.float64)
        ids = rng.permutation(1000)[:n].astype(np.int32)
        two_d = trial % 2 == 1
        id_arg = np.tile(ids, (m, 1)) if two_d else ids
        got_i, got_s = topk.select_top(scores, id_arg, int(k))
        for r in range(m):
            want = sorted(zip(-scores[r], ids))[: min(k, n)]
            assert list(got_i[r]) == [int(i) for _, i in want]
            assert list(got_s[r]) == [-s for s, _ in want]


def test_blocks_beyond_the_broadcast_budget_and_unseen_items(spark):
    rng = np.random.default_rng(9)
    table = lambda n: [(int(i), [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(n)]
    users, items = table(70), table(90)
    u, i = (spark.createDataFrame(t, "id int, features array<float>") for t in (users, items))

    def best(user, vector, without=()):
        scores = sorted((-float(np.dot(vector, v)), j) for j, v in items if j not in without)[:5]
        return [(user, n + 1, j, -s) for n, (s, j) in enumerate(scores)]

    got = topk.top_k(u, i, 5, 4, budget=3000)
    assert sorted(map(tuple, got.collect())) == sorted(r for a, v in users for r in best(a, v))
    rated = {3: set(range(88)), 4: set(range(90)), 5: {1, 2, 3}}
    rows = spark.createDataFrame([(a, j) for a, js in rated.items() for j in js] * 2, "user_id int, item_id int")
    got = topk.recommend_unseen(u, i, rows, 5, 4)
    assert sorted(map(tuple, got.collect())) == sorted(r for a, v in users for r in best(a, v, rated.get(a, ())))


def test_similar_items_leave_out_themselves(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, [5.0, 0.0])], "id int, features array<float>")
    got = [tuple(r) for r in topk.similar_items(items, 2, 2).orderBy("item_id", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 5, 1.0), (2, 1, 1, 1.0), (2, 2, 5, 1.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0), (5, 1, 1, 1.0), (5, 2, 2, 1.0)]
