"""Fold-in and warm start against a direct NumPy solve."""

from __future__ import annotations

import numpy as np

from recforge.operators import foldin
from recforge.operators.sizing import factor_row_bytes, fits


def _solve(rows, fixed, reg, stored_as_float=True):
    """rows: list of (id, other_id, rating); fixed: other_id -> vector (stored as float or double)."""
    by_id = {}
    for i, o, r in rows:
        if o in fixed:
            v = np.asarray(fixed[o], dtype=np.float32 if stored_as_float else np.float64).astype(np.float64)
            by_id.setdefault(i, []).append((v, r))
    out = {}
    for i, items in by_id.items():
        y = np.stack([v for v, _ in items])
        r = np.asarray([x for _, x in items])
        a = y.T @ y + reg * len(items) * np.eye(y.shape[1])
        out[i] = np.linalg.solve(a, y.T @ r)
    return out


def test_fold_in_users_matches_numpy(spark):
    rng = np.random.default_rng(0)
    rank = 10
    items = {i: [float(x) for x in rng.normal(size=rank)] for i in range(30)}
    item_rows = list(items.items()) + [(900, [1.0] * 9), (901, [None] + [1.0] * 9)]
    ratings = [(int(u), int(rng.integers(0, 32)), float(rng.integers(1, 6))) for u in rng.integers(0, 20, size=400)]
    ratings += [(5, 900, 4.0), (5, 901, 2.0), (77, 900, 3.0)]  # only unusable vectors for user 77
    ratings += ratings[:50]  # repeats count each time
    r_df = spark.createDataFrame(ratings, "user_id int, item_id int, rating double")
    i_df = spark.createDataFrame(item_rows, "id int, features array<float>")
    got = {r["user_id"]: np.asarray(r["features"]) for r in foldin.fold_in(r_df, i_df, "user", rank, 0.01).collect()}
    usable = {k: v for k, v in items.items()}
    want = _solve(ratings, usable, 0.01)
    assert set(got) == set(want) and 77 not in got
    for u, v in want.items():
        assert np.linalg.norm(got[u] - v) <= 1e-9 * max(1.0, np.linalg.norm(v))


def test_warm_start_one_iteration(spark):
    rng = np.random.default_rng(1)
    rank = 3
    users = {u: [float(x) for x in rng.normal(size=rank)] for u in range(15)}
    items = {i: [float(x) for x in rng.normal(size=rank)] for i in range(12)}
    items[99] = [0.5, 0.5, 0.5]  # no rating touches item 99: it keeps its vector
    ratings = [(int(rng.integers(0, 15)), int(rng.integers(0, 12)), float(rng.integers(1, 6))) for _ in range(150)]
    r_df = spark.createDataFrame(ratings, "user_id int, item_id int, rating double")
    u_df = spark.createDataFrame(list(users.items()), "id int, features array<float>")
    i_df = spark.createDataFrame(list(items.items()), "id int, features array<float>")
    u_out, i_out = foldin.warm_start(r_df, u_df, i_df, iterations=1, reg=0.01, rank=rank)
    new_items = _solve([(i, u, r) for u, i, r in ratings], users, 0.01)
    new_items[99] = np.asarray(items[99], dtype=np.float32).astype(np.float64)
    new_users = _solve(ratings, new_items, 0.01, stored_as_float=False)
    got_i = {r["id"]: np.asarray(r["features"]) for r in i_out.collect()}
    got_u = {r["id"]: np.asarray(r["features"]) for r in u_out.collect()}
    for k, v in new_items.items():
        assert np.allclose(got_i[k], v, rtol=1e-6, atol=1e-6)
    for k, v in new_users.items():
        assert np.allclose(got_u[k], v, rtol=1e-6, atol=1e-6)


def test_refit_in_blocks_sends_each_vector_once_to_a_block(spark, monkeypatch):
    rng = np.random.default_rng(4)
    users = {u: [float(x) for x in rng.normal(size=3)] for u in range(-5, 30)}
    items = {i: [float(x) for x in rng.normal(size=3)] for i in range(20)}
    ratings = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(-5, 40, 600), rng.integers(0, 25, 600), rng.integers(1, 6, 600))]
    ratings += [(7, int(i), 2.0) for i in rng.integers(0, 25, 500)]  # one account with very many ratings
    ratings += [(50, 60, 3.0)]  # neither has a vector
    half_step, sent = foldin._half_step, []
    monkeypatch.setattr(foldin, "_half_step", lambda *args: sent.append(half_step(*args)) or sent[-1])
    monkeypatch.setattr(foldin, "BLOCK_PAIRS", 100)
    u_out, i_out = foldin.warm_start(
        spark.createDataFrame([*ratings, (None, 3, 2.0), (3, None, 2.0)], "user_id int, item_id int, rating double"),
        spark.createDataFrame(list(users.items()), "id int, features array<float>"),
        spark.createDataFrame(list(items.items()), "id int, features array<float>"), iterations=2, rank=3,
    )
    for _ in range(2):
        items |= _solve([(i, u, r) for u, i, r in ratings], users, 0.01)
        users |= _solve(ratings, items, 0.01)
    for out, want in ((u_out, users), (i_out, items)):
        got = {r["id"]: r["features"] for r in out.collect()}
        assert out.count() == len(got) and got.keys() == want.keys()
        assert all(np.allclose(got[k], v, rtol=1e-6, atol=1e-6) for k, v in want.items())
    rows = sent[0].collect()
    assert len({r["block"] for r in rows}) > 4 and len({(r["block"], r["id"]) for r in rows}) == len(rows)


def test_busy_ids_summed_apart_give_the_same_sums(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 9, 400) ** 2 // 9, rng.integers(0, 12, 400), rng.integers(1, 6, 400))]
    ratings = spark.createDataFrame([*rows, (None, 3, 2.0)], "user_id int, item_id int, rating double")
    items = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(10)], "id int, features array<float>")
    monkeypatch.setattr(foldin, "BUSY", 80)
    busy = foldin.busy_ids(ratings, "user_id")
    users = [u for u, *_ in rows]
    assert sorted(busy) == [u for u in range(8) if users.count(u) > 80] != []
    plain, *others = (
        sorted(map(tuple, foldin.normal_equation_sums(ratings, items, "user_id", "item_id", 2, busy=b).collect()), key=str) for b in (None, busy, [])
    )
    assert others == [plain, plain]


def test_a_join_broadcasts_small_tables_only(spark):
    vectors = spark.range(400_000)
    assert not fits(vectors, factor_row_bytes(10)) and fits(vectors.limit(100_000), factor_row_bytes(10))
