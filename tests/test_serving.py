"""Serving lists and ranking quality against plain Python, preference fits against their equation."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from recforge.operators import als, foldin, serving

RATED = "user_id int, item_id int, rating double"


@pytest.fixture(scope="module")
def shop(spark):
    """Ratings, user and item vectors: users 0-19 and items 0-29 have one, users 20-29 rated only."""
    rng = np.random.default_rng(3)
    ratings = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 30, 400), rng.integers(0, 40, 400) ** 2 // 40, rng.integers(1, 6, 400))]
    ratings += [(50, 35, 5.0), (50, 36, 4.0)]  # knows no item of the model
    vector = lambda: [float(np.float32(x)) for x in rng.normal(size=4)]
    users, items = {u: vector() for u in range(20)}, {i: vector() for i in range(30)}
    table = lambda rows: spark.createDataFrame([*rows.items(), (99, [1.0, None, 1.0, 1.0]), (98, [1.0])], "id int, features array<float>")
    return ratings, users, items, spark.createDataFrame(ratings, RATED).repartition(3), table(users), table(items)


def ranked(scores: dict[int, float], seen: set[int], n: int) -> list[tuple[int, float]]:
    return sorted(((i, s) for i, s in scores.items() if i not in seen), key=lambda x: (-x[1], x[0]))[:n]


def test_every_listed_user_is_served(spark, shop):
    ratings, users, items, rated, user_table, item_table = shop
    lists = [("a", 1), ("a", 1), ("b", 1), ("a", 25), ("a", 50), ("b", 777), ("b", None), ("a", 99)]
    got = defaultdict(list)
    for r in serving.serve_lists(spark.createDataFrame(lists, "list_name string, user_id int"), rated, user_table, item_table, 7, 4).collect():
        got[r.list_name, r.user_id, r.basis].append((r.rank, r.item_id, r.score))
    sold = Counter(i for _, i, _ in ratings)
    y = np.array([items[i] for u, i, _ in ratings if u == 25 and i in items])
    r = np.array([r for u, i, r in ratings if u == 25 and i in items])
    folded = np.linalg.solve(y.T @ y + 0.01 * len(y) * np.eye(4), y.T @ r)
    by_product = lambda x: {i: float(np.dot(x, v)) for i, v in items.items()}
    wants = {("a", 1, "model"): by_product(users[1]), ("b", 1, "model"): by_product(users[1]), ("a", 25, "fold_in"): by_product(folded),
             ("a", 50, "bestseller"): sold, ("b", 777, "bestseller"): sold, ("a", 99, "bestseller"): sold}
    assert set(got) == set(wants)
    for key, scores in wants.items():
        want = ranked(scores, {i for u, i, _ in ratings if u == key[1]}, 7)
        have = sorted(got[key])
        assert [(k, i) for k, i, _ in have] == [(n + 1, i) for n, (i, _) in enumerate(want)]
        assert np.allclose([s for *_, s in have], [s for _, s in want])


def test_ranking_quality_equals_plain_python(spark, shop):
    ratings, users, items, rated, user_table, item_table = shop
    is_train = lambda u, i: (u * 7 + i) % 4 > 0
    train = [x for x in ratings if is_train(*x[:2])]
    liked = {u: {i for v, i, r in ratings if v == u and r >= 4 and not is_train(v, i)} for u in users}
    judged = [u for u in users if liked[u]]
    sold, side = Counter(i for _, i, _ in train), (F.col("user_id") * 7 + F.col("item_id")) % 4 > 0
    got = {r.method: r for r in serving.ranking_quality(rated.where(side), rated.where(~side), user_table, item_table, 5, 4).collect()}
    for method in ("factors", "bestsellers"):
        hits, precision, recall, ndcg = 0, [], [], []
        for u in judged:
            scores = sold if method == "bestsellers" else {i: float(np.dot(users[u], v)) for i, v in items.items()}
            places = [n for n, (i, _) in enumerate(ranked(scores, {i for v, i, _ in train if v == u}, 5), 1) if i in liked[u]]
            hits += len(places)
            precision.append(len(places) / 5)
            recall.append(len(places) / len(liked[u]))
            ndcg.append(sum(1 / log2(n + 1) for n in places) / sum(1 / log2(n + 1) for n in range(1, min(5, len(liked[u])) + 1)))
        r = got[method]
        assert (r.n_users, r.n_hits) == (len(judged), hits) and hits
        assert np.allclose([r.precision, r.recall, r.ndcg], [np.mean(precision), np.mean(recall), np.mean(ndcg)])
    none = serving.ranking_quality(rated, rated.where("false"), user_table, item_table, 5, 4).collect()
    assert [tuple(r) for r in none] == [(m, 0, 0, None, None, None) for m in ("factors", "bestsellers")]


def test_preferences_solve_their_equation(spark, shop):
    ratings, *_, rated, _, _ = shop
    extra = spark.createDataFrame([(1, 2, -500.0), (60, 61, 0.0)], RATED)
    model = als.fit_preferences(rated.unionAll(extra), rank=4, alpha=1.0)
    sums = Counter()
    for u, i, r in [*ratings, (1, 2, -500.0)]:
        sums[u, i] += r
    pairs = {k: r for k, r in sums.items() if r > 0}
    users, items = ({r.id: np.array(r.features, float) for r in t.collect()} for t in (model.userFactors, model.itemFactors))
    assert set(users) == {u for u, _ in pairs} and set(items) == {i for _, i in pairs}
    gram = sum(np.outer(y, y) for y in items.values())
    for u, x in users.items():
        own = [(items[i], r) for (v, i), r in pairs.items() if v == u]
        a = gram + sum(r * np.outer(y, y) for y, r in own) + 0.01 * len(own) * np.eye(4)
        b = sum((1 + r) * y for y, r in own)
        assert np.linalg.norm(a @ x - b) <= 1e-4 * np.linalg.norm(b)
    mean = lambda keys: np.mean([users[u] @ items[i] for u, i in keys])
    assert mean(pairs) > mean((u, i) for u in users for i in items)


def test_explanations_add_up_and_name_the_largest_share(spark, shop):
    ratings, _, items, rated, _, item_table = shop
    listed = spark.createDataFrame([(1,), (1,), (25,), (50,), (777,), (None,)], "user_id int")
    got = defaultdict(list)
    for r in serving.explain_lists(listed, rated, item_table, 5, 4).orderBy("user_id", "rank").collect():
        got[r.user_id].append(r)
    assert set(got) == {1, 25}  # 50 has rated no item with a vector, 777 nothing
    for user, rows in got.items():
        own = [(i, r) for u, i, r in ratings if u == user and i in items]
        y = np.array([items[i] for i, _ in own])
        inverse = np.linalg.inv(y.T @ y + 0.01 * len(own) * np.eye(4))
        x = inverse @ (y.T @ np.array([r for _, r in own]))
        want = ranked({i: float(x @ v) for i, v in items.items()}, {i for u, i, _ in ratings if u == user}, 5)
        assert [(r.rank, r.item_id) for r in rows] == [(n, i) for n, (i, _) in enumerate(want, 1)]
        for r in rows:
            shares = Counter()
            for i, stars in own:
                shares[i] += stars * float(np.array(items[r.item_id]) @ inverse @ np.array(items[i]))
            assert np.isclose(sum(shares.values()), r.score)
            reason, share = max(shares.items(), key=lambda s: s[1])
            assert r.reason_item_id == reason and np.isclose(r.reason_share, share)


def test_explanations_read_the_ratings_once(spark, shop):
    ratings, _, _, rated, _, item_table = shop
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(rating):
        read.add(1)
        return rating

    listed = spark.createDataFrame([(u,) for u in range(30)], "user_id int")
    rows = rated.select("user_id", "item_id", counted("rating").alias("rating"))
    assert serving.explain_lists(listed, rows, item_table, 5, 4).count() > 0
    assert 0 < read.value <= len(ratings)
