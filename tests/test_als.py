"""Properties of fitted models: recovery of a planted low-rank matrix and fit invariants."""

from __future__ import annotations

import numpy as np
import pytest

from recforge.operators import als, scoring
from recforge.plans import queries


def test_planted_low_rank_is_recovered(spark):
    rng = np.random.default_rng(3)
    users, items, rank = 200, 100, 3
    x = rng.uniform(0.5, 1.25, size=(users, rank))
    y = rng.uniform(0.5, 1.25, size=(items, rank))
    cells = rng.permutation(users * items)
    n_train, n_test = int(0.4 * users * items), int(0.1 * users * items)

    def rows(idx):
        return [(int(c // items), int(c % items), float(x[c // items] @ y[c % items])) for c in idx]

    train = spark.createDataFrame(rows(cells[:n_train]), "user_id int, item_id int, rating double")
    test = spark.createDataFrame(rows(cells[n_train : n_train + n_test]), "user_id int, item_id int, rating double")
    model = als.fit(train, rank=3, iterations=10, reg=0.01, seed=7, blocks=4)
    metrics = scoring.error_metrics(scoring.score_pairs(test, model.userFactors, model.itemFactors, "drop", 3)).first()
    assert metrics["n_scored"] > 0.95 * n_test
    assert metrics["rmse"] < 0.1


def test_fit_is_reproducible(spark):
    rng = np.random.default_rng(4)
    data = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 30, 600), rng.integers(0, 50, 600), rng.integers(1, 6, 600))]
    df = spark.createDataFrame(data, "user_id int, item_id int, rating double")
    a = als.model_factor_rows(als.fit(df, 10, 6, 0.01, seed=11, blocks=3)).collect()
    b = als.model_factor_rows(als.fit(df.repartition(7), 10, 6, 0.01, seed=11, blocks=3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_full_fit_invariants_on_export(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    inv = {r["side"]: r for r in queries.fit_invariants(spark, base).collect()}
    for side in ("user", "item"):
        r = inv[side]
        assert r["n_ids"] == r["n_expected"] and r["n_wrong_length"] == 0 and r["n_nonfinite"] == 0
        assert r["train_mse"] < r["rating_var"]


def test_alternating_sums_fit_recovers_planted_matrix_and_handles_a_heavy_user(spark):
    rng = np.random.default_rng(5)
    users, items, rank = 120, 80, 3
    x = rng.uniform(0.5, 1.25, size=(users, rank))
    y = rng.uniform(0.5, 1.25, size=(items, rank))
    cells = rng.permutation(users * items)[: int(0.5 * users * items)]
    rows = [(int(c // items), int(c % items), float(x[c // items] @ y[c % items])) for c in cells]
    # User 0 rates every item many times over: a third of all rows belong to one account.
    heavy = [(0, i, float(x[0] @ y[i])) for i in range(items)] * 30
    df = spark.createDataFrame(rows + heavy, "user_id int, item_id int, rating double")
    u, i = als.fit_factors(df, rank=3, iterations=10, reg=0.01, method="sums")
    err = scoring.error_metrics(scoring.score_pairs(df, u, i, "drop", 3)).first()
    assert err["rmse"] < 0.05
    assert {r["id"] for r in u.collect()} == set(range(users))


def test_fit_rejects_empty_input_clearly(spark):
    empty = spark.createDataFrame([], "user_id int, item_id int, rating double")
    with pytest.raises(ValueError, match="no ratings"):
        als.fit(empty)
