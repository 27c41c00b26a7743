"""Whitening against NumPy's own eigendecomposition, and the rank-one updates behind it."""

from __future__ import annotations

import numpy as np
import pytest

from recforge.llm.spectrum import Spectrum
from recforge.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string, x int"


@pytest.mark.parametrize("width, rows", [(1, 5), (2, 9), (7, 4), (30, 300)])
def test_updates_and_merges_keep_the_scatter(width, rows):
    rng = np.random.default_rng(width)
    x = np.floor(rng.normal(size=(rows, width)) * np.linspace(1, 200, width))
    x[rows // 2 :: 3] = x[0]  # copies
    whole, left, right = (Spectrum.empty(width) for _ in range(3))
    for i, row in enumerate(x):
        whole.add(row)
        (left if i % 3 else right).add(row)
    left.merge(right)
    away = x - x.mean(0)
    scatter = away.T @ away
    for s in (whole, left):
        assert s.n == rows and np.allclose(s.mean, x.mean(0))
        assert np.abs(s.basis * s.values @ s.basis.T - scatter).max() <= 1e-11 * scatter.max()
        assert np.abs(s.basis.T @ s.basis - np.eye(width)).max() < 1e-11


def check(spark, rows: list[tuple], components: int) -> None:
    usable = [(i, v) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    width = max(len(v) for _, v in usable)
    x = np.array([[int(np.floor(1024 * float(np.float32(c)))) + 100000 for c in [*v, *[0.0] * (width - len(v))]] for _, v in usable])
    n, away = len(x), len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    df = spark.createDataFrame([(i, v, "a", 1) for i, v in rows], SCHEMA).repartition(5)
    got = whiten(df, components).collect()
    assert len(got) == n * components and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    for c in range(1, components + 1):
        own = sorted((r for r in got if r.component == c), key=lambda r: (r.vec_id is None, r.vec_id, r.deviation))
        order = sorted(range(n), key=lambda i: (usable[i][0] is None, usable[i][0], int((away[i] ** 2).sum())))
        assert [(r.vec_id, r.deviation) for r in own] == [(usable[i][0], int((away[i] ** 2).sum())) for i in order]
        want = (away / n @ axes[:, -c] / np.sqrt(values[-c]))[order]
        have = np.array([r.whitened for r in own])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-8
        assert np.isclose(own[0].explained, values[-c] / values.sum(), rtol=1e-10)


def test_whitened_values_equal_the_definition(spark):
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(24, 24)) * np.linspace(0.02, 0.2, 24)
    rows = [(i, (rng.normal(size=24) @ spread).tolist()) for i in range(400)]
    copy = rows[0][1]
    rows += [(i, copy) for i in range(500, 620)] + [(7, copy), (7, rows[8][1]), (None, rows[9][1])]
    rows += [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [0.1, float("inf")]), (904, [0.5, -0.25])]
    check(spark, rows, 8)


def test_fewer_dimensions_than_components(spark):
    rng = np.random.default_rng(2)
    df = [(i, rng.normal(size=3).tolist()) for i in range(50)]
    got = whiten(spark.createDataFrame([(i, v, "", 0) for i, v in df], SCHEMA)).collect()
    assert {r.component for r in got} == {1, 2, 3} and len(got) == 150


def test_vectors_without_variance_have_no_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(i, [0.5, 0.25], "", 0) for i in range(9)], SCHEMA)
    none = spark.createDataFrame([(1, None, "", 0), (2, [], "", 0)], SCHEMA)
    for df in (empty, same, none):
        out = whiten(df)
        assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and out.count() == 0
