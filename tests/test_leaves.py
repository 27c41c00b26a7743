"""Best dot products by leaves against scoring every pair."""

from __future__ import annotations

import numpy as np

from recforge.operators.leaves import LONGEST, Candidates


def test_best_equals_scoring_every_pair_with_ties_copies_and_seen_ids():
    rng = np.random.default_rng(5)
    mat = rng.integers(-3, 4, size=(6000, 4)).astype(np.float32)
    ids = rng.permutation(9000)[:6000].astype(np.int32) - 4000
    ids[:50] = ids[50:100]
    queries = rng.integers(-3, 4, size=(70, 4)).astype(np.float64)
    seen = rng.integers(0, 70, 40_000), rng.choice(ids, 40_000)
    y, found, scores = Candidates(ids, mat).best(queries, 7, seen)
    for row, query in enumerate(queries):
        new = ~np.isin(ids, seen[1][seen[0] == row])
        want = sorted(zip(-(mat[new] @ query), ids[new]))[:7]
        assert [(-s, i) for i, s in zip(found[y == row], scores[y == row])] == want


def test_candidates_that_cannot_reach_a_list_are_not_scored():
    rng = np.random.default_rng(6)
    mat = rng.normal(size=(40_000, 3)) + np.where(np.arange(40_000) % 2, 20.0, -20.0)[:, None] * [1, 0, 0]
    candidates = Candidates(np.arange(40_000, dtype=np.int32), mat)
    far = np.flatnonzero(candidates.ids % 2 == 0)
    # Anything that met these would now put them first.
    candidates.scored[far[far >= LONGEST]] = np.inf
    _, found, _ = candidates.best(np.array([[1.0, 0.1, 0.0], [2.0, 0.0, 0.1]]), 10)
    assert len(found) == 20 and (found % 2 == 1).all()
