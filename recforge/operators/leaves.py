"""Exact best dot products without scoring every pair.

The longest candidate vectors are scored for every query: their scores are a floor for what can still
enter its list. The others lie in leaves of near vectors. No vector of a leaf can score more than the best
corner of the leaf's box, so a query meets only the leaves whose box reaches above its floor. Queries meet a
leaf together, as one matrix product.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Task code of this module is shipped by value, so executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 1024
LEAF = 256
# Queries searched together, and scores kept before they are merged into the lists.
TOGETHER = 4096
PENDING = 2_000_000


def _split(x: np.ndarray) -> list[np.ndarray]:
    """Row numbers of ``x`` in leaves of up to ``LEAF``, halved along the widest axis."""
    todo, leaves = [(np.arange(len(x)), x)], []
    while todo:
        rows, own = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        widest = own[:: len(own) // LEAF].std(axis=0).argmax()
        by = np.argpartition(own[:, widest], len(own) // 2)
        todo += [(rows[half], own[half]) for half in np.split(by, [len(own) // 2])]
    return leaves


def _scores(queries: np.ndarray, mat: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Dot products of the rows ``y`` and ``x``, summed in the order of their elements."""
    total = queries[y, 0] * mat[x, 0]
    for j in range(1, queries.shape[1]):
        total += queries[y, j] * mat[x, j]
    return total


def _place(y: np.ndarray) -> np.ndarray:
    """Place of each row among those of its query, from 0; ``y`` ascends."""
    return np.arange(len(y)) - np.searchsorted(y, y)


class Candidates:
    """Candidate vectors ``mat`` with their ``ids``, arranged for :meth:`best`.

    With ``extra`` the lists are approximate: single-precision scores choose that many more candidates than
    asked for, and exact scores the best of these.
    """

    def __init__(self, ids: np.ndarray, mat: np.ndarray, extra: int = 0):
        finite = np.isfinite(mat).all(axis=1)
        ids, mat = ids[finite], mat[finite].astype(np.float64)
        length = np.sqrt(np.einsum("ij,ij->i", mat, mat))
        order = np.argsort(-length, kind="stable")
        head, rest = order[:LONGEST], order[LONGEST:]
        head = head[np.argsort(ids[head], kind="stable")]
        # Along the axes of their spread, the boxes of the leaves are tight.
        self.axes = np.linalg.eigh(mat.T @ mat)[1]
        turned = mat[rest] @ self.axes
        leaves = [part for part in _split(turned) if len(part)]
        leaves.sort(key=lambda part: -length[rest[part]].max())
        low = np.array([turned[part].min(axis=0) for part in leaves]).reshape(len(leaves), mat.shape[1])
        high = np.array([turned[part].max(axis=0) for part in leaves]).reshape(low.shape)
        self.box = np.hstack([(low + high) / 2, (high - low) / 2])
        self.reach = np.array([length[rest[part]].max() for part in leaves])
        self.ends = len(head) + np.cumsum([0, *map(len, leaves)])
        order = np.concatenate([head, *[rest[part] for part in leaves]])
        self.ids, self.mat, self.head = ids[order], mat[order], len(head)
        self.longest = length.max(initial=0.0)
        self.extra = extra
        self.scored = self.mat.astype(np.float32) if extra else self.mat

    def best(self, queries: np.ndarray, k: int, seen: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query number, candidate id, score)`` of each query's ``k`` best, by score descending, then id.

        ``seen`` holds pairs of query number and candidate id that are left out.
        """
        found = []
        for start in range(0, len(queries), TOGETHER):
            part = queries[start : start + TOGETHER].astype(np.float64)
            own = None
            if seen is not None:
                here = (seen[0] >= start) & (seen[0] < start + TOGETHER)
                own = seen[0][here] - start, seen[1][here].astype(np.int64)
            rows, places, scores = self._search(part, k + self.extra, own)
            if self.extra:
                scores = _scores(part, self.mat, rows, places)
                order = np.lexsort((self.ids[places], -scores, rows))
                order = order[_place(rows[order]) < k]
                rows, places, scores = rows[order], places[order], scores[order]
            found.append((rows + start, self.ids[places], scores))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), self.ids[:0], np.empty(0))

    def _search(self, queries: np.ndarray, k: int, seen) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, asked = len(queries), queries.astype(self.scored.dtype)
        length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        # Products of matrices are rounded in another order than the scores.
        slack = (1e-5 if self.extra else 1e-12) * length * self.longest
        places, scores = np.full((n, k), -1), np.full((n, k), -np.inf)
        pairs = None if seen is None else np.unique((seen[0] << 32) + seen[1] + 2**31)
        pending, waiting = [], 0

        def meet(rows: np.ndarray, product: np.ndarray, first: int) -> int:
            y, x = np.divmod(np.flatnonzero(product >= floor[rows, None]), product.shape[1])
            y, x = rows[y], x + first
            if pairs is not None and len(pairs) and len(y):
                key = (y << 32) + self.ids[x] + 2**31
                new = pairs[np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)] != key
                y, x = y[new], x[new]
            pending.append((y, x))
            return len(y)

        def merge() -> None:
            y, x = (np.concatenate(z) for z in zip(*pending))
            pending.clear()
            score = _scores(asked, self.scored, y, x)
            hit = np.unique(y)
            old = places[hit] >= 0
            y = np.concatenate([np.repeat(hit, old.sum(axis=1)), y])
            x, score = np.concatenate([places[hit][old], x]), np.concatenate([scores[hit][old], score])
            order = np.lexsort((self.ids[x], -score, y))
            y, x, score = y[order], x[order], score[order]
            rank = _place(y)
            kept = rank < k
            places[y[kept], rank[kept]], scores[y[kept], rank[kept]] = x[kept], score[kept]
            floor[hit] = np.maximum(floor[hit], scores[hit, k - 1] - slack[hit])

        everyone = np.arange(n)
        product = asked @ self.scored[: self.head].T
        floor = np.full(n, -np.inf)
        if self.head >= k:
            open_to = product
            if pairs is not None:
                y, ids = pairs >> 32, (pairs & (2**32 - 1)) - 2**31
                first, last = (np.searchsorted(self.ids[: self.head], ids, side) for side in ("left", "right"))
                times = last - first
                x = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                open_to = product.copy()
                open_to[np.repeat(y, times), x] = -np.inf
            floor = np.partition(open_to, self.head - k, axis=1)[:, self.head - k].astype(np.float64) - slack
        meet(everyone, product, 0)
        merge()
        turned = queries @ self.axes
        turned = np.hstack([turned, np.abs(turned)]).T
        start, step = 0, 16
        while start < len(self.box) and (length * self.reach[start] >= floor - slack).any():
            near = self.box[start : start + step] @ turned >= floor - slack
            for leaf in np.flatnonzero(near.any(axis=1)):
                first, last = self.ends[start + leaf : start + leaf + 2]
                rows = np.flatnonzero(near[leaf])
                waiting += meet(rows, asked[rows] @ self.scored[first:last].T, first)
                if waiting > PENDING:
                    merge()
                    waiting = 0
            if pending:
                merge()
                waiting = 0
            start, step = start + step, min(2 * step, 512)
        y, rank = np.nonzero(places >= 0)
        return y, places[y, rank], scores[y, rank]
