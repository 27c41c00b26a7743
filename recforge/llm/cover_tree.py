"""Cover trees over integer vectors, searched with another tree of queries for the largest inner
products.

A node covers its vectors: none lies farther from its centre than its radius. Its children's centres
are picked farthest-first, so they are as far apart as the radius that is left. Two nodes bound the
inner products between their vectors, which rules out whole pairs of nodes.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF = 256
FANOUT = 12
NONE = -(2**63)  # a score below all others: no vector found


def farthest_first(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of up to ``most`` centres, and each point's centre and distance to it."""
    centres, near = [0], np.linalg.norm(points - points[0], axis=1)
    owner = np.zeros(len(points), np.int64)
    while len(centres) < most and near.max() > 0:
        centres.append(int(near.argmax()))
        d = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = d < near
        owner[closer], near[closer] = len(centres) - 1, d[closer]
    return np.array(centres), owner, near


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    queries: np.ndarray  # positions of the node's queries, and of its data
    data: np.ndarray
    children: list[Node] = field(default_factory=list)

    def bound(self, other: Node) -> float:
        """No inner product between vectors of the two nodes is larger."""
        own, others = np.linalg.norm(self.centre), np.linalg.norm(other.centre)
        return float(self.centre @ other.centre + own * other.radius + others * self.radius + self.radius * other.radius)


def build(queries: np.ndarray, data: np.ndarray) -> Node:
    """One tree over both, so that a query lies beside its likely answers."""
    points = np.concatenate([queries, data]).astype(np.float64)

    def grow(at: np.ndarray, centre: np.ndarray) -> Node:
        own = points[at]
        node = Node(centre, float(np.linalg.norm(own - centre, axis=1).max()), at[at < len(queries)], at[at >= len(queries)] - len(queries))
        if len(at) > LEAF and node.radius > 0:
            centres, owner, _ = farthest_first(own, FANOUT)
            node.children = [grow(at[owner == i], own[c]) for i, c in enumerate(centres)]
        return node

    return grow(np.arange(len(points)), points[0])


def largest_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int,
                     floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores, one row for each query, of its ``k`` largest inner products with vectors of
    another id: by descending score, then ascending id. Scores below ``floor`` may be left out, and
    unused places have score ``NONE``."""
    best = np.full((len(queries), k), NONE, np.int64)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    worst = np.maximum(floor, NONE)
    if not len(queries) or not len(data):
        return ids, best
    largest = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64  # the float product is exact below that
    left, right = queries.astype(exact), data.astype(exact).T
    slack = 1 + 1e-9 * largest

    def compare(q: np.ndarray, d: np.ndarray) -> None:
        scores = (left[q] @ right[:, d]).astype(np.int64)
        scores[query_ids[q][:, None] == data_ids[d][None, :]] = NONE
        better = ((scores >= worst[q][:, None]) & (scores > NONE)).any(axis=1)
        q, scores = q[better], np.concatenate([best[q[better]], scores[better]], axis=1)
        named = np.concatenate([ids[q], np.broadcast_to(data_ids[d], (len(q), len(d)))], axis=1)
        order = np.lexsort((named, -(scores + 1)), axis=1)[:, :k]
        best[q], ids[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(named, order, 1)
        worst[q] = np.maximum(worst[q], best[q, -1])

    root = build(queries, data)
    pairs = [(-root.bound(root), 0, root, root)]
    count = 0
    while pairs:
        bound, _, a, b = heapq.heappop(pairs)
        if -bound + slack < worst[a.queries].min():
            continue
        if not a.children and not b.children:
            compare(a.queries, b.data)
            continue
        down = a.children and (not b.children or a.radius >= b.radius)
        for x, y in [(c, b) for c in a.children] if down else [(a, c) for c in b.children]:
            if len(x.queries) and len(y.data) and (top := x.bound(y)) + slack >= worst[x.queries].min():
                count += 1
                heapq.heappush(pairs, (-top, count, x, y))
    return ids, best
