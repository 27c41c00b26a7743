"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node splits its fingerprints by their distance to a vantage point: inside a radius, or beyond it.
By the triangle inequality, two fingerprints at most ``reach`` bits apart have distances to the
vantage point that differ by at most ``reach``. So the inner side also takes those up to ``reach``
beyond the radius, and every close pair meets in some leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = 192  # fingerprints compared directly


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def split(points: np.ndarray, reach: int, tries: int = 4) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the smaller larger side; None if none splits well."""
    best, choice = 0.9 * len(points), None
    for vantage in points[np.linspace(0, len(points) - 1, tries).astype(np.int64)]:
        within = np.cumsum(np.bincount(distance(points, vantage), minlength=65))
        inner = within[np.minimum(np.arange(65) + reach, 64)]
        sides = np.maximum(inner, len(points) - within)
        if sides.min() < best:
            best, choice = sides.min(), (vantage, int(sides.argmin()))
    return choice


@dataclass
class Tree:
    """The upper part of a tree, as arrays: node i has a vantage point, a radius and two children.

    A child >= 0 is a node; a child < 0 is leaf ``-1 - child``.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    reach: int

    @staticmethod
    def build(sample: np.ndarray, leaves: int, reach: int) -> Tree:
        """Split the largest part of ``sample`` until there are ``leaves`` parts or none splits."""
        nodes: list[list] = []
        parts: list[tuple[np.ndarray, int, int]] = [(sample, -1, 0)]  # points, parent, side
        done: list[tuple[int, int]] = []
        while parts:
            parts.sort(key=lambda p: len(p[0]))
            points, parent, side = parts.pop()
            cut = split(points, reach) if len(parts) + len(done) + 1 < leaves and len(points) > 4 else None
            if cut is None:
                done.append((parent, side))
                continue
            vantage, radius = cut
            if parent >= 0:
                nodes[parent][2 + side] = len(nodes)
            d = distance(points, vantage)
            parts += [(points[d <= radius + reach], len(nodes), 0), (points[d > radius], len(nodes), 1)]
            nodes.append([vantage, radius, 0, 0])
        for leaf, (parent, side) in enumerate(done):
            if parent >= 0:
                nodes[parent][2 + side] = -1 - leaf
        columns = list(zip(*nodes)) or [(), (), (), ()]
        return Tree(np.array(columns[0], np.uint64), *(np.array(c, np.int64) for c in columns[1:]), reach)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``points``, leaf) for every leaf that each point belongs to."""
        at = np.arange(len(points))
        if not len(self.vantage):
            return at, np.zeros_like(at)
        node, found = np.zeros_like(at), []
        while len(at):
            d = distance(points[at], self.vantage[node]).astype(np.int64)
            inner, outer = d <= self.radius[node] + self.reach, d > self.radius[node]
            at = np.r_[at[inner], at[outer]]
            node = np.r_[self.inner[node[inner]], self.outer[node[outer]]]
            found.append((at[node < 0], -1 - node[node < 0]))
            at, node = at[node >= 0], node[node >= 0]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_close(points: np.ndarray, reach: int) -> np.ndarray:
    """For each of the distinct ``points``, the lowest position among those it is linked with by
    steps of at most ``reach`` bits."""
    root = np.arange(len(points))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    todo = [root.copy()]
    while todo:
        at = todo.pop()
        own = points[at]
        cut = split(own, reach) if len(at) > LEAF else None
        if cut:
            d = distance(own, cut[0])
            todo += [at[d <= cut[1] + reach], at[d > cut[1]]]
            continue
        for start in range(0, len(at), LEAF):
            a, b = np.nonzero(distance(own[start : start + LEAF, None], own[None, start:]) <= reach)
            for i, j in zip(at[a[a < b] + start].tolist(), at[b[a < b] + start].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
    return np.array([find(i) for i in range(len(points))], np.int64)
