"""Eigendecompositions that grow with their data, by rank-one updates.

Adding ``rho v v'`` to a matrix with known eigenvalues d moves each of them to a root of the secular
equation ``1 + rho sum z_i^2 / (d_i - x) = 0``, where z is v in the eigenvectors' coordinates; the roots
and the old eigenvalues interlace. Directions that v doesn't touch, and all but one in a group of equal
eigenvalues, are deflated: they keep their eigenvalue. The new eigenvectors come from the z for which
the computed roots are exact (Gu and Eisenstat), so they stay orthogonal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


@np.errstate(divide="ignore", invalid="ignore", over="ignore")  # a useless guess is replaced by halving
def secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """Differences ``d[i] - x[j]`` to the roots x of ``1 + sum z2 / (d - x) = 0``.

    ``d`` ascends strictly and all ``z2`` are positive. Each root is sought as a distance from the
    nearer eigenvalue, which keeps the small differences exact.
    """
    n, at = len(d), np.arange(len(d))
    gap = np.append(np.diff(d), z2.sum())
    near = at.copy()
    if n > 1:
        middle = d[:-1] + gap[:-1] / 2
        near[:-1] += 1 + (z2 / (d - middle[:, None])).sum(1) < 0  # the root lies in the upper half
    upper = near > at
    away = d[None, :] - d[near][:, None]  # row j: eigenvalues seen from root j's nearer one
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.where(at < n - 1, gap / 2, gap))
    x = (low + high) / 2
    own_side = np.where(at[None, :] <= at[:, None], z2, 0.0)  # weights of the eigenvalues below each root
    behind = np.minimum(at + 1, n - 1)
    for _ in range(100):
        delta = away - x[:, None]
        inverse = 1 / delta
        lower, total = np.einsum("ij,ij->i", inverse, own_side), inverse @ z2
        f = 1 + total
        done = np.abs(f) <= 4 * EPS * n * (1 + total - 2 * lower)  # terms below a root are negative
        if done.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        # Next guess: the root of an approximation with the two poles around it ("middle way").
        inverse *= inverse
        left, slope = np.einsum("ij,ij->i", inverse, own_side), inverse @ z2
        p, q = delta[at, at], delta[at, behind]
        c = f - p * left - q * (slope - left)
        a, b = (p + q) * f - p * q * slope, p * q * f
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step[-1] = p[-1] + left[-1] * p[-1] ** 2 / (f[-1] - p[-1] * left[-1])
        after = np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2)
        done |= np.abs(after - x) <= 2 * EPS * np.abs(x)
        x = np.where(done, x, after)
        if done.all():
            break
    return (away - x[:, None]).T


def add_rank_one(values: np.ndarray, basis: np.ndarray, v: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) after adding ``rho v v'``; ``rho`` >= 0."""
    z = np.sqrt(rho) * (v @ basis)
    size = max(abs(values[-1]), abs(values[0]), float(z @ z))
    if size == 0.0:
        return values, basis
    moved = np.flatnonzero(z * z > EPS * size * 1e-3)
    if not len(moved):
        return values, basis
    equal = np.diff(values[moved]) <= 8 * EPS * size
    if equal.any():
        basis = basis.copy()
        ends = np.flatnonzero(np.append(~equal, True))
        keep = []
        for first, last in zip(np.r_[0, ends[:-1] + 1], ends):
            group = moved[first : last + 1]
            if len(group) > 1:  # reflect the group's eigenvectors so that only the last one is touched
                length = np.linalg.norm(z[group])
                mirror = z[group].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                basis[:, group] -= np.outer(basis[:, group] @ mirror, mirror) * (2 / (mirror @ mirror))
                z[group[-1]] = -np.copysign(length, z[group[-1]])
            keep.append(group[-1])
        moved = np.array(keep)
    d = values[moved]
    delta = secular_roots(d, z[moved] ** 2)
    # The z for which these roots are exact; ratios of interlacing differences, so no overflow.
    ratios = d[None, :] - d[:, None]
    np.fill_diagonal(ratios, 1.0)
    exact = np.sqrt(np.abs(np.prod(-delta / ratios, axis=1)))
    vectors = np.copysign(exact, z[moved])[:, None] / delta
    vectors /= np.linalg.norm(vectors, axis=0)
    new_values, new_basis = values.copy(), basis.copy() if not equal.any() else basis
    new_values[moved] = d - np.diagonal(delta)
    new_basis[:, moved] = basis[:, moved] @ vectors
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_basis[:, order]


@dataclass
class Spectrum:
    """Number, mean and centred scatter matrix of the vectors seen, the matrix as its eigendecomposition."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(width: int) -> Spectrum:
        return Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        away = x - self.mean
        self.n += 1
        self.values, self.basis = add_rank_one(self.values, self.basis, away, (self.n - 1) / self.n)
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in what another spectrum has seen: its eigenvectors one by one, then the means' distance."""
        away, n = other.mean - self.mean, self.n + other.n
        for value, vector in zip(other.values, other.basis.T):
            if value > 0:
                self.values, self.basis = add_rank_one(self.values, self.basis, vector, value)
        self.values, self.basis = add_rank_one(self.values, self.basis, away, self.n * other.n / n)
        self.mean, self.n = self.mean + away * (other.n / n), n
