"""Latent-vector expressions: validity checks and dot products in double precision.

A prediction is the bare dot product of a user vector and an item vector (no bias terms, no
clamping). Factors are stored as ``ARRAY<FLOAT>``; every element is widened to double before it is
multiplied, and the products are summed in double. The result is null when the arrays differ in
length or hold a null element.

For the common case of a known rank the dot product is unrolled into plain arithmetic, which
stays inside whole-stage code generation; other lengths fall back to a higher-order expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(features: Column, rank: int) -> Column:
    """True when ``features`` has exactly ``rank`` elements and none of them is null."""
    return (F.size(features) == rank) & ~F.exists(features, lambda x: x.isNull())


def _unrolled(u: Column, v: Column, rank: int) -> Column:
    total = None
    for j in range(1, rank + 1):
        term = F.try_element_at(u, F.lit(j)).cast("double") * F.try_element_at(v, F.lit(j)).cast("double")
        total = term if total is None else total + term
    return total


def _generic(u: Column, v: Column) -> Column:
    products = F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(u: Column, v: Column, rank: int | None = 10) -> Column:
    """Dot product of two numeric arrays in double; null on a length mismatch or a null element."""
    same = F.size(u) == F.size(v)
    if rank is None:
        return F.when(same, _generic(u, v))
    return F.when(same & (F.size(u) == rank), _unrolled(u, v, rank)).when(same, _generic(u, v))


def widen(features: Column) -> Column:
    """Cast a float vector to ``ARRAY<DOUBLE>``."""
    return features.cast("array<double>")
