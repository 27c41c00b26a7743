"""Whitening of embeddings: uncorrelated components of variance one, by principal axes.

Each partition grows an eigendecomposition of its vectors' scatter by centred rank-one updates; the
partitions' spectra are then merged, some at a time, by more such updates. What is left of rounding is
removed by Rayleigh-Ritz refinement over all rows: the leading directions are multiplied by the exact
covariance in a distributed pass, the small problem they span is solved, and the residuals join the
directions until they no longer shrink.

Components are scaled to whole steps first, so counts and sums are exact.

Defined results: vectors that are null or hold a null or non-finite component take no part. Shorter
vectors count as padded with zeros. Directions in which the vectors don't vary have no component, so
there are none at all for fewer than two different vectors. Null and repeated ids are rows like others.
A deviation beyond 63 bits is null. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored
from recforge.llm.spectrum import Spectrum

TOGETHER = 16  # spectra merged by one task
SPECTRUM = "part bigint, n bigint, mean array<double>, values array<double>, basis array<double>"
OUT = "component int, n bigint, deviation bigint, whitened double, explained double"


def _rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(points: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of what ``part`` gives for a block of them, an array of any fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch["x"], width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    kind = "bigint" if part(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    sums = points.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "x"))
    return np.array([r[1] for r in sums.groupBy("at").agg(F.sum("x")).orderBy("at").collect()])


def whole_steps(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """``id, x`` of all usable vectors, each component c as floor(scale * c) + offset."""
    c = F.transform(vector_col, lambda v: v.cast("double"))
    usable = F.forall(c, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("bigint").alias("id"), F.transform(c, lambda v: F.floor(v * scale).cast("bigint") + offset).alias("x")
    )


def incremental_spectrum(points: DataFrame, width: int, centre: np.ndarray) -> Spectrum:
    """The spectrum of all vectors, from those of the partitions. ``centre`` is subtracted first: any
    vector near the mean keeps the numbers small."""

    def row(part: int, s: Spectrum) -> dict:
        return {"part": [part], "n": [s.n], "mean": [s.mean], "values": [s.values], "basis": [s.basis.ravel()]}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            for x in _rows(batch["x"], width) - centre:
                own.add(x)
        if own.n:
            yield pa.RecordBatch.from_pydict(row(TaskContext.get().partitionId(), own))

    def merge(key: tuple, parts: pa.Table) -> pa.Table:
        total = Spectrum.empty(width)
        for part in parts.sort_by("part").to_pylist():
            total.merge(Spectrum(part["n"], *(np.array(part[c]) for c in ("mean", "values")), np.array(part["basis"]).reshape(width, width)))
        return pa.table(row(key[0].as_py(), total))

    spectra = stored(points.select("x").mapInArrow(grow, SPECTRUM), "spectra")
    most = spectra.agg(F.max("part")).first()[0]
    while most:
        spectra = spectra.groupBy(F.floor(F.col("part") / TOGETHER).alias("into")).applyInArrow(merge, SPECTRUM)
        most //= TOGETHER
    found = spectra.first()
    return Spectrum(found["n"], np.array(found["mean"]), np.array(found["values"]), np.array(found["basis"]).reshape(width, width))


def refine(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray, k: int, passes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors of a symmetric matrix, by Rayleigh-Ritz
    steps. ``product`` multiplies the matrix by some directions; ``start`` holds directions near the
    leading eigenvectors. The residuals join the directions until they no longer halve."""
    basis = np.linalg.qr(start)[0]
    image, last = product(basis), np.inf
    for n in range(passes):
        small = basis.T @ image
        values, inner = np.linalg.eigh((small + small.T) / 2)
        values, inner = values[::-1][:k], inner[:, ::-1][:, :k]
        vectors = basis @ inner
        residuals = image @ inner - vectors * values
        size = np.linalg.norm(residuals, axis=0).max()
        room = min(k, len(basis) - basis.shape[1])
        if size == 0 or size > last / 2 or room == 0 or n == passes - 1:
            break
        last = size
        more = residuals / np.maximum(np.linalg.norm(residuals, axis=0), np.finfo(float).tiny)
        for _ in range(2):  # twice, to be orthogonal to rounding
            more -= basis @ (basis.T @ more)
            more = np.linalg.qr(more)[0]
        more = more[:, :room]
        basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
    return values, vectors / np.linalg.norm(vectors, axis=0)


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``<id_col>, component, n, deviation, whitened, explained, identity_error`` for every vector and
    each of the leading ``components``.

    Of the ``n`` vectors, ``deviation`` is the sum over dimensions of (n x - S)^2 with S the sum of all
    x; ``whitened`` is the projection on the component over its standard deviation; ``explained`` is the
    component's share of the variance. ``identity_error`` is how far the whitened values' covariance is
    from the identity anywhere.
    """
    schema = f"`{id_col}` bigint, {OUT}"
    points = stored(whole_steps(vectors, id_col, vector_col, scale, offset), "whitening")
    n, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    nothing = points.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    if not width:
        return nothing
    points = points.select("id", F.concat("x", F.array_repeat(F.lit(offset).cast("bigint"), width - F.size("x"))).alias("x"))
    sums = _total(points, width, lambda x: x.sum(0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    k = min(components, width)
    spectrum = incremental_spectrum(points, width, np.round(sums / n))
    trace = float(_total(points, width, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            away = centred(x)
            return away.T @ (away @ directions)

        return _total(points, width, part).reshape(directions.shape) / n

    start = spectrum.basis[:, ::-1][:, : min(width, 2 * k)]
    values, axes = refine(product, start, k)
    varies = values > 1e-12 * trace
    if not varies.any():
        return nothing
    values, axes = values[varies], axes[:, varies]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(values))])  # one sign for all rows and runs
    scaled, k = axes / np.sqrt(values), len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.r_[w.sum(0), (w.T @ w).ravel()]

    found = _total(points, width, moments) / n
    error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch["x"], width)
            away = n * x - sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = np.where(fits[:, None], away, 0)
            deviation = (deviation * deviation).sum(1)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=~fits[rows]),
                 pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(values / trace, len(x)))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained"],
            )

    return points.mapInArrow(project, schema).withColumn("identity_error", F.lit(error))
