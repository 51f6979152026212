"""Whiten embeddings: rotate them to their strongest directions, each with variance one.

Spark gathers the mean and the covariance of all distinct vectors. The leading
eigenvectors come from contour integration (FEAST): an interval that holds the largest
eigenvalues is found by inertia counts; a few complex shifted solves on a circle around
it turn random vectors into a basis of the wanted directions; Rayleigh-Ritz extracts the
components; and the inertia counts at both ends prove that none is missing.

Only sums reach Spark's driver: their size depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import stored


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its elimination."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * (np.abs(a).max(initial=0.0) or 1.0)
    positive = 0
    while len(a):
        p = int(np.argmax(np.abs(np.diag(a))))
        pivot = a[p, p] if abs(a[p, p]) > tiny else tiny
        positive += pivot > 0
        column = np.delete(a[p], p)
        a = np.delete(np.delete(a, p, 0), p, 1) - np.outer(column, column) / pivot
    return positive


def leading_interval(matrix: np.ndarray, k: int) -> tuple[float, float, int]:
    """An interval with the ``k`` largest eigenvalues, and how many it holds (more than ``k`` if some are equal)."""
    bound = float(np.abs(matrix).sum(1).max()) * 1.01
    low, high = -0.01 * bound, bound
    inside = len(matrix)
    while inside != k and high - low > 1e-12 * bound:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= k:
            low, inside = middle, above
        else:
            high = middle
    below, top = low, bound
    while top - below > 0.02 * bound and top - below > 0.2 * (top - low):
        middle = (below + top) / 2
        below, top = (middle, top) if eigenvalues_above(matrix, middle) else (below, middle)
    return low, top, inside - eigenvalues_above(matrix, top)


def leading_eigenpairs(matrix: np.ndarray, k: int, points: int = 8, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive semidefinite matrix, falling, and their unit eigenvectors."""
    if not k or not matrix.any():
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    low, high, inside = leading_interval(matrix, k)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(points)
    turns = radius * np.exp(0.5j * np.pi * (nodes + 1))
    basis = np.random.default_rng(5).standard_normal((len(matrix), min(len(matrix), 2 * inside + 8)))
    for _ in range(rounds):
        solved = [w / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(len(matrix)) - matrix, basis)).real
                  for turn, w in zip(turns, weights)]
        basis, _ = np.linalg.qr(sum(solved))
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        vectors = basis[:, found]
        error = np.abs(matrix @ vectors - vectors * values[found]).max(initial=0.0)
        if len(found) == inside and error <= 1e-13 * high * len(matrix) ** 0.5:
            vectors = vectors[:, :k]
            return values[found][:k], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(k)])
    raise ArithmeticError(f"found {len(found)} of {inside} eigenvalues between {low} and {high}")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` as it is, or as Python integers where sums of its products with ``factor`` could exceed 64 bits."""
    return x if int(np.abs(x).max(initial=1)) * factor * max(x.shape) < 2**62 else x.astype(object)


def total(points: DataFrame, dimensions: int) -> list[int]:
    """Exact sum of the integer vectors in column ``x``, per dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dimensions, object)
        for batch in batches:
            sums = sums + _exact(_matrix(batch.column(0)), 1).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int32()),
                                          pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))],
                                         ["dimension", "total"])

    rows = points.select("x").mapInArrow(add, "dimension int, total decimal(38,0)")
    sums = dict(rows.groupBy("dimension").agg(F.sum("total")).collect())
    return [int(sums.get(d, 0)) for d in range(dimensions)]


def covariance(points: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the centred vectors in column ``x`` projected on the columns of ``basis``."""
    size = basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch.column(0)) - mean) @ basis
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(products.ravel())],
                                         ["cell", "product"])

    rows = points.select("x").mapInArrow(multiply, "cell int, product double")
    sums = dict(rows.groupBy("cell").agg(F.sum("product")).collect())
    return np.array([sums.get(c, 0.0) for c in range(size * size)]).reshape(size, size) / n


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Coordinates of every vector along the strongest directions of all distinct vectors.

    ``vectors`` has ``vec_id`` and ``embedding``. Every entry ``c`` becomes the integer
    ``floor(scale * c)``; mean and covariance are those of the distinct integer vectors.
    Returns, per row and ``component`` (from 1, by falling variance): ``n`` (distinct
    vectors), ``deviation`` (exact squared distance from the mean, times n squared; null
    beyond 38 digits), ``whitened`` (the coordinate, over its standard deviation),
    ``explained`` (share of the whole variance) and ``identity_error`` (how far the
    measured covariance of ``whitened`` is from the identity matrix, at its worst entry).

    Vectors that are null or hold a null or non-finite entry are left out. A vector
    shorter than the longest counts as if it ended in zeros. Repeated rows all get
    their result. A component without variance has a null ``whitened``, and an
    ``explained`` of 0. No vectors give no rows.
    """
    v = F.col("embedding")
    usable = vectors.select("vec_id", "embedding").where(
        F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)))
    dimensions = usable.agg(F.max(F.size(v)).alias("d")).first()["d"] or 0
    fit = stored(usable.select(_integers(v, scale, dimensions).alias("x")).distinct(), "distinct-vectors")
    n = fit.count()
    sums = total(fit, dimensions)
    mean = np.array([s / n if n else 0.0 for s in sums])
    spread = covariance(fit, n or 1, mean, np.eye(dimensions))
    values, directions = leading_eigenpairs(spread, min(components, dimensions))
    real = values > 1e-12 * np.trace(spread)
    basis = directions[:, real] / np.sqrt(values[real])
    error = float(np.abs(covariance(fit, n or 1, mean, basis) - np.eye(basis.shape[1])).max(initial=0.0))
    explained = [float(e / np.trace(spread)) if r else 0.0 for e, r in zip(values, real)]

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def place(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        largest = max(map(abs, sums), default=0)
        wide = _exact(x, max(largest, int(np.abs(x).max(initial=0))))
        squares, products = (wide * wide).sum(1).astype(object), (wide * np.array(sums, wide.dtype)).sum(1).astype(object)
        deviation = n * n * squares - 2 * n * products + sum(s * s for s in sums)
        coordinates = np.full((len(x), len(real)), np.nan)
        coordinates[:, real] = (x - mean) @ basis
        ends = pa.array(np.arange(len(x) + 1) * len(real), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array([Decimal(int(d)) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
             pa.ListArray.from_arrays(ends, pa.array(coordinates.ravel(), from_pandas=True))], ["deviation", "whitened"])

    placed = usable.select("vec_id", place(_integers(v, scale, dimensions)).alias("at"))
    return placed.select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))


def _integers(v: Column, scale: float, dimensions: int) -> Column:
    """The scaled entries as integers, with zeros up to the given number of dimensions."""
    whole = F.transform(v, lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    return F.concat(whole, F.array_repeat(F.lit(0).cast("bigint"), F.lit(dimensions) - F.size(v)))
