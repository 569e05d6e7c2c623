"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Spark sums up the covariance of all distinct vectors.  It has one row per
dimension, so its eigenvectors are found on the driver, by contour integration:
the resolvent of the matrix, integrated around an interval, is the projector on
the eigenvectors of the eigenvalues inside.  A quadrature of a few shifted
solves applies it to some random vectors, a Rayleigh-Ritz step takes the
eigenvectors out, and both are repeated until they settle.  The signs of a
factorisation (the inertia) tell how many eigenvalues lie above a given number:
this places the intervals in gaps and proves that no eigenvalue was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

#: Vectors are rounded down to a grid of 1 / STEPS and shifted by OFFSET, so that sums are exact in any order.
STEPS = 64
OFFSET = 1_000_000
#: Eigenvalues that one contour encloses, if gaps allow; points of its quadrature; rounds before giving up.
PER_CONTOUR = 8
NODES = 12
MAX_ROUNDS = 200


class NotConverged(ArithmeticError):
    """Raised when a contour doesn't yield the number of eigenvectors that the inertia asks for."""


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from the signs of its pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(np.argmax(size - np.diag(np.diag(size))), size.shape)
        k = int(np.argmax(np.diag(size)))
        if not size.any():
            break
        # A pivot of two rows has an eigenvalue of either sign, as its entries off the diagonal dominate.
        pivot = [k] if i == j or size[k, k] >= 0.64 * size[i, j] else [i, j]
        block = rest[np.ix_(pivot, pivot)]
        count += int(block[0, 0] > 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return count


def eigenvalue(matrix: np.ndarray, place: int, top: float) -> float:
    """The eigenvalue at a place from the largest (1), halving an interval by inertia; ``top`` bounds all sizes."""
    low, high = -top, top
    while high - low > 1e-11 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= place else (low, middle)
    return (low + high) / 2


def inside_contour(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors (columns) of the ``count`` eigenvalues between ``low`` and ``high``."""
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - points))
    shifts = (low + high) / 2 + (high - low) / 2 * turns
    resolvents = np.linalg.inv(shifts[:, None, None] * np.eye(len(matrix)) - matrix)
    projector = np.tensordot(weights * turns, resolvents, 1).real
    vectors = np.random.default_rng(13).standard_normal((len(matrix), min(len(matrix), 2 * count + 4)))
    last = np.inf
    for _ in range(MAX_ROUNDS):
        basis = np.linalg.qr(projector @ vectors)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        errors = np.abs(matrix @ vectors - vectors * values).max(0)
        # Vectors left over from outside may have a value inside, but never solve the equation.
        errors[(values <= low) | (values >= high)] = np.inf
        best = np.argsort(errors)[:count]
        error = errors[best].max()
        # Rounding sets a floor: the vectors are as good as they get once the error stops falling.
        if error < 1e-11 * high and error >= last / 2:
            return vectors[:, best]
        last = error
    raise NotConverged(f"fewer than {count} eigenvectors between {low} and {high}")


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance above zero, and their eigenvectors as columns."""
    top = float(np.abs(matrix).sum(1).max(initial=0)) * 1.001
    varied = count_above(matrix, 1e-12 * top) if top else 0
    count = min(count, varied)
    found, have, high = [np.empty((len(matrix), 0))], 0, top
    while have < count:
        place = min(have + PER_CONTOUR, count)
        value = eigenvalue(matrix, place, top)
        # Equal eigenvalues stay in one contour.
        while (below := eigenvalue(matrix, place + 1, top) if place < len(matrix) else -top) > value - 1e-9 * top:
            place, value = place + 1, below
        low = (value + below) / 2
        found.append(inside_contour(matrix, low, high, place - have))
        have, high = place, low
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turned)[:, ::-1][:, :count]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance(points: DataFrame, n: int, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of all points less their mean, times a projection."""
    size = projection.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = (as_matrix(batch["x"]) - mean) @ projection
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    cells = points.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(size * size)
    for row in cells.collect():
        out[row.cell] = row.total / n
    return out.reshape(size, size)


def whiten(df: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Add ``component, n, deviation, whitened, explained, identity_error``; a row per vector and component.

    Entries are taken on the grid of ``STEPS``.  Equal vectors count once in the
    fit, ``n`` says how many there are.  ``deviation`` is n**2 times the squared
    distance from the mean (NULL beyond 64 bits), ``whitened`` the vector's place
    along the component in standard deviations, ``explained`` the component's
    share of the variance, ``identity_error`` how far the covariance of all
    whitened vectors is from the identity at most.

    Vectors that are NULL or hold a NULL, NaN or infinite entry are dropped, and
    so are those of another length than most.  Components without variance are
    left out, so equal vectors alone, or none, give no rows.  Columns already
    called like a result are replaced.
    """
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    on_grid = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = df.where(good).select("*", on_grid.alias("x"))
    fit = materialize(rows.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (0, 0)
    fit = fit.where(F.size("x") == size)
    sums = [int(s) for s in fit.agg(*[F.sum(F.get("x", i)) for i in range(size)]).first()] if size else []
    mean = np.array([s / n for s in sums])
    matrix = covariance(fit, n, mean, np.eye(size))
    values, vectors = largest_components(matrix, components)
    to_white = vectors / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, mean, to_white) - np.eye(len(values))).max(initial=0))

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            x = as_matrix(vectors)
            apart = n * x - np.array(sums, np.int64)
            fits = np.square(apart.astype(float)).sum(1) < 2.0 ** 63
            deviation = pa.array(np.square(apart).sum(1), mask=~fits)
            white = ((x - mean) @ to_white).ravel()
            ends = pa.array(np.arange(len(x) + 1) * to_white.shape[1], pa.int32())
            yield pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, pa.array(white))],
                                             ["deviation", "whitened"])

    shares = F.lit((values / np.trace(matrix)).tolist()).cast("array<double>")
    kept = [c for c in df.columns if c not in names]
    placed = rows.where(F.size("x") == size).select(*kept, place("x").alias("__placed"))
    return placed.select(*kept, "__placed.deviation", F.posexplode("__placed.whitened").alias("__at", "whitened")).select(
        *kept, (F.col("__at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "__at").alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 strongest components."""
    return whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding")).drop("embedding")
