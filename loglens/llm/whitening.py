"""Whitened embeddings: uncorrelated components of equal variance.

The covariance of all vectors is summed up in Spark.  It is then taken
apart by spectral divide and conquer: the polar decomposition of the
covariance, shifted by a value between its eigenvalues, gives projectors
on the directions above and below the shift, and each part is split
further until single components are left.  The components, a small
matrix, go to every task, which projects its vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import stored
from loglens.llm.vectors import is_complete, longest, matrix, padded

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric matrix ``a``, by dynamically weighted Halley steps on QR decompositions.

    Its eigenvalues are the signs of those of ``a``.  The weights come
    from ``low``, a bound below the singular values of the iterate.
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while True:
        root = (4 * (1 - low**2) / low**4) ** (1 / 3)
        weight = np.sqrt(1 + root)
        first = weight + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * weight)) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(size)]))
        step = second / third * x + (first - second / third) / np.sqrt(third) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        low = min(1.0, low * (first + second * low**2) / (1 + third * low**2))
        # Steps converge cubically: after one this small, the next changes nothing.
        if np.linalg.norm(step - x) <= EPS ** (1 / 3) and low > 1 - 1e-8:
            return step
        x = step


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces of ``a`` above and below a value between its eigenvalues."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    # The median of the diagonal parts evenly; near the mean there are always eigenvalues on both sides.
    shifts = [np.median(np.diag(a)), *(mean + spread * turn / (8 * size) for turn in (0, 1, -1, 2, -2, 3, -3))]
    draw = np.random.default_rng(size)
    for shift in shifts:
        above = (np.eye(size) + polar_factor(a - shift * np.eye(size))) / 2
        rank = int(np.rint(np.trace(above)))
        # An eigenvalue at the shift itself belongs to neither side, and the projector is none.
        if 0 < rank < size and np.linalg.norm(above @ above - above) <= 1e-10 * size:
            bases = []
            for projector, columns in ((above, rank), (np.eye(size) - above, size - rank)):
                basis, _ = np.linalg.qr(projector @ draw.normal(size=(size, columns)))
                bases.append(np.linalg.qr(projector @ basis)[0])
            return bases[0], bases[1]
    raise ArithmeticError("no value parts the eigenvalues")


def spectrum(a: np.ndarray, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a`` in falling order, and their unit eigenvectors as columns.

    Parts whose other entries are below ``least``, the rounding error of
    the whole matrix, count as diagonal.
    """
    least = EPS * np.linalg.norm(a) if least is None else least
    values = np.diag(a)
    if np.linalg.norm(a - np.diag(values)) <= least:
        order = np.argsort(-values, kind="stable")
        return values[order], np.eye(len(a))[:, order]
    found = []
    for basis in split(a):
        part = basis.T @ a @ basis
        values, vectors = spectrum((part + part.T) / 2, least)
        found.append((values, basis @ vectors))
    values = np.concatenate([v for v, _ in found])
    order = np.argsort(-values, kind="stable")
    return values[order], np.hstack([v for _, v in found])[:, order]


class Moments(NamedTuple):
    """Number of vectors, the sum of each entry and their covariance (divisor: the number)."""

    n: int
    sums: list
    covariance: np.ndarray


def moments(rows: DataFrame, vector: str) -> Moments:
    """Moments of equally long vectors; sums of whole numbers are exact.

    The vectors are centred before they are multiplied, so that a large
    common part costs no precision.  Only matrices of the size of the
    covariance leave the tasks.
    """
    sums = rows.select(F.posexplode(vector).alias("at", "entry")).groupBy("at")
    sums = sorted(sums.agg(F.sum("entry").alias("sum"), F.count(F.lit(1)).alias("n")).collect())
    size, n = len(sums), sums[0]["n"] if sums else 0
    centre = np.array([float(s["sum"]) / n for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            apart = matrix(batch.column(0)) - centre
            total += apart.T @ apart
        yield pa.RecordBatch.from_pydict({"row": list(range(size)), "entries": list(total)})

    parts = rows.select(vector).mapInArrow(multiply, "row bigint, entries array<double>") if size else None
    total = np.zeros((size, size))
    if size:
        for r in parts.select("row", F.posexplode("entries").alias("at", "entry")).groupBy("row", "at").agg(F.sum("entry")).collect():
            total[r[0], r[1]] = r[2]
    return Moments(n, [s["sum"] for s in sums], total / max(1, n))


class Whitening(NamedTuple):
    """A fitted transformation: the moments of the fit, and ``components`` as columns with their ``variances``."""

    fit: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that each component has."""
        return self.variances / np.trace(self.fit.covariance)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose vector is complete; shorter vectors get zeros at their end."""
    kept = rows.where(is_complete(F.col(vector)))
    return kept.withColumn(vector, padded(F.col(vector), longest(kept, vector)))


def fitted(rows: DataFrame, vector: str, most: int) -> Whitening:
    """The ``most`` strongest components of ``usable`` rows.

    Directions without variance, up to rounding, are no components, so that
    equal vectors or an empty table have none.
    """
    fit = moments(rows, vector)
    values, vectors = spectrum(fit.covariance) if fit.n else (np.zeros(0), np.zeros((0, 0)))
    count = min(most, int((values > EPS * len(values) * values[:1].sum()).sum()))
    return Whitening(fit, vectors[:, :count], values[:count])


def whitened(vector: str, model: Whitening) -> Column:
    """The vector of each row on the components of ``model``, each divided by the root of its variance."""
    centre = np.array([float(s) / model.fit.n for s in model.fit.sums])
    scaled = model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list((matrix(vectors) - centre) @ scaled), pa.list_(pa.float64()))

    return project(F.col(vector))


def deviation(vector: str, fit: Moments) -> Column:
    """Squared distance between n times a vector of whole numbers and the sum of all n vectors; exact, null beyond 64 bits."""
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    apart = F.zip_with(F.col(vector), sums, lambda x, s: (x * F.lit(fit.n) - s).cast("decimal(38,0)"))
    total = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    return total.try_cast("bigint")


def whitened_components(rows: DataFrame, key: str, vector: str, most: int = 8) -> DataFrame:
    """One row per row of ``rows`` and component, for vectors of whole numbers.

    Columns: ``key``, component (from 1, by falling variance), n (vectors
    in the fit), ``deviation``, whitened, explained (the component's share
    of the variance) and identity_error, the largest difference between
    the covariance of the result and the identity.  Rows with an incomplete
    vector are left out and do not count; repeated rows count each time.
    """
    rows = stored(usable(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector"), "whitening-vectors")
    model = fitted(rows, "vector", most)
    if not len(model.variances):
        rows, values = rows.limit(0), F.array().cast("array<double>")
    else:
        values = whitened("vector", model)
    out = stored(rows.select("key", deviation("vector", model.fit).alias("deviation"), values.alias("whitened")), "whitened")
    covariance = moments(out, "whitened").covariance
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    shares = F.array(*[F.lit(float(s)) for s in model.explained]) if len(model.variances) else F.array().cast("array<double>")
    return out.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(model.fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
