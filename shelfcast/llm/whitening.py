"""Whiten vectors with an exact covariance, found by polarisation.

Components are put on a grid, so that all sums are whole numbers. For every dimension and for every sum
of two dimensions the squares of the centred values are added up; since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, the differences give every covariance without a product
of two dimensions and without rounding. The table of covariances has one row per pair of dimensions,
whatever the number of vectors, and is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

STEPS = 64  # grid steps in 1.0
OFFSET = 1_000_000
REACH = 2**28  # grid values end this far from the offset


def on_grid(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers for the components, in steps of 1/64; those beyond 4 million count as 4 million."""
    return np.clip(np.floor(STEPS * vectors), -REACH, REACH).astype(np.int64) + OFFSET


def exact_squares(values: np.ndarray, axis: int) -> np.ndarray:
    """Sums of the squares of whole numbers, in Python's integers where 64 bits could overflow."""
    largest = int(np.abs(values).max(initial=0))
    if largest**2 * max(1, values.shape[axis]) >= 2**63:
        values = values.astype(object)
    return (values * values).sum(axis=axis)


def square_sums(centred: np.ndarray) -> np.ndarray:
    """For each pair of columns, also of a column and itself, the sum of their sum's squares."""
    width = centred.shape[1]
    out = np.zeros((width, width), object)
    for i in range(width):
        out[i, i:] = exact_squares(centred[:, i:] + centred[:, i:i + 1], axis=0)
    return out


@dataclass
class Whitening:
    """How vectors of one length are whitened: ``n`` of them, their exact sums, and the components."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # a column for each component, divided by its standard deviation
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from the mean, as whole numbers from the rounded mean and the rest of it."""
        middle = self.sums // self.n  # Python's integers
        return x - middle.astype(np.int64), self.sums - middle * self.n

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """The exact sum over dimensions of ``(n * x - sums)**2``."""
        near, rest = self.centred(x)
        if self.n * (2 * REACH + 1) >= 2**63:
            near = near.astype(object)
        return exact_squares(near * self.n - rest.astype(near.dtype), axis=1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        near, rest = self.centred(x)
        return (near - (rest / self.n).astype(float)) @ self.axes


def solve(n: int, sums: np.ndarray, middle: np.ndarray, squares: np.ndarray, components: int) -> Whitening:
    """The whitening that follows from :func:`square_sums` of all distances from ``middle``."""
    rest = sums - middle.astype(object) * n
    pairs = rest[:, None] + rest[None, :]
    variance = squares * n - pairs * pairs  # of each pair's sum, times n squared
    own = np.diag(variance) // 4  # a dimension added to itself has four times its variance
    upper = np.triu(np.vectorize(lambda v: float(Fraction(v, 2 * n * n)))(variance - own[:, None] - own[None, :]))
    covariance = upper + np.triu(upper, 1).T
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1.0, 1.0)
    total = np.trace(covariance)
    spread = values > total * len(values) * 1e-14
    with np.errstate(invalid="ignore", divide="ignore"):
        scaled = np.where(spread, axes / np.sqrt(np.where(spread, values, 1.0)), np.nan)
        explained = np.where(total > 0, np.maximum(values, 0.0) / total, np.nan)
    return Whitening(n, sums, scaled, explained)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of a batch with vectors of equal length: the length, their places and the vectors."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        flat = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield int(length), rows, flat.astype(np.float64).reshape(len(rows), length)


def _totals(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sum over all vectors of the upper triangle of ``part``, a matrix, for each length of vector."""
    schema = f"length long, i long, j long, s {kind}"
    exact = kind.startswith("decimal")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, rows in _by_length(batch):
                found[length] = found.get(length, 0) + part(rows)
        for length, matrix in found.items():
            i, j = np.nonzero(np.triu(np.ones(matrix.shape)))
            values = matrix[i, j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), length)), pa.array(i), pa.array(j),
                 pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0)) if exact else pa.array(values)],
                names=["length", "i", "j", "s"])

    out: dict[int, np.ndarray] = {}
    for length, i, j, s in vectors.mapInArrow(add, schema).groupBy("length", "i", "j").agg(F.sum("s")).collect():
        # at most one row for each pair of dimensions
        out.setdefault(length, np.zeros((length + 1, length + 1), object))[i, j] = int(s) if exact else s
    return out


def fit_whitening(vectors: DataFrame, components: int = 32) -> dict[int, Whitening]:
    """The whitening of the vectors of each length."""
    whole = "decimal(38,0)"
    sums = {length: (int(m[0, length]), m[0, :length]) for length, m in _totals(
        vectors, lambda rows: np.append(on_grid(rows).sum(axis=0), len(rows))[None, :].astype(object), whole).items()}
    middles = {length: (s // n).astype(np.int64) for length, (n, s) in sums.items()}
    squares = _totals(vectors, lambda rows: square_sums(on_grid(rows) - middles[rows.shape[1]]), whole)
    return {length: solve(n, s, middles[length], squares[length][:length, :length], components)
            for length, (n, s) in sums.items()}


def finite_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has components, all of them finite numbers."""
    vector = table[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite & (F.size(vector) > 0)).select(table[id_col].alias("id"), vector.cast("array<double>").alias("vector"))


def whiten(table: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Turn vectors into uncorrelated components of variance 1, the most telling first.

    Columns: ``id_col``, ``n`` vectors fitted, their ``deviation`` from the mean (the exact sum over
    dimensions of ``(n * x - sum)**2`` on the grid), ``whitened`` and ``explained``, the share of all
    variance, both with an entry per component.

    Vectors that are null, empty or hold a null, NaN or infinite component are left out. Repeated rows
    count as often as they occur. Vectors of different lengths are fitted apart. A component without
    variance has NaN in ``whitened``.
    """
    vectors = finite_vectors(table, id_col, vector_col)
    fitted = fit_whitening(vectors, components)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, found in _by_length(batch):
                fit, x = fitted[length], on_grid(found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows)), pa.array(np.full(len(rows), fit.n)),
                    pa.array([Decimal(int(v)) for v in fit.deviation(x)], pa.decimal128(38, 0)),
                    pa.array(list(fit.whitened(x)), pa.list_(pa.float64())),
                    pa.array([fit.explained] * len(rows), pa.list_(pa.float64()))],
                    names=[id_col, "n", "deviation", "whitened", "explained"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"`{id_col}` {id_type}, n long, deviation decimal(38,0), "
                                   "whitened array<double>, explained array<double>")


def identity_error(white: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry."""
    def moments(rows: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.nan_to_num(rows), np.ones(len(rows))])
        return rows.T @ rows

    worst = 0.0
    for m in _totals(white.select(F.col("whitened").alias("vector")), moments, "double").values():
        m = m.astype(float)
        varied = np.flatnonzero(np.diag(m)[:-1])
        mean = m[:-1, -1] / m[-1, -1]
        apart = np.triu(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean) - np.eye(len(mean)))
        worst = max(worst, np.abs(apart[np.ix_(varied, varied)]).max(initial=0.0))
    return float(worst)


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, a row for each."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    error = identity_error(white)
    each = white.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select("vec_id", (F.col("pos") + 1).alias("component"), "n",
                       F.expr("try_cast(deviation as long)").alias("deviation"),
                       F.nanvl("col.whitened", F.lit(None)).alias("whitened"), "col.explained",
                       F.lit(error).alias("identity_error"))
