"""Whitening of embeddings by a bidiagonal qd solver.

Whitened vectors have uncorrelated entries of unit variance, so that no few
directions dominate inner products. The directions come from the singular values
of the centred rows, never from a covariance matrix, whose squared values would
lose half the digits: tasks reduce their rows to triangular factors by blockwise
QR, factors are reduced again until one is left, and that one, as wide as a
vector however many rows there are, is made bidiagonal by Householder
reflections. The dqds iteration then finds its singular values to full relative
accuracy and twisted factorisations find the vectors.

Vectors are lists of whole numbers, so that means and distances are exact. Rows
whose vector is null, holds nulls, or has another length than most take no part.
Directions without variance are left out, so few or equal rows give fewer
components, and a table without usable rows gives none. Repeated rows count each
time and keep their results each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

COMPONENTS = 32
BLOCK_ROWS = 4096
FACTORS = 16
EPS = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """Fitted on ``n`` rows with per-entry ``sums``: unit directions as columns of ``axes``, their variances, and that of all."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exactly."""
        return self.n * rows - self.sums

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (self.deviations(rows) / self.n) @ self.axes / np.sqrt(self.variances)


def whole_vectors(df: DataFrame, column: str, scale: float, offset: int = 0) -> DataFrame:
    """Replace real vectors by whole numbers, ``floor(scale * x) + offset``.

    Null vectors and those with null or non-finite entries are dropped; so are
    those with entries of 2^40 or more, which exact sums could not hold.
    """
    # NaN is larger than every number here, so it becomes null as well.
    whole = lambda x: F.when(F.abs(x) < 2.0**40 / scale, F.floor(x.cast("double") * scale) + F.lit(offset))
    return df.withColumn(column, F.transform(column, whole)).where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull()))


def _blocks(batches: Iterator[pa.RecordBatch], at: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            piece = batch.slice(start, BLOCK_ROWS)
            yield piece, piece.column(at).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(df: DataFrame, run, kind: str) -> list:
    """Sum the lists that ``run`` returns for each partition, place by place."""
    places = df.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return [r["total"] for r in places.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()]


def _usable(df: DataFrame, column: str, width: int | None = None) -> DataFrame:
    """Rows whose vectors have no nulls and, if given, that ``width``."""
    sound = df.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull()))
    return sound if width is None else sound.where(F.size(column) == width)


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The factor R of the centred rows of all partitions, reduced in three steps of bounded size."""
    width = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], names=["factor"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((n * x - sums) / n for _, x in _blocks(batches, 0, width))

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(f.as_py()).reshape(-1, width) for batch in batches for f in batch.column(0))

    first = vectors.mapInArrow(rows, "factor binary")
    second = first.repartition(FACTORS).mapInArrow(factors, "factor binary")
    # One row per task of the step before: at most FACTORS, whatever the number of vectors.
    last = second.coalesce(1).mapInArrow(factors, "factor binary").first()["factor"]
    factor = np.frombuffer(last).reshape(-1, width)
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def _reflect(a: np.ndarray, *others: np.ndarray) -> None:
    """Clear the first column of ``a`` below its head by a reflection, applied to ``others`` from the left as well."""
    w = a[:, 0].copy()
    w[0] += math.copysign(np.linalg.norm(w), w[0])
    length = np.linalg.norm(w)
    if length:
        w /= length
        for x in (a, *others):
            x -= np.outer(2 * w, w @ x)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and the orthogonal V with ``U.T @ r @ V`` bidiagonal."""
    a, v = r.copy(), np.eye(len(r))
    for k in range(len(r)):
        _reflect(a[k:, k:])
        if k < len(r) - 2:
            _reflect(a[k:, k + 1 :].T, v[:, k + 1 :].T)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    Each step shifts by a lower bound of the smallest value left, so that no
    subtraction loses digits; a value is final once its last coupling vanishes.
    """
    found, blocks = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (shift + min(q[i], q[i + 1])) or e[i] < 1e-300), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shift))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            tau = 0.0
            if all(q):
                # The trace of the inverse is at least the largest of its eigenvalues.
                part = trace = 1 / q[0]
                for i in range(1, len(q)):
                    part = (1 + e[i - 1] * part) / q[i]
                    trace += part
                tau = (1 - 4 * len(q) * EPS) / trace
            while True:
                new_q, new_e, d = [], [], q[0] - tau
                for i in range(len(e)):
                    new_q.append(d + e[i])
                    ratio = q[i + 1] / new_q[-1]
                    new_e.append(e[i] * ratio)
                    d = d * ratio - tau
                    if d < 0:
                        break
                if d >= 0:
                    break
                tau = tau / 2 if tau > EPS * min(q) else 0.0
            q, e, shift = [*new_q, d], new_e, shift + tau
        found += [x + shift for x in q]
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, ratios: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors z for which ``B.T @ B @ z - value * z`` is small, the best one first.

    ``q`` and ``ratios`` are the pivots and multipliers of B.T @ B. A stationary
    factorisation from above and a progressive one from below meet at a twist.
    """
    n = len(q)
    tiny = EPS**2 * max(value, q.max())
    above, below, s, p = np.zeros(n), np.zeros(n), np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + q[i] or tiny
        above[i] = q[i] * ratios[i] / pivot
        s[i + 1] = above[i] * ratios[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = q[i] * ratios[i] ** 2 + p[i + 1] or tiny
        below[i] = ratios[i] * q[i] / pivot
        p[i] = p[i + 1] * q[i] / pivot - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -above[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -below[i] * z[i]
        yield z / np.linalg.norm(z)


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for the given squared singular values, as columns."""
    if not len(values):
        return np.zeros((len(diagonal), 0))
    safe = np.where(np.abs(diagonal) > EPS * np.abs(diagonal).max(), diagonal, EPS * np.abs(diagonal).max())
    q, ratios = safe**2, upper / safe[:-1]
    found = np.zeros((len(q), len(values)))
    for k, value in enumerate(values):
        # Vectors of values that nearly coincide are not orthogonal by themselves.
        close = found[:, :k][:, np.abs(values[:k] - value) < 1e-3 * value]
        best, kept = None, 0.0
        for z in _twisted(q, ratios, value):
            for _ in range(2):
                z = z - close @ (close.T @ z)
            length = np.linalg.norm(z)
            if length > kept:
                best, kept = z / length, length
            if kept > 0.1:
                break
        for _ in range(2):
            best = best - close @ (close.T @ best)
        found[:, k] = best / np.linalg.norm(best)
    return found


def fit_whitening(df: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Find the directions of largest variance of all rows; None if no row is usable."""
    widths = _usable(df, column).groupBy(F.size(column).alias("width")).count()
    most = widths.where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return None
    width, n = most["width"], most["count"]
    rows = _usable(df, column, width).select(column)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(0) for _, x in _blocks(batches, 0, width)), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    total = np.array(_summed(rows, sums, "long"), np.int64)
    factor = triangular_factor(rows, n, total)
    diagonal, upper, v = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    values = values[:components][values[:components] > values[0] * width * EPS]
    return Whitening(n, total, v @ singular_vectors(diagonal, upper, values), values / n, float((factor**2).sum()) / n)


def identity_error(df: DataFrame, column: str, model: Whitening) -> float:
    """Largest entry by which the covariance of all whitened rows differs from the identity."""
    width, k = model.axes.shape

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, rows in _blocks(batches, 0, width):
            white = model.apply(rows)
            total += np.vstack([white.sum(0), white.T @ white])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    total = np.array(_summed(_usable(df, column, width).select(column), moments, "double")).reshape(k + 1, k) / model.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)).max()) if k else 0.0


def _squared_lengths(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where one exceeds a 64-bit number."""
    if not deviations.size or int(np.abs(deviations).max()) ** 2 * deviations.shape[1] < 2**63:
        return pa.array((deviations**2).sum(1), pa.int64())
    exact = (deviations.astype(object) ** 2).sum(1)
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whitened(df: DataFrame, column: str, id_column: str, model: Whitening) -> DataFrame:
    """The whitened vector of each usable row, and ``n`` squared times its squared distance from the mean."""
    width, k = model.axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _blocks(batches, 1, width):
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * k)
            vectors = pa.ListArray.from_arrays(ends, pa.array(model.apply(rows).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _squared_lengths(model.deviations(rows)), vectors], names=[id_column, "deviation", "whitened"])

    rows = _usable(df, column, width).select(id_column, column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the 32 strongest components, with what each explains."""
    rows = whole_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 64, 1_000_000)
    model = fit_whitening(rows, "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    error = identity_error(rows, "embedding", model)
    explained = F.array(*[F.lit(float(x)) for x in model.variances / (model.total or 1)])
    return whitened(rows, "embedding", "vec_id", model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
