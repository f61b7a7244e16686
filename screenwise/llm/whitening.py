"""Whiten embeddings: uncorrelated components of variance one, by falling variance.

Two passes over the vectors give their sums and their covariance, centred before it is
multiplied. The covariance has one entry for each pair of dimensions whatever the number
of vectors, so its components are found on the driver. Spectral divide and conquer finds
them: the polar factor of the covariance less a shift tells the directions whose variance
is above the shift from those below, which splits the space in two; both halves are split
on until one direction is left. Only halves that hold a wanted component are looked at.

The components are shared with all tasks, which project every vector. Repeated vectors
count as often as they occur. Vectors without finite entries or of an unusual length are
left out, and so are components without variance, which cannot be scaled to one. A table
without usable vectors gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import stored
from screenwise.llm.vectors import common_width, whole_numbers
from screenwise.sources.tables import read_table

COMPONENTS = 8

EPSILON = np.finfo(float).eps

# The matrix that a pass reads from a batch of rows.
Reader = Callable[[pa.RecordBatch], np.ndarray]


# ---------------------------------------------------------------- components of a symmetric matrix


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    For a symmetric matrix it has the same eigenvectors, and the signs of the eigenvalues as its own.
    """
    x = a / np.linalg.norm(a)
    least = EPSILON  # a lower bound of the singular values of x
    size = len(a)
    for _ in range(30):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + d)
        alpha = root + 0.5 * np.sqrt(max(8 - 4 * d + 8 * (2 - least**2) / (least**2 * root), 0))
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))[0]
        after = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        least = min(least * (alpha + beta * least**2) / (1 + gamma * least**2), 1.0)
        done = np.linalg.norm(after - x) < np.cbrt(EPSILON) and 1 - least < 1e-8
        x = after
        if done:
            break
    return x


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(a)
    shift = np.trace(a) / size  # between the least and the greatest eigenvalue
    moved = a - shift * np.eye(size)
    if size == 1 or np.linalg.norm(moved) <= size * EPSILON * np.linalg.norm(a):
        return np.diag(a)[:wanted].copy(), np.eye(size)[:, :wanted]
    above = (polar_factor(moved) + np.eye(size)) / 2  # projects on the directions above the shift
    rank = min(max(round(np.trace(above)), 1), size - 1)
    start = np.random.default_rng(size).standard_normal((size, rank))
    basis = np.linalg.qr(above @ (above @ start), mode="complete")[0]
    values, vectors = [], []
    for part in (basis[:, :rank], basis[:, rank:]):
        left = wanted - sum(map(len, values))
        if left > 0:
            inner = part.T @ a @ part
            found, directions = leading_components((inner + inner.T) / 2, left)
            values.append(found)
            vectors.append(part @ directions)
    return np.concatenate(values), np.hstack(vectors)


# ---------------------------------------------------------------- passes over the vectors


def _totals(rows: DataFrame, read: Reader, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, float]:
    """Sums of a fixed number of measures of matrices, added up in tasks first and then between them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = measure(read(batch))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = rows.mapInArrow(partial, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return {r.cell: r.value for r in cells.collect()}


def _sums(rows: DataFrame, read: Reader, width: int, kind: str) -> tuple[int, list]:
    """How many vectors there are, and the sum of each dimension."""
    found = _totals(rows, read, lambda x: np.append(x.sum(axis=0), len(x)), kind)
    return int(found.get(width, 0)), [found.get(i, 0) for i in range(width)]


def _covariance(rows: DataFrame, read: Reader, n: int, sums: list) -> np.ndarray:
    mean = np.array([s / n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    found = _totals(rows, read, scatter, "double")
    flat = np.array([found[i] for i in range(len(mean) ** 2)]) / n
    return flat.reshape(len(mean), len(mean))


@dataclass
class Whitening:
    """What the tasks need to whiten a vector of whole numbers."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[Decimal]:
        """The exact sum over the dimensions of (n * x - sum) ** 2.

        With m the rounded mean, n * x - sum is n * (x - m) - rest, whose parts stay small
        enough for 64 bits; only their last combination needs longer numbers.
        """
        near = np.array([round(s / self.n) for s in self.sums])
        rest = np.array([s - self.n * int(m) for s, m in zip(self.sums, near)])
        y = x - near
        squares, mixed = (y * y).sum(axis=1).astype(object), (y * rest).sum(axis=1).astype(object)
        whole = self.n**2 * squares - 2 * self.n * mixed + sum(int(r) ** 2 for r in rest)
        return [Decimal(int(v)) for v in whole]


def fit(vectors: DataFrame, column: str, width: int, components: int = COMPONENTS, offset: int = 0) -> Whitening | None:
    """The whitening of all usable vectors; none if there are no such vectors."""
    rows = vectors.select(column)
    read = lambda batch: whole_numbers(batch.column(0), width)[1] + offset
    n, sums = _sums(rows, read, width, "bigint")
    if not n:
        return None
    covariance = _covariance(rows, read, n, sums)
    variances, directions = leading_components(covariance, components)
    varied = variances > width * EPSILON * max(variances[0], 1.0)
    return Whitening(n, sums, variances[varied], directions[:, varied], float(np.trace(covariance)))


WHITENED = "deviation decimal(38,0), whitened array<double>"


def whiten(vectors: DataFrame, whitening: Whitening, vec_id: str, column: str, offset: int = 0) -> DataFrame:
    """(vec_id, deviation, whitened) of every usable vector."""
    width = len(whitening.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(1), width)
            x = x + offset
            columns = {
                "vec_id": batch.column(0).take(pa.array(rows)),
                "deviation": pa.array(whitening.deviation(x), pa.decimal128(38, 0)),
                "whitened": pa.array(list(whitening.apply(x)), pa.list_(pa.float64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = vectors.schema[vec_id].dataType.simpleString()
    return vectors.select(F.col(vec_id).alias("vec_id"), column).mapInArrow(project, f"vec_id {kind}, {WHITENED}")


def identity_error(whitened: DataFrame, column: str, width: int) -> float:
    """How far the covariance of whitened vectors is from the identity in its worst entry."""
    rows = whitened.select(column)
    read = lambda batch: batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    n, sums = _sums(rows, read, width, "double")
    return float(np.abs(_covariance(rows, read, n, sums) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row for each of them.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    vectors, offset = read_table(spark, tables_dir, "embeddings"), 100_000
    width = common_width(vectors, "embedding")
    fitted = fit(vectors, "embedding", width, offset=offset) if width else None
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    rows = stored(whiten(vectors, fitted, "vec_id", "embedding", offset), "whitened-vectors")
    error = identity_error(rows, "whitened", len(fitted.variances))
    explained = F.array(*[F.lit(float(v) / fitted.total_variance) for v in fitted.variances])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
