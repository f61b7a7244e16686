"""Compress embeddings to a few bytes: one codebook index for each part of a vector.

Vectors are cut into equal consecutive parts, each with a codebook of its own. A codebook
starts from the vectors with the least ids and follows the means of the parts next to its
entries for a few rounds. All values are whole numbers, so the result is exact and does not
depend on how the rows are spread.

Distances come from tables. For each dimension, a batch's distinct values form a dictionary,
and their squared differences to all entries are tabulated once. The distance of a part is
then the sum of the table rows its dictionary codes point to. Sums for the next codebook are
added up in each task, so that only one row for each entry leaves it.

Ties go to the lower index and entries next to no part stay as they are. Repeated vectors
count as often as they occur. Vectors without finite entries or of an unusual length are
left out; a table without usable vectors gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm.text import BROADCAST_ROWS, stored
from screenwise.llm.vectors import common_width, whole_numbers
from screenwise.sources.tables import read_table

PARTS = 4
ENTRIES = 256  # an index is one byte
ROUNDS = 4

# Rows whose distances are summed at once, so that they stay in the processor's cache.
BLOCK = 256

# Shares of a very frequent label, if there are too many labels to broadcast.
SHARES = 64

Codebooks = list[np.ndarray]  # one for each part: entries by dimensions


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each part begins and ends; parts differ by at most one dimension."""
    cuts = [width * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def nearest(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest codebook entry of each row of ``x``."""
    reach = max(np.abs(x).max(initial=0) + np.abs(codebook).max(initial=0), 1)
    kind = np.int32 if x.shape[1] * int(reach) ** 2 < 2**31 else np.int64
    tables, codes = [], []
    for values, entries in zip(x.T, codebook.T):
        dictionary, code = np.unique(values, return_inverse=True)
        tables.append(((dictionary[:, None] - entries) ** 2).astype(kind))
        codes.append(code)
    index, error = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
    for at in range(0, len(x), BLOCK):
        rows = slice(at, at + BLOCK)
        distance = np.zeros((len(x[rows]), len(codebook)), kind)
        looked_up = np.empty_like(distance)
        for table, code in zip(tables, codes):
            distance += np.take(table, code[rows], axis=0, out=looked_up, mode="clip")
        index[rows] = distance.argmin(axis=1)
        error[rows] = distance.min(axis=1)
    return index, error


def _first_codebooks(vectors: DataFrame, vec_id: str, column: str, width: int, parts: int) -> Codebooks:
    """The parts of the usable vectors with the least ids, ties by the vectors themselves."""
    kind = vectors.schema[vec_id].dataType.simpleString()

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(1), width)
            yield pa.RecordBatch.from_pydict({"id": batch.column(0).take(pa.array(rows)), "x": pa.array(list(x), pa.list_(pa.int64()))})

    found = vectors.select(vec_id, column).mapInArrow(units, f"id {kind}, x array<bigint>").orderBy("id", "x").limit(ENTRIES).collect()
    x = np.array([r.x for r in found], np.int64).reshape(len(found), width)
    return [x[:, a:b] for a, b in _bounds(width, parts)]


def _moved(vectors: DataFrame, column: str, books: Codebooks, width: int) -> Codebooks:
    """The codebooks with each entry replaced by the rounded-down mean of the parts next to it."""
    bounds = _bounds(width, len(books))
    widest = max(b - a for a, b in bounds)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), len(books[0]), widest + 1), np.int64)  # the last number counts the parts
        for batch in batches:
            x = whole_numbers(batch.column(0), width)[1]
            for part, (a, b) in enumerate(bounds):
                index = nearest(x[:, a:b], books[part])[0]
                order = np.argsort(index, kind="stable")
                used, first = np.unique(index[order], return_index=True)
                if len(used):
                    total[part, used, : b - a] += np.add.reduceat(x[order, a:b], first)
                    total[part, used, -1] += np.diff(np.append(first, len(x)))
        part, entry = np.nonzero(total[:, :, -1])
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(part), "entry": pa.array(entry), "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64()))}
        )

    added = [F.sum(F.col("sums")[i]) for i in range(widest + 1)]
    found = vectors.select(column).mapInArrow(sums, "part bigint, entry bigint, sums array<bigint>")
    moved = [book.copy() for book in books]
    for row in found.groupBy("part", "entry").agg(F.array(*added).alias("sums")).collect():  # one row for each entry
        a, b = bounds[row.part]
        moved[row.part][row.entry] = [s // row.sums[-1] for s in row.sums[: b - a]]
    return moved


def fit_codebooks(vectors: DataFrame, vec_id: str, column: str, width: int, parts: int = PARTS, rounds: int = ROUNDS) -> Codebooks:
    books = _first_codebooks(vectors, vec_id, column, width, parts)
    for _ in range(rounds if len(books[0]) else 0):
        books = _moved(vectors, column, books, width)
    return books


def encode(vectors: DataFrame, books: Codebooks, vec_id: str, column: str, kept: list[str]) -> DataFrame:
    """(vec_id, code, error) and the ``kept`` columns of every usable vector.

    ``code`` has one byte for each part, ``error`` is the squared distance to the coded vector.
    """
    width = sum(book.shape[1] for book in books)
    bounds = _bounds(width, len(books))
    columns = [F.col(vec_id).alias("vec_id"), *kept]
    schema = vectors.select(*columns).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch.column(batch.num_columns - 1), width)
            found = [nearest(x[:, a:b], book) for (a, b), book in zip(bounds, books)]
            code = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes()
            size = len(books)
            out = {f.name: batch.column(i).take(pa.array(rows)) for i, f in enumerate(schema)}
            out["code"] = pa.array([code[i : i + size] for i in range(0, len(code), size)], pa.binary())
            out["error"] = pa.array(sum(error for _, error in found), pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    coded = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ", code binary, error bigint"
    return vectors.select(*columns, column).mapInArrow(assign, coded)


def decode(code: bytes, books: Codebooks) -> np.ndarray:
    """The vector of whole numbers that a code stands for."""
    return np.concatenate([book[i] for i, book in zip(code, books)])


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with an equal ``group``, nulls being one group, as ``name``.

    Sums of few groups are broadcast. Otherwise both sides are shuffled, and each group is
    spread over several shares, so that a very frequent one is not joined by a single task.
    """
    sums = stored(rows.groupBy(F.col(group).alias("_of")).agg(F.sum(value).alias(name)), "group-sums")
    same = F.col(group).eqNullSafe(F.col("_of"))
    if sums.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(sums), same).drop("_of")
    shares = sums.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    spread = rows.withColumn("_dealt", F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)).cast("int"))
    return spread.join(shares, same & (F.col("_dealt") == F.col("_share"))).drop("_of", "_share", "_dealt")


def digest(books: Codebooks) -> str:
    """SHA-256 of all entries as decimal numbers by part, entry and dimension."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings with their errors, also added up over each label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    width = common_width(vectors, "embedding")
    books = fit_codebooks(vectors, "vec_id", "embedding", width)
    if not width or not len(books[0]):
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    coded = stored(encode(vectors, books, "vec_id", "embedding", ["label"]), "vector-codes")
    return with_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
