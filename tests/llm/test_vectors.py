"""Whitening and vector codes against plain numpy, on small vectors made up for the tests."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from screenwise.llm import vector_codes, whitening
from screenwise.llm.vectors import common_width

WIDTH = 12


def write_embeddings(spark, folder, n, repeated=0):
    """Correlated vectors with repeated ones, unusable ones and a column named like an operator's own."""
    r = np.random.default_rng(n)
    x = (r.standard_normal((n, WIDTH)) @ r.standard_normal((WIDTH, WIDTH)) * 0.1).astype(np.float32)
    x[n - repeated :] = x[0]
    rows = [(i * 3, [float(v) for v in row], i % 4 if i % 5 else None, "n") for i, row in enumerate(x)]
    good = [0.5] * WIDTH
    odd = [None, [], good[:-1], good[:-1] + [None], good[:-1] + [math.nan], [math.inf] + good[1:]]
    rows += [(-1 - i, v, 1, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return [row for row in rows if row[0] >= 0]


def units(rows):
    return np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)


def test_components_of_awkward_matrices():
    r = np.random.default_rng(1)
    random = r.standard_normal((40, 40))
    for a in (random @ random.T, np.eye(5), np.zeros((3, 3)), np.diag([4.0, 1, 1, 1]), np.diag([1e12, 1, 1e-3, 0]), np.array([[2.0]])):
        values, vectors = whitening.leading_components(a, 8)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:8], rtol=1e-12, atol=1e-15 * np.linalg.norm(a))
        assert np.allclose(a @ vectors, vectors * values, atol=1e-13 * max(np.linalg.norm(a), 1))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


@pytest.mark.parametrize("n, repeated", [(300, 100), (4, 0)])
def test_whitened_embeddings_match_numpy(spark, tmp_path, n, repeated):
    rows = write_embeddings(spark, tmp_path, n, repeated)
    x = units(rows) + 100_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    e, v = np.linalg.eigh(covariance)
    e, v = e[::-1], v[:, ::-1]
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    kept = min(8, n - 1)  # so few vectors span fewer directions
    assert len(found) == n * kept
    place = {row[0]: i for i, row in enumerate(rows)}
    white = np.zeros((n, kept))
    for r in found:
        i, k = place[r.vec_id], r.component - 1
        white[i, k] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
        assert r.explained == pytest.approx(e[k] / np.trace(covariance), rel=1e-6) and r.identity_error < 1e-6
    expected = centred @ v[:, :kept] / np.sqrt(e[:kept])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-6)


@pytest.mark.parametrize("n, repeated", [(700, 250), (40, 0)])
def test_vector_codes_match_brute_force(spark, tmp_path, n, repeated):
    rows = write_embeddings(spark, tmp_path, n, repeated)
    x = units(rows).tolist()
    parts = [[row[i : i + 3] for row in x] for i in range(0, WIDTH, 3)]
    distance = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    books = [part[:256] for part in parts]
    assign = lambda part, book: [min(range(len(book)), key=lambda k: (distance(p, book[k]), k)) for p in part]
    for _ in range(4):
        for part, book in zip(parts, books):
            groups = defaultdict(list)
            for p, k in zip(part, assign(part, book)):
                groups[k].append(p)
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    codes = list(zip(*(assign(part, book) for part, book in zip(parts, books))))
    errors = [sum(distance(part[i], book[k]) for part, book, k in zip(parts, books, code)) for i, code in enumerate(codes)]
    by_label = defaultdict(int)
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    found = {r.vec_id: r for r in vector_codes.coded_embeddings(spark, str(tmp_path)).collect()}
    assert len(found) == n
    for row, code, error in zip(rows, codes, errors):
        r = found[row[0]]
        assert (r.code, r.error, r.label_error) == (bytes(code).hex(), error, by_label[row[2]])
        assert r.codebooks_sha256 == digest


def test_sums_of_many_groups_are_joined_in_shares(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BROADCAST_ROWS", 1)
    rows = spark.createDataFrame([(i, i % 3 or None, 2) for i in range(90)], "i int, g int, v int")
    found = vector_codes.with_group_sum(rows, "g", "v", "total")
    assert found.columns == ["i", "g", "v", "total"] and [r.total for r in found.collect()] == [60] * 90


def test_tables_without_vectors(spark, tmp_path):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert common_width(empty, "embedding") == 0
    for i, df in enumerate((empty, empty.limit(0), spark.createDataFrame([(1, [math.nan], 1)], empty.schema))):
        df.write.parquet(str(tmp_path / f"{i}" / "embeddings.parquet"))
        for job in (whitening.whitened_embeddings, vector_codes.coded_embeddings):
            assert job(spark, str(tmp_path / f"{i}")).count() == 0
