"""Whitened embeddings against numpy's eigenvectors, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from veilflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n long, component string"


def made_up(n=150, width=9):
    random = np.random.default_rng(5)
    vectors = (random.normal(0, 1, (n, 4)) @ random.normal(0, 1, (4, width)) + random.normal(3, 0.2, (n, width)))
    rows = [(i, [float(np.float32(x)) for x in v], None, 1, "kept out") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 1, 1, "copy") for i in range(300)]  # a vector that most rows repeat
    odd = [(2000, None), (2001, [None] + [0.0] * (width - 1)), (2002, [float("nan")] * width),
           (2003, [float("inf")] * width), (None, rows[1][1]), (None, rows[1][1]), (2004, [1.5] * (width - 2)), (2005, [])]
    return rows + [(i, v, 0, 0, None) for i, v in odd]


def test_equals_plain_eigenvectors(spark):
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whitening.whiten(df, 6)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = [(i, [*v, *[0.0] * (9 - len(v))]) for i, v, *_ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    steps = {tuple(math.floor(64 * x) + 1_000_000 for x in v) for _, v in usable}
    fit = np.array(sorted(steps), dtype=object)
    n, sums = len(fit), fit.sum(0)
    centred = (fit - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    collected = found.collect()
    assert len(collected) == 6 * len(usable)
    by_row = {(r.vec_id, r.component): r for r in collected}
    assert {r.n for r in collected} == {n} and {r.identity_error < 1e-9 for r in collected} == {True}
    signs = {}
    for vec_id, vector in usable:
        x = np.array([math.floor(64 * c) + 1_000_000 for c in vector], dtype=object)
        for k in range(6):
            r = by_row[vec_id, k + 1]
            expected = float((x - sums / n).astype(float) @ vectors[:, k]) / values[k] ** 0.5
            signs.setdefault(k, np.sign(expected * r.whitened))
            assert r.whitened * signs[k] == pytest.approx(expected, abs=1e-8)
            assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
            assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)


def test_tables_without_any_direction(spark):
    empty = spark.createDataFrame([], SCHEMA)
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, 0, None) for i in range(5)], SCHEMA)
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(equal).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0, 0, None) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_factor_and_rotation():
    random = np.random.default_rng(1)
    for width, rank in ((1, 1), (7, 7), (64, 64), (33, 5)):
        data = random.normal(0, 1, (400, rank)) @ random.normal(0, 1, (rank, width)) * np.logspace(0, -3, width)
        matrix = data.T @ data
        factor = whitening.cholesky(matrix)
        assert factor.shape == (width, rank)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
        variances, components = whitening.principal_components(matrix)
        assert np.allclose(components.T @ components, np.eye(rank), atol=1e-12)
        assert np.allclose(components * variances @ components.T, matrix, atol=1e-12 * matrix.max())


def test_squares_beyond_64_bits():
    assert whitening.exact_squares(np.array([[3, 4], [1 << 31, 1 << 31]])) == [25, None]
    assert whitening.exact_squares(np.array([[1 << 31, (1 << 31) - 1]])) == [(1 << 62) + ((1 << 31) - 1) ** 2]
