import numpy as np
import pytest

from tributary.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash")
                                  for i, v in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 150])
def test_eigenpairs(size):
    a = np.random.default_rng(size).standard_normal((size, 2 * size))
    matrix = a @ a.T
    values, vectors = np.linalg.eigh(matrix)
    k = min(4, size)
    found, directions = leading_eigenpairs(matrix, k)
    np.testing.assert_allclose(found, values[::-1][:k], rtol=1e-11)
    np.testing.assert_allclose(np.abs(np.sum(directions * vectors[:, ::-1][:, :k], 0)), 1, atol=1e-11)
    for shift in (0.5 * values[0], 0.9 * np.mean(values), 1.1 * values[-1]):
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_equal_and_missing_eigenvalues():
    for matrix, want in ((np.diag([3.0, 3, 3, 3, 3, 1]), [3, 3, 3, 3]), (np.ones((7, 7)), [7, 0, 0, 0]), (np.zeros((5, 5)), [0] * 4)):
        values, vectors = leading_eigenpairs(matrix, 4)
        np.testing.assert_allclose(values, want, atol=1e-12)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_equals_the_plain_formula(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((400, 12)).astype(np.float32) * np.arange(1, 13, dtype=np.float32)
    vectors = [(i, data[i % 300]) for i in range(400)]  # a hundred repeats
    x = np.floor(data[:300].astype(float) * 256)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    rows = whiten(_frame(spark, vectors)).collect()
    assert len(rows) == 1600 and {r.n for r in rows} == {300} and max(r.identity_error for r in rows) < 1e-9
    for r in rows:
        at = centred[r.vec_id % 300]
        assert abs(r.whitened) == pytest.approx(abs(at @ directions[:, -r.component]) / values[-r.component] ** 0.5, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert int(r.deviation) == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id % 300], x.sum(0)))


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0])]
    assert whiten(_frame(spark, odd)).count() == 0
    assert whiten(_frame(spark, odd).limit(0)).count() == 0
    one = whiten(_frame(spark, [*odd, (7, [1.0, 2.0]), (7, [1.0, 2.0])])).collect()
    assert [(r.vec_id, r.whitened, r.explained, int(r.deviation)) for r in one] == [(7, None, 0.0, 0)] * 4
    mixed = whiten(_frame(spark, [(1, [1.0, 2.0, 3.0]), (2, []), (None, [5e18, 1.0]), (4, [0.5])])).collect()
    assert len(mixed) == 12 and max(r.identity_error for r in mixed) < 1e-6
