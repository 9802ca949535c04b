import math
from fractions import Fraction

import numpy as np
import pytest
from ordermill.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def frame(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, "extra") for i, v in zip(ids or range(len(vectors)), vectors, strict=True)], SCHEMA)


def random_symmetric(values):
    q, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [[5.0, 4, 3, 2, 1], [1.0, 1 - 1e-9, 0.5, 0.1], [3.0, 3, 3, 1, 0, 0], [1e-8, 1e-9, 1e-10], [7.0], [*np.linspace(1, 1.01, 60), 9], [0.0, 0, 0], [1e6, *[1e-3] * 30]],
)
def test_leading_eigenpairs(values):
    matrix = random_symmetric(np.array(values))
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    expected = sorted((v for v in values if v > 1e-11 * max(values)), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-6)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_counts_tell_how_many_eigenvalues_lie_above():
    values = np.array([-3.0, -1, 0.5, 2, 8])
    bands = whitening.tridiagonal(random_symmetric(values))
    assert [whitening.count_above(bands, s) for s in (-4, -2, 0, 1, 3, 9)] == [5, 4, 3, 2, 1, 0]


def test_matches_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in (r.standard_normal((90, 6)) * [3, 1, 0.5, 0.4, 0.2, 0.1]).astype(np.float32)]
    vectors += [vectors[0]] * 40 + [[x + 1e-6 for x in vectors[1]]]
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1.0] * 4]
    got = whitening.whiten(frame(spark, odd + vectors).repartition(5)).collect()
    steps = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(vectors)
    sign = {}
    for row in got:
        x = steps[row.vec_id - len(odd)]
        assert (row.n, int(row.deviation)) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True)))
        expected = (x - sums / n) @ directions[:, -row.component] / math.sqrt(values[-row.component])
        sign.setdefault(row.component, 1 if expected * row.whitened > 0 else -1)
        assert row.whitened == pytest.approx(expected * sign[row.component], abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_deviation_is_exact_for_large_entries(spark):
    vectors = [[1e6, -3.0], [-8e6, 2.0], [8e6, 7.5]]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(frame(spark, vectors)).collect()}
    steps = [[Fraction(x) * 256 for x in v] for v in vectors]
    sums = [sum(v) for v in zip(*steps, strict=True)]
    assert got == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in enumerate(steps)}


def test_without_variance_and_without_rows(spark):
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3, [1, None, 1])).count() == 0
    assert whitening.whiten(frame(spark, [[1.0, 2.0], [1.0, 3.0], [1.0, 3.0]], [1, None, 1])).count() == 3
    assert whitening.whiten(frame(spark, [None])).count() == 0
    with pytest.raises(ValueError, match="exact up to"):
        whitening.whiten(frame(spark, [[1e30, 1.0], [1.0, 2.0]]))
