"""Whitening against plain numpy, and the exactness of the counted scatter."""

import numpy as np
import pytest

from pingtrail.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "another x") for i, v in enumerate(vectors)], SCHEMA)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, []]
    rows = whitening.whiten(frame(spark, vectors + odd + vectors[:40])).toPandas()
    x = np.floor(np.array(vectors + vectors[:40]) * 256)
    fit = np.unique(x, axis=0)
    n = len(fit)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(rows) == 340 * 4 and set(rows.n) == {n} and rows.identity_error.max() < 1e-9
    ids = [*range(300), *range(305, 345)]
    for c in range(1, 5):
        found = rows[rows.component == c].set_index("vec_id").loc[ids]
        expected = (x - fit.mean(axis=0)) @ directions[:, -c] / np.sqrt(variances[-c])
        sign = np.sign(expected[0] * found.whitened.iloc[0])
        np.testing.assert_allclose(found.whitened * sign, expected, atol=1e-9)
        np.testing.assert_allclose(found.explained, variances[-c] / variances.sum())
        assert found.deviation.tolist() == ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_scatter_is_exact_for_great_values(spark):
    vectors = [[2 ** 61, -2 ** 62, 7], [-2 ** 60 + 1, 5, 7], [3, 2 ** 62 - 1, 7]]
    fit = spark.createDataFrame([(v,) for v in vectors], "x array<long>")
    ranges = whitening.value_ranges(fit)
    n, sums, products = whitening.scatter(fit, ranges)
    above = [[x - low for x, (low, _) in zip(v, ranges)] for v in vectors]
    assert n == 3 and list(sums) == [sum(column) for column in zip(*above)]
    assert products.tolist() == [[sum(v[i] * v[j] for v in above) for j in range(3)] for i in range(3)]


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[0.5, 0.25]], 2), ([[0.5, 0.25]] * 3, 6)])
def test_tables_without_variance(spark, vectors, rows):
    result = whitening.whiten(frame(spark, vectors)).collect()
    assert len(result) == rows
    assert all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in result)


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10 ** 9, [0, 0], np.eye(2), np.ones(2), 2.0)
    assert model.deviation(np.array([[3, -1], [100, 0]])) == [None, None]
    assert model.deviation(np.array([[1, -2]])) == [5 * 10 ** 18]
