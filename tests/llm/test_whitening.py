from fractions import Fraction

import numpy as np
import pytest

from wormwise.llm import whitening


def frame(spark, vectors, kind="array<double>"):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], f"vec_id long, embedding {kind}, x string").repartition(3)


def test_equals_a_plain_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) + 300
    vectors[:200] = vectors[0]  # copies count
    rows, model, error = whitening.whiten(frame(spark, vectors.tolist()), components=6)
    found = {r["vec_id"]: r for r in rows.collect()}
    x = np.floor(64 * vectors) + 1_000_000
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.values, values) and np.allclose(model.explained, values / np.trace(covariance))
    assert np.allclose(covariance @ model.axes, model.axes * model.values)
    whitened = np.array([found[i]["whitened"] for i in range(len(x))])
    assert np.allclose(whitened, centred @ model.axes[:, :6] / np.sqrt(values[:6]), atol=1e-9)
    assert np.abs(whitened.T @ whitened / len(x) - np.eye(6)).max() < 1e-9 and error < 1e-9
    sums = [sum(map(int, column)) for column in x.T]
    for i in (0, 300, 699):
        assert found[i]["deviation"] == sum((len(x) * int(v) - s) ** 2 for v, s in zip(x[i], sums))


def test_huge_components_stay_exact(spark):
    vectors = [[1e12, 0.0], [-1e12, 1.0], [0.5, 2.0], [3.25, -1.0]]
    rows, model, _ = whitening.whiten(frame(spark, vectors))
    x = [[int(64 * a) + 1_000_000 for a in v] for v in vectors]
    mean = [Fraction(sum(c), 4) for c in zip(*x)]
    assert [r["deviation"] for r in rows.sort("vec_id").collect()] == [sum((4 * (a - m)) ** 2 for a, m in zip(v, mean)) for v in x]
    assert model.values[0] == pytest.approx(float(sum((v[0] - mean[0]) ** 2 for v in x) / 4))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0, 0.0], None, [nan, 1.0, 1.0], [inf, 1.0, 1.0], [None, 1.0, 1.0], [1.0, 2.0], [3.0, -1.0, 0.0], [], [1.0, 2.0, 0.0]]
    rows, model, error = whitening.whiten(frame(spark, vectors, "array<float>"))
    assert model.n == 5 and error < 1e-9
    found = {r["vec_id"]: r["whitened"] for r in rows.collect()}
    assert sorted(found) == [0, 5, 6, 7, 8] and len(found[0]) == 2  # the last dimension never varies
    assert np.allclose([found[0], found[0]], [found[5], found[8]])
    rows, model, error = whitening.whiten(frame(spark, [[1.0, 2.0]] * 3))
    assert [r["whitened"] for r in rows.collect()] == [[]] * 3 and error == 0
    assert whitening.whiten(frame(spark, [[1.0]]).limit(0))[0].count() == 0
