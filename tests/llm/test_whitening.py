import numpy as np
import pytest

from tablestats.llm.whitening import leading_eigenvectors, whiten


def expected(x):
    """Components, whitened vectors and shares of variance by a full decomposition."""
    fit = np.unique(x, axis=0).astype(float)
    centred = fit - fit.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(fit))
    values, basis = values[::-1], basis[:, ::-1]
    return len(fit), (x - fit.mean(axis=0)) @ basis[:, :4] / np.sqrt(values[:4]), values[:4] / values.sum()


@pytest.mark.parametrize("width, offset", [(6, 0.0), (80, 3.0)])
def test_whitened_vectors_equal_a_full_decomposition(spark, width, offset):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(300, width)) * np.linspace(2, 0.3, width) + offset).astype(np.float32)
    vectors[250:] = vectors[:50]  # copies count once
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    n, want, share = expected(x)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>").repartition(5)
    rows = whiten(df).orderBy("vec_id", "component").collect()
    assert len(rows) == 1200 and {r.n for r in rows} == {n}
    got = np.array([r.whitened for r in rows]).reshape(300, 4)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:4]], share, rtol=1e-9)
    assert max(r.identity_error for r in rows) < 1e-9
    sums = np.unique(x, axis=0).sum(axis=0)
    assert [r.deviation for r in rows[::4]] == [sum(int(n * a - s) ** 2 for a, s in zip(v, sums)) for v in x]


def test_eigenvectors_are_found_however_the_spectrum_lies():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(120, 120)))[0]
    spectra = [np.linspace(1, 0.9, 120), 10.0 ** -np.arange(120), np.ones(120), np.r_[[5, 5, 5], np.zeros(117)], np.r_[1e6, np.linspace(3, 1, 119)]]
    for spectrum in spectra:
        matrix = turn * spectrum @ turn.T
        values, basis = leading_eigenvectors(lambda q: matrix @ q, 120, 3)
        assert np.allclose(values, spectrum[:3], rtol=1e-7)
        assert np.allclose(basis.T @ basis, np.eye(3), atol=1e-12)
        assert np.linalg.norm(matrix @ basis - basis * values, axis=0).max() <= 1e-10 * spectrum[0]


def test_odd_vectors(spark):
    """The made-up rows hold every kind of vector that can't be used, a short one and a huge value."""
    odd = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    good = [[0.5, 1.0], [0.5, 1.0], [2.0], [], [-1.0, 3.0]]
    df = spark.createDataFrame(list(enumerate(odd + good)), "vec_id bigint, embedding array<double>").withColumnRenamed("vec_id", "n_id")
    rows = whiten(df, key="n_id").collect()
    assert sorted({r.n_id for r in rows}) == [4, 5, 6, 7, 8] and len(rows) == 10 and {r.n for r in rows} == {4}
    assert whiten(df.limit(0), key="n_id").count() == 0
    assert whiten(df.filter("n_id in (0, 4, 5)"), key="n_id").count() == 0  # no variance
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-5.0, 1.0]), (None, [-5.0, 2.0])], "vec_id bigint, embedding array<double>")
    found = whiten(huge).filter("component = 1").collect()
    assert len(found) == 3 and all(r.deviation is None for r in found)
