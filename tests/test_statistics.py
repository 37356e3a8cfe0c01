"""Regression and independence tests against values worked out in other ways."""

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablestats.functions.stats import chi2_upper_tail
from tablestats.operators import groups
from tablestats.operators.outcomes import factor_screen
from tablestats.operators.regression import least_squares
from tablestats.plans import cars, passengers


def upper_tail(x, dof):
    """The chi-square density, integrated by Simpson's rule over the square root of its argument."""
    if x == 0:
        return 1.0
    u = np.linspace(0, math.sqrt(x), 20_001)
    log = (dof - 1) * np.log(np.maximum(u, 1e-300)) - u * u / 2 + math.log(2) - dof / 2 * math.log(2) - math.lgamma(dof / 2)
    f = np.exp(log)
    return 1 - (u[1] / 3) * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())


def test_chi_square_tail_for_any_degrees_of_freedom(spark):
    cases = [(x, d) for d in (1, 2, 3, 4, 7, 10, 51, 400) for x in (0.0, 1e-6, 0.3, 2.0, 11.0, 60.0, 380.0, 420.0)]
    got = spark.createDataFrame(cases, "x double, d int").select("x", "d", chi2_upper_tail(F.col("x"), F.col("d")).alias("p")).collect()
    assert all(abs(r.p - upper_tail(r.x, r.d)) < 1e-6 for r in got)
    assert spark.range(1).select(chi2_upper_tail(F.lit(1e6), F.lit(9))).first()[0] < 1e-12


def screened(rows, alpha):
    """``{factor: (n, dof, chi2, p, reject)}`` from ``{factor: [(level, hit)]}``."""
    out = {}
    for factor, pairs in rows.items():
        pairs = [(level, h) for level, h in pairs if level is not None]
        n, sizes, hits = len(pairs), Counter(p[0] for p in pairs), Counter(p for p in pairs)
        share = sum(h for _, h in pairs) / n if n else 0
        if len(sizes) < 2 or share in (0, 1):
            out[factor] = (n, None, None, None, None)
            continue
        chi2 = 0
        for level, size in sizes.items():
            for h, part in ((1, share), (0, 1 - share)):
                off = abs(hits[(level, h)] - size * part)
                chi2 += (off - (min(0.5, off) if len(sizes) == 2 else 0)) ** 2 / (size * part)
        p = upper_tail(chi2, len(sizes) - 1) if chi2 < 500 else 0.0
        out[factor] = (n, len(sizes) - 1, chi2, p, p < alpha)
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [v is None for v in got[key]] == [v is None for v in values]
        assert all(a is None or a == pytest.approx(b, rel=1e-9, abs=1e-6) for a, b in zip(got[key], values))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_factors(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = duckdb.sql(f"SELECT DISTINCT ON (PassengerId) COALESCE(survived = 1, FALSE)::INT, Pclass, LOWER(TRIM(sex)), LOWER(TRIM(Embarked)), SibSp > 0, FLOOR(age / 10) FROM '{path}/passengers.parquet'").fetchall()
    names = ["Pclass", "sex", "Embarked", "siblings", "age_bin"]
    want = screened({f: [(r[i], r[0]) for r in rows] for i, f in enumerate(names, 1)}, 0.01)
    same({r.factor: tuple(r)[1:] for r in passengers.survival_factor_screen(spark, path).collect()}, want)


def test_factors_that_cannot_be_tested(spark):
    df = spark.createDataFrame([(1, "a", None, 1), (0, "a", None, 2), (None, "a", None, 3), (1, None, None, 1)], "hit int, one string, none string, some int")
    factors = {c: F.col(c) for c in ("one", "none", "some")}
    want = screened({"one": [("a", 1), ("a", 0), ("a", 0)], "none": [], "some": [(1, 1), (2, 0), (3, 0), (1, 1)]}, 0.05)
    same({r.factor: tuple(r)[1:] for r in factor_screen(df, "hit", factors).collect()}, want)
    same({r.factor: tuple(r)[1:] for r in factor_screen(df.limit(0), "hit", factors).collect()}, {c: (0, None, None, None, None) for c in factors})
    only_hits = factor_screen(df.filter("hit = 1"), "hit", {"some": F.col("some")}).first()
    assert (only_hits.n, only_hits.chi2) == (2, None)


def fitted(x, y):
    x = np.column_stack([np.ones(len(y)), x])
    b, squares, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(((y - x @ b) ** 2).sum() / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    return list(zip(b, errors, b / errors))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_fuel_economy(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = np.array(duckdb.sql(f"SELECT DISTINCT ON (model) wt::DOUBLE, hp::DOUBLE, cyl::DOUBLE, mpg::DOUBLE FROM '{path}/car_models.parquet' WHERE hp IS NOT NULL").fetchall())
    got = cars.fuel_economy_regression(spark, path).collect()
    assert [r.term for r in got] == ["intercept", "wt", "hp", "cyl"]
    assert np.allclose([tuple(r)[1:] for r in got], fitted(rows[:, :3], rows[:, 3]), rtol=1e-8)


def test_regressions_without_a_result(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 2)) * [1, 1e-3] + [1e6, 5]
    frame = lambda x, y: spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "`a.b` double, b double, y double")
    noisy = x @ [2, -30] + rng.normal(size=50)
    got = least_squares(frame(x, noisy), "y", ["a.b", "b"]).collect()
    want = fitted(x - x.mean(axis=0), noisy)[1:]  # slopes don't depend on the means
    assert np.allclose([tuple(r)[1:] for r in got[1:]], want, rtol=1e-6)
    exact = np.arange(20).reshape(10, 2) ** 2
    perfect = least_squares(frame(exact, exact @ [3, 2] + 1), "y", ["a.b", "b"]).collect()
    assert np.allclose([r.estimate for r in perfect], [1, 3, 2]) and all(r.std_error == 0 and r.t_value is None for r in perfect)
    for x in (exact[:3], np.column_stack([exact[:, 0], 2 * exact[:, 0]]), np.column_stack([exact[:, 0], np.full(10, 0.1)]), exact[:0]):
        got = least_squares(frame(x, x.sum(axis=1) + 1), "y", ["a.b", "b"]).collect()
        assert [tuple(r) for r in got] == [(t, None, None, None) for t in ("intercept", "a.b", "b")]


@pytest.mark.parametrize("most", [1_000_000, 20])
def test_exact_quartiles_of_groups_of_any_size(spark, monkeypatch, most):
    """One group with many values, one with a value that most rows hold, NULL as a group, and one without values."""
    monkeypatch.setattr(groups, "RANGE_VALUES", most)
    monkeypatch.setattr(groups, "RANGE_PARTS", 5)
    rng = np.random.default_rng(4)
    rows = [("many", float(v)) for v in rng.normal(size=3000)] + [("hot", 7.0)] * 500 + [("hot", float(v)) for v in rng.integers(0, 99, 200)]
    rows += [(None, float(v)) for v in range(41)] + [("few", 1.5), ("few", None), ("none", None)]
    got = {r["g"]: tuple(r)[1:] for r in groups.six_point_summary(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got.pop("none") == (None, None, None, None, None, 0)
    assert got.keys() == {"many", "hot", None, "few"}
    for g, found in got.items():
        values = sorted(v for k, v in rows if k == g and v is not None)
        quartile = lambda p: values[math.ceil(p * len(values)) - 1]
        assert found == (values[0], quartile(0.25), quartile(0.5), quartile(0.75), values[-1], len(values))
