"""Model operators on small rows built here, checked against brute-force NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.ml import svm
from wardline.operators import selection, splits


def _rows(spark, x, y, assign=None, key_start=1):
    assign = assign if assign is not None else [[0]] * len(y)
    data = [(key_start + i, [float(v) for v in x[i]], int(y[i]), [int(a) for a in assign[i]]) for i in range(len(y))]
    return spark.createDataFrame(data, "patient_no long, features array<double>, target int, assign array<int>")


def test_anova_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 3))
    y = (rng.random(40) < 0.4).astype(int)
    x[:, 1] += 2 * y
    x[:, 2] = 1.0  # constant: F undefined
    df = _rows(spark, x, y)
    got = {pos: f for pos, _, f in selection.anova_f(df, ["a", "b", "c"])}
    for j in range(2):
        groups = [x[y == c, j] for c in (0, 1)]
        grand = x[:, j].mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        assert math.isclose(got[j], (ssb / 1) / (ssw / 38), rel_tol=1e-9)
    assert got[2] is None
    ranked = selection.rank_scores([(0, "a", 1.0), (1, "b", 1.0), (2, "c", None)], 1)
    assert [r[0] for r in ranked] == ["b", "a", "c"]


def test_squared_hinge_svm_is_optimal(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(50, 2))
    y = (x @ np.array([1.5, -1.0]) + 0.5 * rng.normal(size=50) > 0.2).astype(int)
    df = _rows(spark, x, y, assign=[[i % 2] for i in range(50)])
    blocks = svm.cache_blocks(df, 2, 1)
    specs = [svm.SVMSpec(c) for c in (0.1, 10.0)] + [svm.SVMSpec(1.0, hold=0)]
    theta = svm.fit_squared_hinge(blocks, specs, 2)
    s = np.where(y == 1, 1.0, -1.0)
    xt = np.hstack([x, np.ones((50, 1))])
    for j, (c, mask) in enumerate([(0.1, np.ones(50, bool)), (10.0, np.ones(50, bool)), (1.0, np.arange(50) % 2 != 0)]):
        marg = 1 - s[mask] * (xt[mask] @ theta[j])
        act = marg > 0
        grad = np.append(theta[j][:2], 0.0) - 2 * c * ((marg * act * s[mask]) @ xt[mask])
        assert np.abs(grad).max() < 1e-6, (j, grad)
    counts = svm.held_out_counts(blocks, theta, specs)
    assert counts[2].sum() == 25 and counts[0].sum() == 0


def test_platt_fit_is_stationary(spark):
    rng = np.random.default_rng(9)
    f = rng.normal(size=80)
    y = (f + rng.normal(size=80) > 0).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(f, y)], "m double, target int")
    a, b = svm.fit_platt(df, "m")
    p = 1 / (1 + np.exp(a * f + b))
    assert abs(((p - y) * f).sum()) < 1e-6 and abs((p - y).sum()) < 1e-6
    assert a < 0  # larger margins mean class 1


def test_stratified_kfold_within_groups(spark):
    labels = [1, 0, 0, 1, 0, 0, 0, 1, 0, 0]
    rows = [(g, i + 1, labels[i] if g == 0 else 1 - labels[i]) for g in (0, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, patient_no long, target int")
    got = {(r["g"], r["patient_no"]): r["fold"] for r in splits.stratified_kfold_within(df, 3, "g").collect()}
    for g in (0, 1):
        alone = splits.stratified_kfold(df.where(F.col("g") == g).drop("g"), 3).collect()
        for r in alone:
            assert got[(g, r["patient_no"])] == r["fold"]
    assert [got[(0, i)] for i in range(1, 11)] == [0, 0, 0, 1, 0, 1, 1, 2, 2, 2]


@pytest.mark.parametrize("gamma", [0.5])
def test_random_fourier_features_approximate_the_kernel(spark, gamma):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6, 3))
    fmap = svm.RandomFourierMap.draw(3, 4000, gamma, 5)
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(6)], "patient_no long, features array<double>")
    z = np.array([r["features"] for r in fmap.transform(df).orderBy("patient_no").collect()])
    exact = np.exp(-gamma * ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    assert np.abs(z @ z.T - exact).max() < 0.1


def test_svms_map_their_rows_in_each_pass(spark):
    rng = np.random.default_rng(6)
    x, folds = rng.standard_normal((80, 2)), rng.integers(0, 2, 80)
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    maps = [svm.RandomFourierMap.draw(2, 5, 0.5, 1)]
    data = [(a.tolist(), int(c), [int(f)]) for a, c, f in zip(x, y, folds, strict=True)]
    rows = spark.createDataFrame(data, "features array<double>, target int, assign array<int>")
    specs = [svm.SVMSpec(1.0, hold=0), svm.SVMSpec(1.0, hold=1)]
    theta = svm.fit_squared_hinge(svm.cache_blocks(rows, 2, 1), specs, 5, maps=maps)
    mapped = maps[0].columns(x)
    expected = svm.fit_squared_hinge(svm.cache_blocks(maps[0].transform(rows), 5, 1), specs, 5)
    assert theta == pytest.approx(expected, abs=1e-8)
    margins = [r["m"] for r in svm.held_out_margins(rows, maps, theta[None]).collect()]
    assert sorted(margins) == pytest.approx(sorted((mapped * theta[folds, :-1]).sum(1) + theta[folds, -1]))
