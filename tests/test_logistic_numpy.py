"""The logistic jobs' reports against plain NumPy descents over the written feature tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.operators import splits
from wardline.plans import evaluate, logistic, prepare


def sigmoid(z):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


def descend(x, y, w, steps, divisor):
    rate = 1.0
    for _ in range(steps):
        w = w - rate * (sigmoid(x @ w) - y) @ x / divisor
        rate *= 0.97
    return w


def matrix(table, *extra):
    """Patients without a missing feature, their feature rows, and further columns."""
    rows = table.groupBy("patient_no", *extra).agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("v")).orderBy("patient_no").collect()
    rows = [r for r in rows if all(v["value"] is not None for v in r["v"])]
    return [r["patient_no"] for r in rows], np.array([[v["value"] for v in r["v"]] for r in rows]), *(np.array([r[c] for r in rows]) for c in extra)


@pytest.fixture(scope="module")
def training(spark, small):
    return matrix(prepare.feature_table(spark, small), "target")


def test_weights_and_scores(spark, small, training):
    _, x, y = training
    expected = descend(x, y, np.zeros(x.shape[1]), 1000, x.shape[1])
    got = [r["weight"] for r in logistic.logistic_train(spark, small).orderBy("position").collect()]
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-8)
    patients, z = matrix(prepare.scoring_feature_table(spark, small))
    scored = {r["patient_no"]: r for r in logistic.logistic_predict(spark, small).collect()}
    assert sorted(scored) == patients
    for patient, p in zip(patients, sigmoid(z @ expected), strict=True):
        assert scored[patient]["probability"] == pytest.approx(p, abs=1e-6)


def test_sweep_and_the_features_it_keeps(spark, small, training):
    patients, x, y = training
    _, frame = evaluate.complete_training(spark, small)
    fold = {r["patient_no"]: r["fold"] for r in splits.stratified_kfold(frame, 5).collect()}
    fold = np.array([fold[p] for p in patients])
    variance, f1 = x.var(axis=0), {}
    for r in logistic.variance_sweep(spark, small).orderBy("threshold").collect():
        kept = variance > r["threshold"]
        assert r["features"] == kept.sum()
        if kept.tobytes() not in f1:
            scores = []
            for k in range(5):
                w = descend(x[fold != k][:, kept], y[fold != k], np.zeros(kept.sum()), 1000, kept.sum())
                said, true = sigmoid(x[fold == k][:, kept] @ w) > 0.5, y[fold == k] == 1
                scores.append(2 * (said & true).sum() / max(1, said.sum() + true.sum()))
            f1[kept.tobytes()] = np.mean(scores)
        assert r["mean_f1"] == pytest.approx(f1[kept.tobytes()])
        if r["is_best"]:
            best = r
    assert best["mean_f1"] == pytest.approx(max(f1.values()))

    kept = np.flatnonzero(variance > best["threshold"])
    patients, z = matrix(prepare.scoring_feature_table(spark, small))
    chosen, values = matrix(logistic.apply_selection(spark, small))
    assert chosen == patients and np.array_equal(values, z[:, kept])
    assert [r["position"] for r in logistic.feature_weights(spark, small).orderBy("position").collect()] == kept.tolist()


def test_two_means_and_their_line(spark, small):
    rows = prepare.entity_join(spark, small).dropna(subset=["mean_temperature", "mean_pulse"]).collect()
    means = np.array([[r["mean_temperature"], r["mean_pulse"]] for r in rows])
    x = np.column_stack([np.ones(len(rows)), (means - means.mean(0)) / means.std(0)])
    y = np.array([r["target"] for r in rows])
    w = descend(x, y, np.ones(3), 100, len(rows))
    assert [r["weight"] for r in logistic.toy_logistic_fit(spark, small).orderBy("idx").collect()] == pytest.approx(w, rel=1e-9)
    sides = {(r["label"], r["side"]): r["points"] for r in logistic.decision_boundary(spark, small).collect()}
    above = x @ w > 0
    assert sides == {(c, s): n for c in (0, 1) for s in (0, 1) if (n := ((y == c) & (above == s)).sum())}


def test_summary_of_fold_scores(spark, small):
    folds = evaluate.naive_bayes_cv_scores(spark, small).collect()
    assert sorted(r["fold"] for r in folds) == list(range(5))
    for r in evaluate.score_summary(spark, small).collect():
        scores = [f[r["metric"]] for f in folds]
        assert (r["mean"], r["sd"], r["folds"]) == (pytest.approx(np.mean(scores)), pytest.approx(np.std(scores)), 5)
