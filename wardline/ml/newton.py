"""Fully converged logistic regression by Newton steps, many models in the same passes.

Each pass over the cached rows sums, for every model, the loss, its gradient and its
second derivatives; only these sums reach the driver, which takes the step. The second
derivatives take features x features numbers a model, so this suits models of up to a few
thousand features, on any number of rows. ``wardline.ml.logistic`` takes plain gradient steps.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from wardline.ml.logistic import LogisticSpec
from wardline.schema import LABEL
from wardline.session import ship_package

BLOCK_ROWS = 20_000
#: A model has converged once a step would lower its mean loss a row by less than this.
TOLERANCE = 1e-13
MOST_PASSES = 200


def _blocks(rows):
    for some in batched(rows, BLOCK_ROWS):
        x, y, fold, test = zip(*some, strict=True)
        yield np.array(x, dtype=float), np.array(y, dtype=float), np.array(fold), np.array(test, dtype=bool)


def _sums(block, w: np.ndarray, excluded: np.ndarray, train_only: np.ndarray) -> np.ndarray:
    """Rows, loss, gradient and second derivatives of every model over one block, side by side."""
    x, y, fold, test = block
    member = (fold[:, None] != excluded) & ~(test[:, None] & train_only)
    side = (2 * y - 1)[:, None]
    wrong = np.exp(-np.logaddexp(0, side * (x @ w.T)))
    loss = np.where(member, np.logaddexp(0, -side * (x @ w.T)), 0.0)
    curve = np.where(member, wrong * (1 - wrong), 0.0)
    second = np.stack([(x * c[:, None]).T @ x for c in curve.T]).reshape(len(w), -1)
    return np.column_stack([member.sum(0), loss.sum(0), np.where(member, -side * wrong, 0.0).T @ x, second])


def _step(gradient: np.ndarray, second: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, float]:
    """The Newton step over the kept features, and how steeply the loss falls along it."""
    kept = np.flatnonzero(mask)
    second = second[np.ix_(kept, kept)]
    scale = np.sqrt(np.diag(second))
    scale[scale == 0] = 1.0
    step = np.zeros(len(mask))
    step[kept] = np.linalg.lstsq(second / np.outer(scale, scale), gradient[kept] / scale, rcond=1e-13)[0] / scale
    return step, float(gradient @ step)


def fit_converged(rows: DataFrame, specs: list[LogisticSpec], d: int) -> np.ndarray:
    """Weights (models x features) of least loss, without intercept or penalty.

    ``rows`` has features (array of d numbers), the label, fold and is_test. Where
    the classes can be told apart exactly, no weights have the least loss; then the
    loss is as good as zero. A model that doesn't converge is an error.
    """
    ship_package(rows.sparkSession)
    excluded = np.array([-2 if s.exclude_fold is None else s.exclude_fold for s in specs])
    train_only = np.array([s.train_only for s in specs])
    n = len(specs)
    w, step, size = np.zeros((n, d)), np.zeros((n, d)), np.ones(n)
    value, fall, done = np.full(n, np.inf), np.zeros(n), np.zeros(n, bool)
    blocks = rows.select("features", LABEL, "fold", "is_test").rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(MOST_PASSES):
            trial = w - size[:, None] * step
            sums = blocks.treeAggregate(
                np.zeros((n, 2 + d + d * d)),
                lambda total, block, at=trial: total + _sums(block, at, excluded, train_only),
                lambda a, b: a + b,
            )
            for i in np.flatnonzero(~done):
                loss = sums[i, 1]
                if loss > value[i] - 1e-4 * size[i] * fall[i] + 1e-12 * value[i]:
                    size[i] /= 2
                    continue
                w[i], value[i], size[i] = trial[i], loss, 1.0
                step[i], fall[i] = _step(sums[i, 2 : 2 + d], sums[i, 2 + d :].reshape(d, d), specs[i].mask)
                if fall[i] <= TOLERANCE * max(1.0, sums[i, 0]):
                    done[i], step[i] = True, 0.0
            if done.all():
                return w
    finally:
        blocks.unpersist()
    raise RuntimeError(f"{np.count_nonzero(~done)} of {n} logistic models did not converge in {MOST_PASSES} passes")
