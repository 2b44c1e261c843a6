"""Linear SVMs with squared hinge loss, many models in the same passes, and Platt scaling.

A model minimises 0.5 |w|^2 + C * sum over its training rows of
max(0, 1 - y (w . x + b))^2 with y in {-1, +1}; the intercept is not
penalised. The loss is differentiable, so the finite Newton method of
Keerthi and DeCoste (2005) applies: each pass computes, for every model at
once, the objective, the gradient and the generalised Hessian
(sum of x x^T over rows inside the margin), each partition with NumPy on its
cached block and Spark summing the partials. Only (models x (p + p^2))
numbers reach the driver, which takes a Newton step per model, halving it
when the objective does not fall. Models that differ only in C or in their
training rows (cross-validation folds, shuffle splits, refits) share passes.

Platt scaling fits p = 1 / (1 + exp(A * margin + B)) by Newton's method on
one aggregation per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.ml.trees import cache_blocks
from wardline.session import ship_package


#: Rows of a block that are worked on together.
ROWS_AT_A_TIME = 20_000


def _weights(assign: np.ndarray, groups: np.ndarray, holds: np.ndarray) -> np.ndarray:
    """Which rows each model is fitted on."""
    own = assign[:, groups]
    return (own >= 0) & (own != holds[None, :])


@dataclass
class SVMSpec:
    """One model: its C, the rows it trains on, and which of the given maps its features come from."""

    c: float
    group: int = 0
    hold: int = -2
    kernel: int = 0


def _pass(blocks, theta: np.ndarray, specs: list[SVMSpec], maps: "list[RandomFourierMap] | None" = None):
    """(objective loss sums, gradient sums, Hessian sums) of every model at theta (models x p).

    With ``maps``, rows are mapped anew in each pass. That is little work beside the
    Hessians, and the mapped rows are many times larger than the rows.
    """
    groups = np.array([s.group for s in specs])
    holds = np.array([s.hold for s in specs])
    kernels = np.array([s.kernel for s in specs])
    m, p = theta.shape
    th = theta.copy()

    def part(block):
        loss, grad, hess = np.zeros(m), np.zeros((m, p)), np.zeros((m, p, p))
        for start in range(0, len(block[0]), ROWS_AT_A_TIME):
            x, y, a = (c[start : start + ROWS_AT_A_TIME] for c in block)
            s = np.where(y == 1, 1.0, -1.0)
            w = _weights(a, groups, holds)
            ones = np.ones((x.shape[0], 1))
            for kernel in np.unique(kernels):
                js = np.nonzero(kernels == kernel)[0]
                xt = np.hstack([maps[kernel].columns(x) if maps else x, ones])
                z = xt @ th[js].T
                marg = 1.0 - s[:, None] * z
                act = (marg > 0) & w[:, js]
                coef = np.where(act, marg, 0.0)
                loss[js] += (coef * coef).sum(0)
                grad[js] -= (coef * s[:, None]).T @ xt
                for q, j in enumerate(js):
                    xa = xt[act[:, q]]
                    hess[j] += xa.T @ xa
        return loss, grad, hess

    def add(u, v):
        return u[0] + v[0], u[1] + v[1], u[2] + v[2]

    # One task adds up the blocks, so that the driver gets the sums of the models once, however many blocks there are.
    return blocks.map(lambda block: (0, part(block))).reduceByKey(add, 1).values().collect()[0]


def fit_squared_hinge(blocks, specs: list[SVMSpec], d: int, max_iter: int = 60, tol: float = 1e-9, maps: "list[RandomFourierMap] | None" = None) -> np.ndarray:
    """Weights (models x (d + 1)), the last column the intercept. ``d`` counts the mapped features if there are ``maps``."""
    m, p = len(specs), d + 1
    cs = np.array([s.c for s in specs], dtype=float)
    reg = np.ones(p)
    reg[-1] = 0.0
    theta = np.zeros((m, p))
    loss, grad, hess = _pass(blocks, theta, specs, maps)

    def objective(th, loss):
        return 0.5 * (th[:, :-1] ** 2).sum(1) + cs * loss

    obj = objective(theta, loss)
    step = np.ones(m)
    direction = np.zeros((m, p))
    done = np.zeros(m, dtype=bool)

    def newton(th, grad, hess, models):
        dirs = np.zeros((m, p))
        for j in models:
            g = reg * th[j] + 2.0 * cs[j] * grad[j]
            h = np.diag(reg) + 2.0 * cs[j] * hess[j]
            h[-1, -1] += 1e-10
            dirs[j] = -np.linalg.solve(h, g)
        return dirs

    direction = newton(theta, grad, hess, range(m))
    for _ in range(max_iter):
        trial = theta + step[:, None] * direction
        trial[done] = theta[done]
        live = np.flatnonzero(~done)
        loss[live], grad[live], hess[live] = _pass(blocks, trial[live], [specs[j] for j in live], maps)
        obj_t = objective(trial, loss)
        better = (obj_t <= obj) & ~done
        small = np.abs(step[:, None] * direction).max(1) <= tol * (1.0 + np.abs(theta).max(1))
        if better.any():
            theta[better] = trial[better]
            new_dir = newton(theta, grad, hess, np.flatnonzero(better))
            gain = obj[better] - obj_t[better]
            obj[better] = obj_t[better]
            direction[better] = new_dir[better]
            step[better] = 1.0
            done[better] |= gain <= tol * (1.0 + np.abs(obj[better]))
        worse = ~better & ~done
        step[worse] *= 0.5
        done |= small | (step < 1e-12)
        if done.all():
            break
    return theta


def margin(features, theta: np.ndarray) -> Column:
    """w . x + b of an array<double> column (a name or a Column)."""
    w = F.array(*[F.lit(float(v)) for v in theta[:-1]])
    x = F.col(features) if isinstance(features, str) else features
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(float(theta[-1])), lambda acc, v: acc + v)


def fit_platt(df: DataFrame, score: str, label: str = "target", group: str | None = None, max_iter: int = 100,
              tol: float = 1e-10):
    """(A, B) maximising the likelihood of the labels under 1 / (1 + exp(A * score + B)).

    With ``group``, one (A, B) per group value, all fitted in the same
    aggregations: {group value: (A, B)}.
    """
    g = F.col(group) if group else F.lit(0)
    df = df.select(g.alias("_g"), F.col(score).alias("f"), F.col(label).cast("double").alias("y"))
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    keys = [r["_g"] for r in df.select("_g").distinct().collect()]
    params = {k: (0.0, 0.0) for k in keys}
    done = {k: False for k in keys}
    for _ in range(max_iter):
        a_col, b_col = F.lit(0.0), F.lit(0.0)
        for k, (a, b) in params.items():
            a_col = F.when(F.col("_g") == k, F.lit(a)).otherwise(a_col)
            b_col = F.when(F.col("_g") == k, F.lit(b)).otherwise(b_col)
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(a_col * F.col("f") + b_col))
        wq = q * (F.lit(1.0) - q)
        rows = df.groupBy("_g").agg(
            F.sum((F.col("y") - q) * F.col("f")).alias("ga"), F.sum(F.col("y") - q).alias("gb"),
            F.sum(wq * F.col("f") * F.col("f")).alias("haa"), F.sum(wq * F.col("f")).alias("hab"),
            F.sum(wq).alias("hbb"),
        ).collect()
        for r in rows:
            k = r["_g"]
            if done[k]:
                continue
            # The log-likelihood has gradient sum (q - y) [f, 1] and Hessian -sum q(1 - q) [f, 1]^T [f, 1];
            # gv below is minus that gradient, so subtracting H^-1 gv is the Newton ascent step.
            gv = np.array([r["ga"] or 0.0, r["gb"] or 0.0])
            h = np.array([[r["haa"] or 0.0, r["hab"] or 0.0], [r["hab"] or 0.0, r["hbb"] or 0.0]]) + 1e-12 * np.eye(2)
            delta = np.linalg.solve(h, gv)
            a, b = params[k]
            params[k] = (a - delta[0], b - delta[1])
            done[k] = np.abs(delta).max() <= tol * (1.0 + abs(a) + abs(b))
        if all(done.values()):
            break
    df.unpersist()
    if group is None:
        return tuple(float(v) for v in params.get(0, (0.0, 0.0)))
    return {k: (float(a), float(b)) for k, (a, b) in params.items()}


def platt_probability(score: Column, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * score + F.lit(b)))


def held_out_counts(blocks, theta: np.ndarray, specs: list[SVMSpec], evaluate_on=None) -> np.ndarray:
    """(models x 4) counts tp, fp, fn, tn of margin > 0 on each model's held-out rows.

    A model is evaluated on the rows whose assign[group] equals its hold value,
    or ``evaluate_on[model]`` when given.
    """
    groups = np.array([s.group for s in specs])
    holds = np.array([s.hold for s in specs] if evaluate_on is None else evaluate_on)
    bt = blocks.context.broadcast(theta)

    def part(block):
        x, y, a = block
        p = np.hstack([x, np.ones((x.shape[0], 1))]) @ bt.value.T > 0
        h = a[:, groups] == holds[None, :]
        pos = (y == 1)[:, None]
        return np.stack([(p & pos & h).sum(0), (p & ~pos & h).sum(0), (~p & pos & h).sum(0), (~p & ~pos & h).sum(0)],
                        axis=1).astype(float)

    out = blocks.map(part).treeAggregate(np.zeros((len(specs), 4)), lambda u, v: u + v, lambda u, v: u + v)
    bt.unpersist()
    return out


@dataclass
class RandomFourierMap:
    """Random cosine features of the RBF kernel exp(-gamma |x - x'|^2) (Rahimi and Recht, 2007).

    A row x maps to sqrt(2 / D) * cos(W^T x + b), with W (d x D) normal of
    variance 2 * gamma and b uniform on [0, 2 pi). Inner products of the
    mapped rows approximate the kernel, with an error that shrinks as D grows,
    so a linear SVM on them approximates the kernel SVM.
    """

    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def draw(cls, d: int, dim: int, gamma: float, seed: int) -> "RandomFourierMap":
        rng = np.random.default_rng(seed)
        return cls(rng.standard_normal((d, dim)) * np.sqrt(2.0 * gamma), rng.uniform(0.0, 2.0 * np.pi, dim))

    @property
    def dim(self) -> int:
        return self.weights.shape[1]

    def columns(self, x: np.ndarray) -> np.ndarray:
        """The mapped rows of an array."""
        return np.sqrt(2.0 / self.dim) * np.cos(x @ self.weights + self.offsets)

    def transform(self, df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
        """Replace (or add) ``out`` with the mapped features; other columns pass through, in Arrow batches."""
        import pandas as pd

        d = self.weights.shape[0]
        fields = [f for f in df.schema.fields if f.name != out]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{out}` array<double>"
        names = [f.name for f in fields]

        def apply(batches):
            for batch in batches:
                if len(batch) == 0:
                    continue
                x = np.stack(batch[features].to_numpy()).astype(float).reshape(len(batch), d)
                res = {c: batch[c] for c in names}
                res[out] = list(self.columns(x))
                yield pd.DataFrame(res)

        ship_package(df.sparkSession)
        return df.mapInPandas(apply, schema)


def transform_many(df: DataFrame, maps: list[RandomFourierMap], features: str = "features",
                   out: str = "mapped") -> DataFrame:
    """Adds ``out``: the concatenated features of every map (len(maps) x D values per row)."""
    import pandas as pd

    d = maps[0].weights.shape[0]
    fields = [f for f in df.schema.fields if f.name != out]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{out}` array<double>"
    names = [f.name for f in fields]

    def apply(batches):
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.stack(batch[features].to_numpy()).astype(float).reshape(len(batch), d)
            z = np.hstack([m.columns(x) for m in maps])
            res = {c: batch[c] for c in names}
            res[out] = list(z)
            yield pd.DataFrame(res)

    ship_package(df.sparkSession)
    return df.mapInPandas(apply, schema)


def held_out_margins(rows: DataFrame, maps: list[RandomFourierMap], theta: np.ndarray, label: str = "target") -> DataFrame:
    """(g, m, label): for each group and each of its training rows, the margin of the model that did not see the row's fold.

    ``assign`` has the row's fold in each group (-1 outside of it), ``theta`` the weights by group and fold.
    """
    import pandas as pd

    def apply(batches):
        for batch in batches:
            if len(batch) == 0:
                continue
            x, folds = np.stack(batch["features"].to_numpy()).astype(float), np.stack(batch["assign"].to_numpy())
            for g, own in enumerate(maps):
                used = np.flatnonzero(folds[:, g] >= 0)
                margins = own.columns(x[used]) @ theta[g, :, :-1].T + theta[g, :, -1]
                yield pd.DataFrame({"g": g, "m": margins[np.arange(len(used)), folds[used, g]], label: batch[label].to_numpy()[used]})

    ship_package(rows.sparkSession)
    return rows.select("features", "assign", label).mapInPandas(apply, f"g int, m double, `{label}` int")


def rbf_gamma(df: DataFrame, d: int, features: str = "features") -> float:
    """1 / (d * v), v the population variance of all feature values pooled."""
    r = df.select(F.explode(features).alias("v")).agg(F.var_pop("v").alias("v")).first()
    v = r["v"] or 0.0
    return 1.0 / (d * v) if v > 0 else 1.0
