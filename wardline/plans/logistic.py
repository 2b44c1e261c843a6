"""The logistic job: variance-threshold sweep, holdout fit, weights, scoring, answer sheet.

One lock-step descent (see ``wardline.ml.logistic``) trains every model the job
needs in the same passes over the data: a model per distinct variance mask and
cross-validation fold, and a holdout model per mask. The model of all features is
fitted apart, when it is asked for. Thresholds that keep the same features share
their models. The fitted state is kept per session and folder, so the reports built
from it do not repeat the descent. ``run_job`` does every step and keeps its results as tables.
"""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.ml import logistic as lr
from wardline.operators import featurize, metrics, splits
from wardline.operators.selection import SWEEP_THRESHOLDS
from wardline.plans import evaluate, prepare
from wardline.schema import KEY, LABEL, NUMERIC_FEATURES
from wardline.session import scratch_path
from wardline.sources import csv_files, saved, tables

ITERATIONS = 1000
FOLDS = 5
HOLDOUT = 0.1
SEED = evaluate.SEED
_STATE: dict = {}


class LogisticState:
    """The job fitted on the complete patients of a frame, of which a share is held out."""

    def __init__(self, layout: featurize.FeatureLayout, frame: DataFrame, iterations: int = ITERATIONS, holdout: float = HOLDOUT):
        self.layout = layout
        d, n_num = self.layout.size, len(self.layout.numeric())
        self.n_num = n_num
        compact = featurize.compact(frame, self.layout)
        self.variances = featurize.feature_variances(compact, self.layout)
        var = np.array([v if v is not None else -1.0 for _, _, v in self.variances])
        folds = splits.stratified_kfold(frame, FOLDS)
        self.rows = lr.prepare_rows(compact, folds, splits.holdout_split(frame, holdout, SEED))
        masks: list[np.ndarray] = []
        self.mask_of: dict[float, int] = {}
        for t in [*SWEEP_THRESHOLDS, 0.0]:
            m = var > t
            for i, prev in enumerate(masks):
                if np.array_equal(prev, m):
                    self.mask_of[t] = i
                    break
            else:
                masks.append(m)
                self.mask_of[t] = len(masks) - 1
        self.masks = masks
        specs = []
        for i, m in enumerate(masks):
            if not m.any():
                continue
            # Without a threshold above 0 the features aren't chosen by folds.
            if any(self.mask_of[t] == i for t in SWEEP_THRESHOLDS):
                specs += [lr.LogisticSpec(m, exclude_fold=f, name=f"cv{i}_{f}", meta={"mask": i, "fold": f}) for f in range(FOLDS)]
            specs.append(lr.LogisticSpec(m, train_only=True, name=f"holdout{i}", meta={"mask": i}))
        self.specs = specs
        self.iterations = iterations
        self._sweep = None

    @cached_property
    def weights(self) -> np.ndarray:
        """Of the models that the sweep and the holdout need, one row for each of ``specs``."""
        return lr.fit_lockstep(self.rows, self.specs, self.layout.size, self.n_num, iterations=self.iterations)

    @cached_property
    def full_weights(self) -> np.ndarray:
        """Of the model with all features, fitted on all rows."""
        d = self.layout.size
        return lr.fit_lockstep(self.rows, [lr.LogisticSpec(np.ones(d, bool))], d, self.n_num, iterations=self.iterations)[0]

    def spec_index(self, name: str) -> int:
        return [s.name for s in self.specs].index(name)

    def sweep(self) -> list[tuple]:
        """(threshold, features, mean_f1, is_best) in threshold order."""
        if self._sweep is not None:
            return self._sweep
        parts = []
        for i, s in enumerate(self.specs):
            if s.exclude_fold is None:
                continue
            held = self.rows.where(F.col("fold") == s.exclude_fold)
            parts.append(lr.predict(held, self.weights[i], self.n_num).withColumn("spec", F.lit(i)))
        f1 = {}
        if parts:
            u = parts[0]
            for p in parts[1:]:
                u = u.unionByName(p)
            for r in metrics.binary_scores(u, LABEL, "prediction", ["spec"]).collect():
                f1[r["spec"]] = r["f1"]
        rows = []
        for t in SWEEP_THRESHOLDS:
            mi = self.mask_of[t]
            n_feat = int(self.masks[mi].sum())
            if n_feat == 0:
                rows.append((t, 0, None))
                continue
            scores = [f1.get(self.spec_index(f"cv{mi}_{f}"), 0.0) for f in range(FOLDS)]
            rows.append((t, n_feat, float(np.mean(scores))))
        best = None
        for t, _, m in rows:
            if m is not None and m > 0 and (best is None or m > best[1]):
                best = (t, m)
        self._sweep = [(t, n, m, best is not None and t == best[0]) for t, n, m in rows]
        return self._sweep

    def best_threshold(self) -> float:
        for t, _, _, is_best in self.sweep():
            if is_best:
                return t
        return 0.0

    def final_index(self) -> int:
        mi = self.mask_of[self.best_threshold()]
        if not self.masks[mi].any():
            raise ValueError("no feature has a variance above the chosen threshold")
        return self.spec_index(f"holdout{mi}")


def state(spark: SparkSession, folder: str) -> LogisticState:
    key = (spark.sparkContext.applicationId, folder, saved.digest(tables.patients(spark, folder), tables.vitals(spark, folder)))
    if key not in _STATE:
        _STATE[key] = LogisticState(*evaluate.complete_training(spark, folder))
    return _STATE[key]


def logistic_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """The gradient at zero weights: sum over patients of (0.5 - y) * x_j, divided by the feature count."""
    layout, frame = evaluate.complete_training(spark, folder)
    compact = featurize.compact(frame, layout)
    d, n_num = layout.size, len(layout.numeric())
    resid = F.lit(0.5) - F.col(LABEL)
    num = compact.agg(*[F.sum(resid * F.col("num")[j]).alias(f"g{j}") for j in range(n_num)]).first()
    hot = {
        r["p"]: r["g"]
        for r in compact.select(F.explode("hot").alias("p"), resid.alias("r")).groupBy("p").agg(F.sum("r").alias("g")).collect()
    }
    rows = []
    for f in layout.features:
        g = (num[f"g{f.position}"] or 0.0) if f.token is None else hot.get(f.position, 0.0)
        rows.append((f.position, f.name, float(g) / d))
    return spark.createDataFrame(rows, "position int, feature string, gradient double")


def logistic_train(spark: SparkSession, folder: str) -> DataFrame:
    st = state(spark, folder)
    w = st.full_weights
    rows = [(f.position, f.name, float(w[f.position])) for f in st.layout.features]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def _scoring_compact(spark: SparkSession, folder: str, layout) -> DataFrame:
    return featurize.compact(prepare.scoring_frame(spark, folder), layout, labelled=False)


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    st = state(spark, folder)
    scored = lr.predict(_scoring_compact(spark, folder, st.layout), st.full_weights, st.n_num)
    return scored.select(KEY, "probability", "prediction")


def variance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sweep_table(spark, state(spark, folder))


def sweep_table(spark: SparkSession, st: LogisticState) -> DataFrame:
    return spark.createDataFrame(st.sweep(), "threshold double, features int, mean_f1 double, is_best boolean")


def run_job(spark: SparkSession, folder: str) -> str:
    """Do the whole job and return the new folder of its tables.

    These are ``sweep`` (F1 of each variance threshold), ``holdout`` (accuracy and F1 on
    patients held out), ``weights`` of the features kept, ``scores`` of the unlabelled
    patients, and ``answers``, the filled answer sheet as CSV.
    """
    st = state(spark, folder)
    out = scratch_path(spark, "logistic-job")
    scored = lr.predict(_scoring_compact(spark, folder, st.layout), st.weights[st.final_index()], st.n_num)
    for name, table in (
        ("sweep", sweep_table(spark, st)),
        ("holdout", holdout_scores(st)),
        ("weights", weight_table(spark, st)),
        ("scores", scored.select(KEY, "probability", "prediction")),
    ):
        table.write.parquet(os.path.join(out, name))
    fill_answer_sheet(tables.submission_template(spark, folder), spark.read.parquet(os.path.join(out, "scores")), os.path.join(out, "answers"))
    return out


def logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run_job(spark, folder), "scores"))


def logistic_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_scores(state(spark, folder))


def holdout_scores(st: LogisticState) -> DataFrame:
    test = st.rows.where(F.col("is_test"))
    scored = lr.predict(test, st.weights[st.final_index()], st.n_num)
    s = metrics.binary_scores(scored, LABEL, "prediction")
    return s.select(F.col("rows").cast("long").alias("test_rows"), "accuracy", "f1")


def feature_weights(spark: SparkSession, folder: str) -> DataFrame:
    return weight_table(spark, state(spark, folder))


def weight_table(spark: SparkSession, st: LogisticState) -> DataFrame:
    i = st.final_index()
    mask = st.specs[i].mask
    rows = [(f.position, f.name, float(st.weights[i][f.position])) for f in st.layout.features if mask[f.position]]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def apply_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring patients' values of the features kept at the chosen threshold, renumbered from 0."""
    st = state(spark, folder)
    t = st.best_threshold()
    kept = [f for f, (_, _, v) in zip(st.layout.features, st.variances) if v is not None and v > t]
    new_pos = {f.position: i for i, f in enumerate(kept)}
    frame = prepare.scoring_frame(spark, folder)
    complete = frame.where(featurize.complete(frame))
    long_df = featurize.long_table(complete, st.layout, labelled=False)
    mapping = spark.createDataFrame([(p, q) for p, q in new_pos.items()], "position int, new_position int")
    return long_df.join(F.broadcast(mapping), "position").select(
        KEY, F.col("new_position").alias("position"), "feature", "value"
    )


def submission_export(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the answer sheet that the job filled with its labels and wrote as CSV."""
    return read_answer_sheet(spark, os.path.join(run_job(spark, folder), "answers"))


def fill_answer_sheet(template: DataFrame, scored: DataFrame, path: str) -> None:
    """Write the template's patients, in its order, with their predictions; patients without one get an empty field."""
    ordered = template.withColumn("_order", F.monotonically_increasing_id())
    filled = ordered.join(scored.select(KEY, F.col("prediction").alias("pred")), KEY, "left").select(KEY, F.col("pred").cast("int").alias(LABEL), "_order")
    csv_files.write_csv(filled, path, header=["No", "Target"], order_by="_order", line_sep="\r\n")


def read_answer_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written answer sheet. Only the first of its files has a header, so that is left out by its text."""
    lines = spark.read.option("lineSep", "\r\n").text(path).where("value != 'No,Target'")
    fields = F.split("value", ",")
    return lines.select(fields[0].cast("long").alias(KEY), fields[1].try_cast("int").alias(LABEL))


def toy_points(spark: SparkSession, folder: str) -> DataFrame:
    """(patient_no, num = [1, t, p], hot = [], target): standardised mean temperature and pulse."""
    e = prepare.entity_join(spark, folder).where(F.col("mean_temperature").isNotNull() & F.col("mean_pulse").isNotNull())
    st = e.agg(
        F.avg("mean_temperature").alias("mt"), F.stddev_pop("mean_temperature").alias("st"),
        F.avg("mean_pulse").alias("mp"), F.stddev_pop("mean_pulse").alias("sp"),
    ).first()

    def z(c, mu, sd):
        return (F.col(c) - F.lit(mu)) / F.lit(sd) if sd else F.lit(0.0)

    num = F.array(F.lit(1.0), z("mean_temperature", st["mt"], st["st"]), z("mean_pulse", st["mp"], st["sp"]))
    return e.select(KEY, num.alias("num"), F.array().cast("array<int>").alias("hot"), LABEL)


def toy_fit(spark: SparkSession, folder: str):
    key = (spark.sparkContext.applicationId, folder, "toy", saved.digest(tables.patients(spark, folder), tables.vitals(spark, folder)))
    if key not in _STATE:
        pts = toy_points(spark, folder)
        rows = lr.prepare_rows(pts)
        spec = lr.LogisticSpec(np.ones(3, bool), init=1.0, divisor="rows")
        _STATE[key] = (rows, lr.fit_lockstep(rows, [spec], 3, 3, iterations=100)[0])
    return _STATE[key]


def toy_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    _, w = toy_fit(spark, folder)
    names = ["bias", "temperature", "pulse"]
    return spark.createDataFrame([(i, names[i], float(w[i])) for i in range(3)], "idx int, name string, weight double")


def decision_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """How many points of each label lie on each side of the toy model's line w0 + w1 t + w2 p = 0."""
    rows, w = toy_fit(spark, folder)
    z = lr.linear_score(w, 3)
    return rows.select(F.col(LABEL).alias("label"), (z > 0).cast("int").alias("side")).groupBy("label", "side").agg(
        F.count(F.lit(1)).alias("points")
    )
