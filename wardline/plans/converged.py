"""The logistic job with fully converged weights, saved and used to score any later cohort.

The variance threshold is chosen by five-fold F1 and the model is judged on a tenth of
the patients, as in ``wardline.plans.logistic``. It is then refitted on all complete
patients. The fitted job is a folder of tables: ``features`` (every feature with its
token, whether it is kept, and its weight), ``sweep`` and ``holdout``. Scoring reads
``features`` back and fits nothing, so it can run in a later session.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.numeric import sigmoid
from wardline.ml.logistic import LogisticSpec
from wardline.ml.newton import fit_converged
from wardline.operators import featurize, metrics, splits
from wardline.operators.selection import SWEEP_THRESHOLDS
from wardline.plans import logistic, prepare
from wardline.schema import KEY, LABEL
from wardline.session import scratch_path
from wardline.sources import ingest, saved, tables

JOB = "converged-logistic"


def _probability(weights: np.ndarray) -> Column:
    terms = [F.col("features")[j] * F.lit(float(v)) for j, v in enumerate(weights) if v]
    return sigmoid(sum(terms, F.lit(0.0)))


def _f1(rows: DataFrame, scored_by: list[tuple[Column, np.ndarray]]) -> list[dict]:
    """Rows, accuracy and F1 of some weights, each on the rows of its condition, in one pass."""
    cases = F.array(*[F.when(where, F.struct(F.lit(i).alias("i"), (_probability(w) > 0.5).cast("int").alias("prediction"))) for i, (where, w) in enumerate(scored_by)])
    judged = rows.select(LABEL, F.explode(F.filter(cases, lambda c: c.isNotNull())).alias("c")).select(LABEL, "c.*")
    found = {r["i"]: r.asDict() for r in metrics.binary_scores(judged, LABEL, "prediction", ["i"]).collect()}
    return [found.get(i, {"rows": 0, "accuracy": None, "f1": 0.0}) for i in range(len(scored_by))]


def fit(patients: DataFrame, vitals: DataFrame, path: str) -> None:
    """Fit the whole job on a labelled cohort and write its tables under ``path``."""
    spark = patients.sparkSession
    layout = featurize.fit_layout(patients)
    frame = featurize.patient_frame(patients, vitals)
    frame = frame.where(featurize.complete(frame)).persist(StorageLevel.MEMORY_AND_DISK)
    variance = np.array([-1.0 if v is None else v for _, _, v in featurize.feature_variances(featurize.compact(frame, layout), layout)])
    parts = splits.stratified_kfold(frame, logistic.FOLDS).select(KEY, "fold").join(splits.holdout_split(frame, logistic.HOLDOUT, logistic.SEED), KEY)

    def fitted(thresholds: list[float]) -> tuple[np.ndarray, DataFrame, dict, np.ndarray]:
        """Positions of the features above the least threshold, rows of these, models of each threshold, and weights."""
        wide = np.flatnonzero(variance > min(thresholds))
        rows = featurize.vectors(frame, layout.select(wide.tolist()), only_complete=False).join(parts, KEY).persist(StorageLevel.MEMORY_AND_DISK)
        specs, first = [], {}
        for t in thresholds:
            mask = variance[wide] > t
            if mask.any() and mask.tobytes() not in first:
                first[mask.tobytes()] = len(specs)
                specs += [LogisticSpec(mask, exclude_fold=f) for f in range(logistic.FOLDS)]
                specs += [LogisticSpec(mask, train_only=True), LogisticSpec(mask)]
        weights = fit_converged(rows, specs, len(wide)) if specs else np.zeros((0, len(wide)))
        return wide, rows, {t: first.get((variance[wide] > t).tobytes()) for t in thresholds}, weights

    # Of indicators that exclude each other, few vary by more than a tenth, so these models are small.
    wide, rows, models, weights = fitted(list(SWEEP_THRESHOLDS)) if (variance > min(SWEEP_THRESHOLDS)).any() else (None, None, {}, None)
    starts = sorted({m for m in models.values() if m is not None})
    scores = _f1(rows, [(F.col("fold") == f, weights[m + f]) for m in starts for f in range(logistic.FOLDS)]) if starts else []
    mean = {m: float(np.mean([s["f1"] for s in scores[i * logistic.FOLDS : (i + 1) * logistic.FOLDS]])) for i, m in enumerate(starts)}
    best = max(SWEEP_THRESHOLDS, key=lambda t: mean.get(models.get(t), 0.0))
    chosen = mean.get(models.get(best), 0.0) > 0
    sweep = [(t, int((variance > t).sum()), mean.get(models.get(t)), chosen and t == best) for t in SWEEP_THRESHOLDS]
    if not chosen:
        best = 0.0
        if not (variance > best).any():
            raise ValueError("no feature varies among the complete patients")
        if rows is not None:
            rows.unpersist()
        wide, rows, models, weights = fitted([best])
    start = models[best]
    holdout = _f1(rows, [(F.col("is_test"), weights[start + logistic.FOLDS])])[0]
    final = np.zeros(layout.size)
    final[wide] = weights[start + logistic.FOLDS + 1]
    rows.unpersist()
    frame.unpersist()
    features = [(f.position, f.name, f.column, f.token, bool(variance[f.position] > best), float(final[f.position])) for f in layout.features]
    for name, data, schema in (
        ("sweep", sweep, "threshold double, features int, mean_f1 double, is_best boolean"),
        ("holdout", [(holdout["rows"], holdout["accuracy"], holdout["f1"])], "test_rows long, accuracy double, f1 double"),
        ("features", features, "position int, feature string, column string, token string, kept boolean, weight double"),
    ):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(path, name))


def fitted_job(spark: SparkSession, folder: str) -> str:
    """The folder of the job fitted on a folder's labelled patients; it is fitted if these data have no job yet."""
    patients, vitals = tables.patients(spark, folder), tables.vitals(spark, folder)
    key = saved.digest(patients, vitals)
    path = saved.find(spark, JOB, key)
    if path is None:
        path = scratch_path(spark, JOB)
        fit(patients, vitals, path)
        saved.register(spark, JOB, key, path)
    return path


def score(frame: DataFrame, path: str, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """(patient_no, probability, prediction) of the complete patients of a frame, by a saved job; ``keep`` names other columns to come first."""
    kept = frame.sparkSession.read.parquet(os.path.join(path, "features")).where("kept").orderBy("position").collect()
    layout = featurize.FeatureLayout([featurize.Feature(i, r["feature"], r["column"], r["token"]) for i, r in enumerate(kept)])
    rows = frame.where(featurize.complete(frame)).select(*keep, layout.values().alias("features"))
    scored = rows.select(*keep, _probability(np.array([r["weight"] for r in kept])).alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def converged_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled patients with the saved model; write the scores and the filled answer sheet."""
    out = scratch_path(spark, "converged-scores")
    score(prepare.scoring_frame(spark, folder), fitted_job(spark, folder)).write.parquet(os.path.join(out, "scores"))
    scores = spark.read.parquet(os.path.join(out, "scores"))
    logistic.fill_answer_sheet(tables.submission_template(spark, folder), scores, os.path.join(out, "answers"))
    return scores


def score_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Score the patients of newly arrived workbooks with the saved model; labels in the workbooks are ignored.

    Writes the scores and, beside them, the Info and TPR rows that can't be read.
    """
    cells = tables.workbook_cells(spark, folder)
    out = scratch_path(spark, "workbook-scores")
    info, bad_info = ingest.workbook_info(cells, labelled=False)
    readings, bad_readings = ingest.workbook_tpr(cells)
    first = info.groupBy(KEY).agg(F.min(F.struct("workbook", "row_no", *[c for c in ingest.INFO_COLUMNS if c not in (KEY, LABEL)])).alias("r")).select(KEY, "r.*")
    scored = score(featurize.patient_frame(first, readings, labelled=False), fitted_job(spark, folder))
    scored.join(first.select(KEY, "workbook"), KEY).select(KEY, "workbook", "probability", "prediction").write.parquet(os.path.join(out, "scores"))
    bad = bad_info.withColumn("sheet", F.lit("Info")).unionByName(bad_readings.withColumn("sheet", F.lit("TPR")))
    bad.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "scores"))
