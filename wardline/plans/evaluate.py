"""Splits, metrics, scaling, variance selection and naive Bayes jobs over a cohort folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.ml.naive_bayes import fit_gaussian_nb
from wardline.operators import featurize, metrics, selection, splits
from wardline.plans import prepare
from wardline.schema import KEY, LABEL, NUMERIC_FEATURES

SEED = 20250101


def complete_training(spark: SparkSession, folder: str):
    """(layout, patient frame of complete measured patients), persisted for reuse."""
    layout, frame = prepare.training_frame(spark, folder)
    frame = frame.where(featurize.complete(frame)).persist(StorageLevel.MEMORY_AND_DISK)
    return layout, frame


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    _, frame = complete_training(spark, folder)
    return splits.holdout_split(frame, fraction, seed)


def stratified_kfold(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return splits.stratified_kfold(prepare.entity_join(spark, folder), k)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(prepare.entity_join(spark, folder), "mean_temperature", LABEL)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(prepare.entity_join(spark, folder), "mean_temperature", LABEL)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    long_df = selection.long_from_columns(prepare.entity_join(spark, folder), NUMERIC_FEATURES)
    return selection.standard_scale_long(long_df)


def variance_select(spark: SparkSession, folder: str) -> DataFrame:
    layout, frame = complete_training(spark, folder)
    variances = featurize.feature_variances(featurize.compact(frame, layout), layout)
    rows = selection.variance_table(variances)
    return spark.createDataFrame(rows, "threshold double, feature string, position int, variance double, kept boolean")


def numeric_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Measured patients with all seven numeric features, as (patient_no, features, target)."""
    e = prepare.entity_join(spark, folder)
    cond = F.lit(True)
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return e.where(cond).select(
        KEY, F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES]).alias("features"), LABEL
    ).persist(StorageLevel.MEMORY_AND_DISK)


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    rows = numeric_vectors(spark, folder)
    model = fit_gaussian_nb(rows, len(NUMERIC_FEATURES))
    return model.transform(rows).select(KEY, "prob_1", "prediction")


def naive_bayes_predictions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Out-of-fold naive Bayes predictions: each fold scored by a model fitted on the others."""
    rows = numeric_vectors(spark, folder)
    folds = splits.stratified_kfold(rows, k).select(KEY, "fold")
    rows = rows.join(folds, KEY).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for f in range(k):
        model = fit_gaussian_nb(rows.where(F.col("fold") != f), len(NUMERIC_FEATURES))
        parts.append(model.transform(rows.where(F.col("fold") == f)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def naive_bayes_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = metrics.binary_scores(naive_bayes_predictions(spark, folder), LABEL, "prediction", ["fold"])
    return scores.select(F.col("fold").cast("int"), F.col("rows").cast("long"), "accuracy", "f1")


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = naive_bayes_cv_scores(spark, folder)
    cells = F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("score")),
        F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("score")),
    )
    return (
        s.select(F.inline(cells))
        .groupBy("metric")
        .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd"), F.count(F.lit(1)).cast("int").alias("folds"))
    )


def hard_prediction_auc(spark: SparkSession, folder: str) -> DataFrame:
    rows = numeric_vectors(spark, folder)
    model = fit_gaussian_nb(rows, len(NUMERIC_FEATURES))
    return metrics.hard_auc(model.transform(rows), LABEL, "prediction")
