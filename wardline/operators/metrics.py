"""Classification metrics as aggregations: accuracy, F1, ROC curve and its area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.ranks import row_number_within, running_sums


def binary_scores(pred: DataFrame, label: str = "target", prediction: str = "prediction", group_cols=()) -> DataFrame:
    """rows, accuracy and F1 of class 1 (0 when 2TP + FP + FN is 0), per group."""
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y != 1) & (p == 1))
    fn = F.count_if((y == 1) & (p != 1))
    agg = pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0))
    return agg.select(*group_cols, "rows", "accuracy", f1.alias("f1"))


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """(score, pos, neg) per distinct non-NULL score."""
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )


def _cumulative(counts: DataFrame) -> DataFrame:
    """Running positives and negatives over distinct scores, highest score first."""
    return running_sums(counts.withColumn("_ord", -F.col("score")), "_ord", ["pos", "neg"])


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count one half), with P and N."""
    cum = _cumulative(score_counts(df, score, label))
    tot = cum.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))).alias("_area2"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_area2") / (2.0 * F.col("positives") * F.col("negatives")),
    )
    return tot.select(auc.alias("auc"), F.col("positives").cast("long"), F.col("negatives").cast("long"))


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """(point, threshold, fpr, tpr) with collinear points dropped and (0, 0) first.

    A point is kept when it is the first or the last, or when its step from the
    previous point differs from its step to the next; a step between adjacent
    distinct scores is exactly the next score's (neg, pos) counts.
    """
    counts = score_counts(df, score, label)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    spark = df.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    cum = _cumulative(counts)
    numbered = row_number_within(cum.withColumn("_ord", -F.col("score")), ["_ord"], out="i")
    nxt = numbered.select((F.col("i") - 1).alias("i"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    last = numbered.agg(F.max("i")).first()[0]
    joined = numbered.join(nxt, "i", "left")
    keep = (
        (F.col("i") == 0)
        | (F.col("i") == last)
        | (F.col("pos") != F.col("next_pos"))
        | (F.col("neg") != F.col("next_neg"))
    )
    kept = joined.where(keep).select("i", "score", "cum_pos", "cum_neg")
    renumbered = row_number_within(kept, ["i"], out="k")
    points = renumbered.select(
        (F.col("k") + 1).cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(N))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(P))).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], schema)
    return origin.unionByName(points)


def hard_auc(pred: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """(auc, tpr, tnr) of 0/1 predictions: the ROC area equals (TPR + TNR) / 2."""
    y, p = F.col(label), F.col(prediction)
    agg = pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(y == 1).alias("P"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
        F.count_if(y != 1).alias("N"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    tpr = F.when(ok, F.col("tp") / F.col("P"))
    tnr = F.when(ok, F.col("tn") / F.col("N"))
    return agg.select(((tpr + tnr) / 2).alias("auc"), tpr.alias("tpr"), tnr.alias("tnr"))
