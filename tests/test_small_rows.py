"""Operators on small rows built by the tests, with hand-computed answers."""

import numpy as np
from pyspark.sql import functions as F
from wardline.operators import metrics, splits, tokens
from wardline.operators.encode import encode_long


def test_fold_example(spark):
    labels = [1, 0, 0, 1, 0, 0, 0, 1, 0, 0]
    df = spark.createDataFrame([(i + 1, y) for i, y in enumerate(labels)], "patient_no long, target int")
    got = {r["patient_no"]: r["fold"] for r in splits.stratified_kfold(df, 3).collect()}
    assert [got[i + 1] for i in range(10)] == [0, 0, 0, 1, 0, 1, 1, 2, 2, 2]


def test_holdout_size_and_seed(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 31)], "patient_no long")
    a = splits.holdout_split(df, 0.1, seed=7)
    b = splits.holdout_split(df.repartition(5), 0.1, seed=7)
    assert a.where("is_test").count() == 3
    assert sorted(r[0] for r in a.where("is_test").collect()) == sorted(r[0] for r in b.where("is_test").collect())


def test_shuffle_quotas(spark):
    df = spark.createDataFrame([(i, 1 if i % 4 == 0 else 0) for i in range(1, 101)], "patient_no long, target int")
    s = splits.stratified_shuffle(df, 10, 0.1, seed=3).join(df, "patient_no")
    per = s.where("is_test").groupBy("split", "target").count().collect()
    assert all(r["count"] in ((3, 2) if r["target"] == 1 else (7, 8)) for r in per)
    assert s.where("is_test").groupBy("split").count().where("count != 10").count() == 0


def test_metrics_example(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 0), (0, 0), (0, 0), (0, 0), (0, 1)], "target int, prediction int"
    )
    s = metrics.binary_scores(df).first()
    assert abs(s["accuracy"] - 2 / 3) < 1e-12 and abs(s["f1"] - 0.5) < 1e-12
    assert abs(metrics.hard_auc(df).first()["auc"] - 0.625) < 1e-12
    auc = metrics.roc_auc(df, "prediction", "target").first()["auc"]
    assert abs(auc - 0.625) < 1e-12


def test_edge_case_cohort(spark):
    # invented patients covering the list-cell dirt: doses, routes, tabs, empty pieces, blanks
    rows = [
        (1, 1, 60, "1,4", "Alphacin 500mg,po", "Bacillus one", 0),
        (2, 2, 70, "1", "0", "0", 1),
        (3, 2, 80, "0", "Betacin,po,Betacin,po", None, 0),
        (4, 1, 50, "2", "Betacin", "Bacillus one (R)", 0),
        (5, 2, 40, "1,2", "\tBetacin ,,po", "Bacillus one,Coccus two,", 1),
        (6, 2, 90, "4", "Tigacin 0.5g", " ", 0),
    ]
    df = spark.createDataFrame(
        rows, "patient_no long, gender int, age int, comorbidities string, antibiotics string, bacteria string, target int"
    )
    vocab = {(r["list_column"], r["token"]): r["idx"] for r in tokens.vocabulary(df).collect()}
    assert [t for (c, t), _ in sorted(vocab.items(), key=lambda kv: kv[1]) if c == "comorbidities"] == ["1", "4", "2"]
    assert sorted(t for (c, t) in vocab if c == "antibiotics") == sorted(["Betacin", "po", "\tBetacin "])
    stripped = {r["patient_no"]: r["antibiotics"] for r in tokens.strip_dosages(df).collect()}
    assert [stripped[i] for i in (1, 2, 5, 6)] == ["Alphacin,po", "", "Betacin,,po", "Tacin"]
    freq = {r["token"]: r["occurrences"] for r in tokens.frequent_text_vocabulary(df).where("list_column = 'antibiotics'").collect()}
    assert freq == {"po": 4, "Betacin": 4}
    cells = tokens.null_sentinels(df).select("patient_no", F.col("comorbidities"))
    enc = encode_long(cells, {"comorbidities": ["1", "4", "2"]}, "exact").where("value = 1").collect()
    assert sorted((r["patient_no"], r["token"]) for r in enc) == [(2, "1"), (4, "2"), (6, "4")]
