"""Jobs keep what they fit as tables, and later scoring reads these back."""

import os

import pytest
from pyspark.sql import functions as F

from wardline.operators import tokens
from wardline.plans import logistic, prepare
from wardline.sources import saved, tables


def test_logistic_job_keeps_every_step(spark, small):
    path = logistic.run_job(spark, small)
    sweep, holdout, weights, scores = (spark.read.parquet(os.path.join(path, n)).collect() for n in ("sweep", "holdout", "weights", "scores"))
    assert [r["threshold"] for r in sorted(sweep)] == list(logistic.SWEEP_THRESHOLDS)
    best = [r["features"] for r in sweep if r["is_best"]]
    assert not best or len(weights) == best[0]
    assert holdout[0]["test_rows"] == -(-logistic.state(spark, small).rows.count() // 10)
    # The scores follow from the written weights.
    table = prepare.scoring_feature_table(spark, small).join(spark.createDataFrame(weights).select("feature", "weight"), "feature")
    z = {r["patient_no"]: r["z"] for r in table.groupBy("patient_no").agg(F.sum(F.col("value") * F.col("weight")).alias("z")).collect()}
    assert scores
    for r in scores:
        assert r["probability"] == pytest.approx(1 / (1 + 2.718281828459045 ** -max(-700.0, z[r["patient_no"]])), abs=1e-9)
    labels = {r["patient_no"]: r["prediction"] for r in scores}
    answers = {r[0]: r[1] for r in logistic.read_answer_sheet(spark, os.path.join(path, "answers")).collect()}
    assert answers == {r["patient_no"]: labels.get(r["patient_no"]) for r in tables.submission_template(spark, small).collect()}


def test_vocabularies_are_kept_for_scoring(spark, small):
    layout = prepare.fitted_layout(spark, small)
    path = saved.find(spark, prepare.VOCABULARY, saved.digest(tables.patients(spark, small)))
    kept = spark.read.parquet(path)
    assert sorted(kept.collect()) == sorted(tokens.vocabulary(tables.patients(spark, small)).collect())
    assert prepare.fitted_layout(spark, small) == layout
    names = prepare.scoring_feature_table(spark, small).select("position", "feature").distinct().orderBy("position").collect()
    assert [r["feature"] for r in names] == layout.names
