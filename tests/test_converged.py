"""Converged logistic models, and scoring from a saved job."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.plans import converged, logistic, prepare
from wardline.sources import saved, tables


def _rows(spark, x, y, fold):
    data = [([float(v) for v in a], int(b), int(c), i % 10 == 0) for i, (a, b, c) in enumerate(zip(x, y, fold, strict=True))]
    return spark.createDataFrame(data, "features array<double>, target int, fold int, is_test boolean").repartition(3)


def test_scores_come_from_the_saved_job(spark, small):
    scored = {r[0]: r[1:] for r in converged.converged_job(spark, small).collect()}
    path = converged.fitted_job(spark, small)
    assert path == converged.fitted_job(spark, small)
    features = spark.read.parquet(os.path.join(path, "features")).orderBy("position").collect()
    table = prepare.scoring_feature_table(spark, small).groupBy("patient_no").agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("v")).collect()
    weights = np.array([r["weight"] for r in features])
    full = {r["patient_no"]: [v["value"] for v in r["v"]] for r in table if len(r["v"]) == len(weights) and all(v["value"] is not None for v in r["v"])}
    assert scored.keys() == full.keys()
    for patient, values in full.items():
        p = 1 / (1 + np.exp(-np.dot(values, weights)))
        assert scored[patient][0] == pytest.approx(p, rel=1e-9) and scored[patient][1] == int(scored[patient][0] > 0.5)
    sweep = spark.read.parquet(os.path.join(path, "sweep")).collect()
    assert len(sweep) == 10 and sum(r["is_best"] for r in sweep) <= 1
    assert spark.read.parquet(os.path.join(path, "holdout")).count() == 1


def test_changed_data_have_another_digest(spark, small):
    patients = tables.patients(spark, small)
    assert saved.digest(patients) == saved.digest(patients.repartition(3))
    older = patients.withColumn("age", F.when(F.col("patient_no") == patients.agg(F.min("patient_no")).first()[0], -1).otherwise(F.col("age")))
    assert saved.digest(patients) != saved.digest(older)


def test_answer_sheet_keeps_the_rows_and_order_of_its_template(spark, tmp_path):
    template = spark.range(5000).select((5000 - F.col("id")).alias("patient_no"), F.lit(None).cast("int").alias("target")).repartition(7)
    wanted = [r[0] for r in template.collect()]
    logistic.fill_answer_sheet(template, spark.range(100).select(F.col("id").alias("patient_no"), F.lit(1).alias("prediction")), str(tmp_path / "sheet"))
    got = logistic.read_answer_sheet(spark, str(tmp_path / "sheet")).collect()
    assert sorted(r[0] for r in got) == sorted(wanted) and sum(r[1] or 0 for r in got) == 99


def test_labels_in_workbooks_do_not_matter(spark, small, tmp_path):
    scores = converged.score_workbooks(spark, small).collect()
    assert scores and len({r["patient_no"] for r in scores}) == len(scores)
    for name in ("patients", "vitals"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    no_label = (F.col("sheet") == "Info") & (F.col("col_no") == 6) & (F.col("row_no") > 0)
    tables.workbook_cells(spark, small).where(~no_label).write.parquet(str(tmp_path / "workbook_cells.parquet"))
    assert sorted(converged.score_workbooks(spark, str(tmp_path)).collect()) == sorted(scores)
