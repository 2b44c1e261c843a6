"""Long tables, in which each patient takes one row per token or feature, on patients made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from wardline.operators.encode import encode_long
from wardline.plans import prepare
from wardline.schema import MEASURES


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(1, "a,b,a"), (2, "b"), (3, None), (4, "ab")], "patient_no long, bacteria string").coalesce(1)


def _hits(cells, match):
    rows = encode_long(cells, {"comorbidities": [], "bacteria": ["a", "b"]}, match)
    # A few patients in one task still make many rows, which all cores should share.
    assert rows.rdd.getNumPartitions() > 1
    assert rows.count() == 8 and {r["list_column"] for r in rows.collect()} == {"bacteria"}
    return sorted((r["patient_no"], r["token"]) for r in rows.where("value = 1").collect())


def test_tokens_of_a_cell(cells):
    assert _hits(cells, "token") == [(1, "a"), (1, "b"), (2, "b")]


def test_whole_cells(cells):
    assert _hits(cells, "exact") == [(2, "b")]


def test_parts_of_a_cell(cells):
    assert _hits(cells, "substring") == [(1, "a"), (1, "b"), (2, "b"), (4, "a"), (4, "b")]


def test_feature_table_takes_little_disk(spark, tmp_path):
    tokens = [f"name {i}" for i in range(1003)]
    patients = spark.range(2000).select(
        F.col("id").alias("patient_no"), F.lit(1).alias("gender"), F.lit(50).alias("age"), F.lit(None).cast("string").alias("comorbidities"),
        F.lit(None).cast("string").alias("antibiotics"), F.element_at(F.array(*map(F.lit, tokens)), (F.col("id") % 1003 + 1).cast("int")).alias("bacteria"),
        F.lit(0).alias("target"),
    ).withColumn("bacteria", F.translate("bacteria", "0", "o"))
    patients.write.parquet(str(tmp_path / "patients.parquet"))
    patients.select("patient_no", *[F.lit(1.0).alias(m) for m in MEASURES]).write.parquet(str(tmp_path / "vitals.parquet"))
    table = prepare.feature_table(spark, str(tmp_path))
    assert table.count() == 2000 * 1010
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    assert size < table.count() / 4
