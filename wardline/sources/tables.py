"""Reading the cohort tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patients")


def scoring_patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_patients")


def vitals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vitals")


def submission_template(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submission_template")


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_cells")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")
