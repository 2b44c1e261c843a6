"""Incremental jobs over the readings table: the day-by-day merge of arrivals into a patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.session import scratch_path
from wardline.sources import tables
from wardline.streaming import vitals as stream


def patient_means_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each arrival day of the readings, in date order, into a new patient-keyed table; read it back."""
    state_dir = scratch_path(spark, "patient-table")
    stream.merge_daily_arrivals(spark, tables.vitals(spark, folder), state_dir)
    return stream.read_patient_table(spark, state_dir)
