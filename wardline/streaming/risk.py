"""Each patient's risk day by day, from readings that arrive as a stream.

The stream keeps, per patient and day of arrival, the count of rows and the sums of
the valid values. A day's features follow from the sums of all days up to it, so a
row that is read late counts from its own day on, and neither the order of reading
nor the way it is cut into batches changes a result. After a stop the query goes on
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.cleaning import null_sentinel
from wardline.functions.timecols import utc_day
from wardline.operators.tokens import distinct_patients
from wardline.operators.vitals import valid
from wardline.plans import converged
from wardline.schema import KEY, LIST_COLUMNS, MEASURES
from wardline.streaming import vitals as stream

DAY = "day"


def stream_arrival_sums(
    readings: DataFrame, patients: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start (and with ``available_now``, run to the end of what has landed) the sums of the patients' readings by day of arrival."""
    sums = [F.sum(valid(m)).alias(f"sum_{m}") for m in MEASURES] + [F.count(valid(m)).alias(f"n_{m}") for m in MEASURES]
    own = readings.join(patients.select(KEY).distinct(), KEY, "left_semi")
    by_day = own.groupBy(KEY, utc_day(own, "loaded_at").alias(DAY)).agg(F.count(F.lit(1)).alias("readings"), *sums)
    return stream.run_to_table(by_day, table_dir, checkpoint_dir, available_now=available_now)


def score_days(spark: SparkSession, patients: DataFrame, table_dir: str, job: str) -> DataFrame:
    """(patient_no, day, readings, probability, prediction) for every day on which readings of a patient arrived.

    ``job`` is the folder of a saved logistic job, and ``readings`` counts all rows up to that
    day. A day on which a measure has had no valid value yet has no row.
    """
    sums = stream.latest_versions(spark, table_dir, [KEY, DAY])
    # A patient has one row per day at most.
    so_far = Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = ["readings", *[f"{part}_{m}" for m in MEASURES for part in ("sum", "n")]]
    total = sums.select(KEY, DAY, *[F.sum(c).over(so_far).alias(c) for c in names])
    means = stream.means_from_sums(total, (KEY, DAY))
    people = distinct_patients(patients).select(KEY, "gender", "age", *[null_sentinel(c).alias(c) for c in LIST_COLUMNS])
    return converged.score(means.join(people, KEY), job, (KEY, DAY, "readings"))
