"""Vital-sign readings: per-patient means, copies, corrections, quality and lateness.

The readings table is the largest input and one long-stay patient may hold a
large share of it. Every per-patient result is therefore a partial (map-side)
aggregation, which collapses a hot patient to one row per task before the
shuffle; no operator here windows over all readings of one patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.timecols import MICROS_PER_HOUR, epoch_micros, utc_day
from wardline.operators.tokens import distinct_patients
from wardline.schema import KEY, MEASURES


def valid(c: str) -> Column:
    """The measure where it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def measurement_means(vitals: DataFrame, measures=MEASURES, with_count: bool = False) -> DataFrame:
    """Mean of each measure per patient_no, ignoring NULL and NaN; every row counts."""
    aggs = [F.avg(valid(m)).alias(f"mean_{m}") for m in measures]
    if with_count:
        aggs = [F.count(F.lit(1)).alias("readings"), *aggs]
    return vitals.groupBy(KEY).agg(*aggs)


def entity_join(patients: DataFrame, vitals: DataFrame) -> DataFrame:
    """Labelled patients' gender, age and label beside their averaged readings (inner join)."""
    p = distinct_patients(patients).select(KEY, "gender", "age", "target")
    means = measurement_means(vitals)
    return p.join(means, KEY, "inner").select(
        KEY, "gender", "age", *[f"mean_{m}" for m in MEASURES], "target"
    )


def vitals_dedup(vitals: DataFrame) -> DataFrame:
    """One row per group of identical readings (NULL equals NULL, NaN equals NaN) with its size."""
    cols = vitals.columns
    return vitals.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def latest_readings(vitals: DataFrame, measures=MEASURES) -> DataFrame:
    """The last-arrived version of each (patient_no, recorded_at) reading.

    Among rows sharing the greatest loaded_at, each measure keeps its largest
    value with NaN above every number and NULL below: that is exactly the
    maximum of the struct (loaded_at, measure), so one partial aggregation does it.
    """
    aggs = [F.max(F.struct("loaded_at", m)).getField(m).alias(m) for m in measures]
    return (
        vitals.where(F.col("recorded_at").isNotNull())
        .groupBy(KEY, "recorded_at")
        .agg(*aggs, F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("versions"))
        .select(KEY, "recorded_at", *measures, "loaded_at", "versions")
    )


def unmatched_patients(patients: DataFrame, scoring: DataFrame, vitals: DataFrame) -> DataFrame:
    """Patients an inner join would lose, and readings of unregistered chart numbers."""
    counts = vitals.groupBy(KEY).agg(F.count(F.lit(1)).alias("vitals_rows"))
    train = patients.select(KEY).distinct()
    score = scoring.select(KEY).distinct()

    def no_vitals(keys: DataFrame, kind: str) -> DataFrame:
        return keys.join(counts, KEY, "left_anti").select(
            KEY, F.lit(kind).alias("kind"), F.lit(0).cast("long").alias("vitals_rows")
        )

    unknown = (
        counts.join(train, KEY, "left_anti")
        .join(score, KEY, "left_anti")
        .select(KEY, F.lit("unknown_patient").alias("kind"), "vitals_rows")
    )
    return no_vitals(train, "training_no_vitals").unionByName(no_vitals(score, "scoring_no_vitals")).unionByName(unknown)


def quality_report(vitals: DataFrame, measures=MEASURES) -> DataFrame:
    """Per measure: rows, NULLs, NaNs, valid values and the range and mean of the valid ones."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        c = F.col(m)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{m}__nans"),
            F.count(valid(m)).alias(f"{m}__valid"),
            F.min(valid(m)).alias(f"{m}__min"),
            F.max(valid(m)).alias(f"{m}__max"),
            F.avg(valid(m)).alias(f"{m}__mean"),
        ]
    one = vitals.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col("rows").alias("rows"),
                F.col(f"{m}__nulls").alias("nulls"),
                F.col(f"{m}__nans").alias("nans"),
                F.col(f"{m}__valid").alias("valid"),
                F.col(f"{m}__min").alias("min"),
                F.col(f"{m}__max").alias("max"),
                F.col(f"{m}__mean").alias("mean"),
            )
            for m in measures
        ]
    )
    return one.select(F.inline(rows))


def late_report(vitals: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC day of measurement: readings, readings loaded more than a day late, worst delay."""
    delay = epoch_micros(vitals, "loaded_at") - epoch_micros(vitals, "recorded_at")
    return (
        vitals.where(F.col("recorded_at").isNotNull())
        .select(utc_day(vitals, "recorded_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("delay") > F.lit(int(late_after_hours * MICROS_PER_HOUR))).alias("late"),
            (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )
