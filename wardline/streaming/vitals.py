"""Vital-sign readings as a stream: running patient means, daily counts, hourly windows, daily merges.

The streaming jobs read a folder where files of readings land, in the order
they arrive, with Structured Streaming. Their state (per patient, or per day
and patient) lives in Spark's state store under a checkpoint location in the
shared checkpoint folder, so a stopped query resumes from its last committed
micro-batch without losing or double-counting a row.

Results go to a versioned table: each micro-batch writes the rows it updated
into its own partition ``batch=<id>``, overwriting that partition if the batch
is replayed after a failure, so the sink is idempotent. Reading the table
takes, per key, the row of the highest batch. No batch rewrites the whole
table.

Aggregates are kept as sums and counts of valid values (neither NULL nor
NaN), so a mean is always the exact average of everything seen so far, and
late rows simply update their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.vitals import latest_readings
from wardline.schema import KEY, MEASURES


def _valid(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _as_instant(c: str) -> Column:
    """Timestamps as instants (UTC wall clock for TIMESTAMP_NTZ input)."""
    return F.to_timestamp(F.col(c))


def read_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Readings landing anywhere under ``source_dir`` as a stream, with the schema of the files already there."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def _versioned_sink(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    return write


def run_to_table(agg: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "update", available_now: bool = True,
                 name: str | None = None):
    """Run an aggregated stream into a versioned table (see ``latest_versions``)."""
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(_versioned_sink(table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, table_dir: str, keys) -> DataFrame:
    """The current table: per key, the row written by the highest batch."""
    t = spark.read.parquet(table_dir)
    cols = [c for c in t.columns if c not in (*keys, "batch")]
    best = F.max_by(F.struct(*cols), F.col("batch"))
    return t.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")


# ---- running patient means -------------------------------------------------------------------


def patient_sums(readings: DataFrame) -> DataFrame:
    """Per patient: rows, and sum and count of the valid values of each measure."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in MEASURES:
        aggs += [F.sum(_valid(m)).alias(f"sum_{m}"), F.count(_valid(m)).alias(f"n_{m}")]
    return readings.groupBy(KEY).agg(*aggs)


def means_from_sums_columns(keys=(KEY,)) -> list[Column]:
    out = [*[F.col(k) for k in keys], F.col("readings").cast("long").alias("readings")]
    for m in MEASURES:
        out.append(F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"mean_{m}"))
    return out


def means_from_sums(sums: DataFrame, keys=(KEY,)) -> DataFrame:
    return sums.select(*means_from_sums_columns(keys))


def stream_patient_means(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1, available_now: bool = True):
    """Start (and with ``available_now``, run to the end of the landed files) the patient-means stream."""
    sums = patient_sums(read_stream(spark, source_dir, files_per_trigger))
    return run_to_table(sums, table_dir, checkpoint_dir, available_now=available_now)


def read_patient_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """(patient_no, readings, mean_<measure>...) as of the last committed micro-batch."""
    return means_from_sums(latest_versions(spark, table_dir, [KEY]))


# ---- per-day counts, late rows included ------------------------------------------------------


def day_patient_sums(readings: DataFrame) -> DataFrame:
    """Per (UTC day of measurement, patient): rows and the valid temperatures' sum and count.

    Distinct patients per day are counted when the table is read, from the
    (day, patient) keys, because a distinct count cannot be kept as running state.
    """
    r = readings.where(F.col("recorded_at").isNotNull())
    day = F.to_date(_as_instant("recorded_at"))
    return r.groupBy(day.alias("day"), KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(_valid("temperature")).alias("sum_temperature"),
        F.count(_valid("temperature")).alias("n_temperature"),
    )


def stream_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1, available_now: bool = True):
    """The per-day stream. It keeps no watermark, so a reading days late still updates its day."""
    sums = day_patient_sums(read_stream(spark, source_dir, files_per_trigger))
    return run_to_table(sums, table_dir, checkpoint_dir, available_now=available_now)


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(day, readings, patients, mean_temperature) as of the last committed micro-batch."""
    t = latest_versions(spark, table_dir, ["day", KEY])
    return t.groupBy("day").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count(F.lit(1)).cast("long").alias("patients"),
        F.sum("sum_temperature").alias("_s"),
        F.sum("n_temperature").alias("_n"),
    ).select("day", "readings", "patients", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_temperature"))


# ---- hourly windows with a watermark ---------------------------------------------------------


def hourly_windows(readings: DataFrame, watermark: str = "1 day", width: str = "1 hour") -> DataFrame:
    """Per (patient, hour of measurement): readings and mean of each measure.

    Rows whose measurement time is older than the watermark (the latest
    measurement time seen so far, minus ``watermark``) when they arrive are
    dropped, and a window is emitted once the watermark passes its end.
    """
    r = readings.where(F.col("recorded_at").isNotNull()).withColumn("event_time", _as_instant("recorded_at"))
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.avg(_valid(m)).alias(f"mean_{m}") for m in MEASURES]
    return (
        r.withWatermark("event_time", watermark)
        .groupBy(KEY, F.window("event_time", width).alias("w"))
        .agg(*aggs)
        .select(KEY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings",
                *[f"mean_{m}" for m in MEASURES])
    )


def stream_hourly_windows(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          watermark: str = "1 day", files_per_trigger: int = 1, available_now: bool = True):
    """Append each finished window once; late readings past the watermark are left out."""
    windows = hourly_windows(read_stream(spark, source_dir, files_per_trigger), watermark)
    return run_to_table(windows, table_dir, checkpoint_dir, mode="append", available_now=available_now)


def read_hourly_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("batch")


# ---- daily merge of arrivals into a patient-keyed table ---------------------------------------


def _committed(spark: SparkSession, state_dir: str) -> set:
    try:
        return {r["day"] for r in spark.read.parquet(f"{state_dir}/commits").select("day").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise


def merge_days(spark: SparkSession, vitals: DataFrame, state_dir: str, days) -> None:
    """Merge the readings that arrived on the given UTC days into the patient table, idempotently.

    The days' rows go to the arrival log, one partition ``arrival_day=<day>``
    each (overwritten on a replay). Every patient those days touch gets its
    row recomputed from all its logged readings up to the last of the days,
    resolved to the last-arrived version of each reading, and written to the
    table partition of the last day; rows of other patients are untouched. The
    days are recorded as committed last, so a restart redoes at most the
    merge that was running.

    Merging several days at once gives the table that merging them one after
    another gives: a patient's row after its last touching day is the
    recomputation over all its readings up to that day.
    """
    days = sorted(days)
    if not days:
        return
    first, last = F.lit(str(days[0])).cast("date"), F.lit(str(days[-1])).cast("date")
    arrived = F.to_date(_as_instant("loaded_at"))
    wanted = F.array(*[F.lit(str(d)).cast("date") for d in days])
    rows = vitals.where((arrived >= first) & (arrived <= last) & F.col("recorded_at").isNotNull())
    rows = rows.where(F.array_contains(wanted, arrived)).withColumn("arrival_day", arrived)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(f"{state_dir}/log")
    log = spark.read.parquet(f"{state_dir}/log").where(F.col("arrival_day") <= last)
    touched = log.where(F.array_contains(wanted, F.col("arrival_day"))).select(KEY).distinct()
    history = log.join(touched, KEY, "left_semi").drop("arrival_day")
    latest = latest_readings(history)
    stats = patient_sums(latest).join(history.groupBy(KEY).agg(F.max("loaded_at").alias("last_loaded_at")), KEY)
    stats.write.mode("overwrite").parquet(f"{state_dir}/table/batch={_day_number(days[-1])}")
    spark.createDataFrame([(str(d),) for d in days], "day string").select(F.col("day").cast("date")).write.mode(
        "append"
    ).parquet(f"{state_dir}/commits")


def merge_day(spark: SparkSession, vitals: DataFrame, state_dir: str, day) -> None:
    """Merge the readings that arrived on one UTC day (the daily step)."""
    merge_days(spark, vitals, state_dir, [day])


def _day_number(day) -> int:
    import datetime as dt

    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return (d - dt.date(1970, 1, 1)).days


def arrival_days(vitals: DataFrame) -> list:
    return [r["d"] for r in vitals.select(F.to_date(_as_instant("loaded_at")).alias("d")).distinct().orderBy("d").collect()]


def merge_daily_arrivals(spark: SparkSession, vitals: DataFrame, state_dir: str) -> None:
    """Merge every arrival day not yet committed, in date order, as one catch-up merge."""
    done = _committed(spark, state_dir)
    pending = [d for d in arrival_days(vitals) if d not in done]
    if done and pending and min(pending) < max(done):
        raise ValueError("rows arrived on a day before the last committed day; the log is not append-only")
    merge_days(spark, vitals, state_dir, pending)


def read_patient_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """(patient_no, readings, mean_<measure>..., last_loaded_at): the merged table."""
    t = latest_versions(spark, f"{state_dir}/table", [KEY])
    return t.select(*means_from_sums_columns(), F.col("last_loaded_at"))
