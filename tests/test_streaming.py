"""Stream and merge jobs on small readings written by the tests: restarts, late rows, replays."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.session import scratch_path
from wardline.streaming import vitals as stream

SCHEMA = (
    "patient_no long, recorded_at timestamp, temperature double, pulse double, resp_rate double, "
    "nbp_sys double, nbp_dia double, loaded_at timestamp"
)
NAN = float("nan")


def t(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


# Readings invented for the tests: (patient, recorded, temperature, pulse, loaded).
FIRST = [
    (1, t(1, 8), 36.5, 70.0, t(1, 9)),
    (1, t(1, 12), NAN, 72.0, t(1, 13)),
    (2, t(1, 8), 37.0, None, t(1, 9)),
]
SECOND = [
    (1, t(1, 12), 38.0, 90.0, t(2, 9)),  # a correction of patient 1's noon reading
    (2, t(2, 8), 36.0, 66.0, t(2, 9)),
    (3, None, 35.0, 50.0, t(2, 9)),  # no measurement time
]
THIRD = [
    (2, t(1, 20), 39.0, 80.0, t(5, 9)),  # four days late
    (4, t(5, 8), 37.5, 75.0, t(5, 9)),
]


def frame(spark, rows):
    full = [(p, r, temp, pulse, 16.0, 120.0, 80.0, loaded) for p, r, temp, pulse, loaded in rows]
    return spark.createDataFrame(full, SCHEMA)


def land(spark, folder, name, rows):
    frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_patient_means_survive_a_restart(spark):
    source = scratch_path(spark, "landing")
    table, cp = scratch_path(spark, "means"), scratch_path(spark, "means-cp")
    land(spark, source, "a", FIRST)
    stream.stream_patient_means(spark, source, table, cp)
    land(spark, source, "b", SECOND)
    land(spark, source, "c", THIRD)
    stream.stream_patient_means(spark, source, table, cp)  # resumes from the checkpoint
    stream.stream_patient_means(spark, source, table, cp)  # nothing new: nothing changes
    got = {r["patient_no"]: r for r in stream.read_patient_means(spark, table).collect()}
    assert got[1]["readings"] == 3 and abs(got[1]["mean_temperature"] - (36.5 + 38.0) / 2) < 1e-12
    assert abs(got[1]["mean_pulse"] - (70 + 72 + 90) / 3) < 1e-12
    assert got[2]["readings"] == 3 and abs(got[2]["mean_pulse"] - 73.0) < 1e-12
    assert got[3]["readings"] == 1 and got[4]["readings"] == 1
    batch = stream.means_from_sums(stream.patient_sums(frame(spark, FIRST + SECOND + THIRD)))
    assert sorted(batch.collect()) == sorted(stream.read_patient_means(spark, table).collect())


def test_daily_counts_take_late_rows(spark):
    source = scratch_path(spark, "landing")
    table, cp = scratch_path(spark, "days"), scratch_path(spark, "days-cp")
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        land(spark, source, name, rows)
    stream.stream_daily_counts(spark, source, table, cp)
    got = {r["day"]: r for r in stream.read_daily_counts(spark, table).collect()}
    day1 = got[dt.date(2025, 3, 1)]
    assert (day1["readings"], day1["patients"]) == (5, 2)  # the late row updated day 1
    assert abs(day1["mean_temperature"] - (36.5 + 37.0 + 38.0 + 39.0) / 4) < 1e-12
    assert set(got) == {dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 5)}


def test_watermark_drops_rows_that_arrive_too_late(spark):
    source = scratch_path(spark, "landing")
    table, cp = scratch_path(spark, "hours"), scratch_path(spark, "hours-cp")
    land(spark, source, "a", FIRST)
    land(spark, source, "b", SECOND)
    # after the second file the latest measurement is day 2, 08:00, so the watermark becomes day 1, 08:00;
    # Spark judges a batch's rows by the watermark the batch before it used, so the third file still
    # sees the old watermark and the fourth file's rows are judged by day 1, 08:00
    land(spark, source, "c", [(2, t(1, 20), 38.0, 70.0, t(5, 9)), THIRD[1]])
    land(spark, source, "d", [(2, t(1, 6), 39.0, 80.0, t(5, 10))])
    land(spark, source, "e", [(9, t(20, 0), 36.0, 60.0, t(20, 1))])  # moves the watermark past every window above
    stream.stream_hourly_windows(spark, source, table, cp, watermark="1 day")
    got = stream.read_hourly_windows(spark, table).collect()
    keys = {(r["patient_no"], r["window_start"]) for r in got}
    assert (1, t(1, 8)) in keys and (4, t(5, 8)) in keys
    assert (2, t(1, 20)) in keys  # late, but not past the watermark
    assert (2, t(1, 6)) not in keys  # its hour had ended before the watermark
    noon = [r for r in got if (r["patient_no"], r["window_start"]) == (1, t(1, 12))][0]
    assert noon["readings"] == 2


def test_daily_merge_equals_one_by_one_and_replays_cleanly(spark):
    vitals = frame(spark, FIRST + SECOND + THIRD)
    one, catch_up = scratch_path(spark, "one"), scratch_path(spark, "all")
    for day in stream.arrival_days(vitals):
        stream.merge_day(spark, vitals, one, day)
    stream.merge_daily_arrivals(spark, vitals, catch_up)
    a = sorted(stream.read_patient_table(spark, one).collect())
    b = sorted(stream.read_patient_table(spark, catch_up).collect())
    assert a == b
    stream.merge_day(spark, vitals, one, stream.arrival_days(vitals)[1])  # replaying a day changes nothing
    assert sorted(stream.read_patient_table(spark, one).collect()) == a
    got = {r["patient_no"]: r for r in a}
    assert set(got) == {1, 2, 4}  # patient 3 has no measurement time
    assert got[1]["readings"] == 2 and abs(got[1]["mean_temperature"] - 37.25) < 1e-12  # the correction replaced NaN
    assert got[1]["last_loaded_at"] == t(2, 9)


def test_daily_merge_after_the_first_day_touches_only_its_patients(spark):
    vitals = frame(spark, FIRST + SECOND + THIRD)
    state = scratch_path(spark, "state")
    days = stream.arrival_days(vitals)
    stream.merge_day(spark, vitals, state, days[0])
    before = {r["patient_no"]: r for r in stream.read_patient_table(spark, state).collect()}
    stream.merge_day(spark, vitals, state, days[2])  # day 5 touches patients 2 and 4
    after = {r["patient_no"]: r for r in stream.read_patient_table(spark, state).collect()}
    assert after[1] == before[1]
    assert after[2]["readings"] == 2 and 4 in after
    assert stream.read_patient_table(spark, state).where(F.col("patient_no") == 3).count() == 0
