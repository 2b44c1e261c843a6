"""Daily risk scores from readings that are read out of order and in two runs, against means taken day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.plans import converged, prepare
from wardline.sources import tables
from wardline.streaming import risk
from wardline.streaming import vitals as stream


@pytest.fixture(scope="module")
def job(spark, small):
    return converged.fitted_job(spark, small)


def test_days_do_not_depend_on_batches_and_end_at_the_batch_score(spark, small, job, tmp_path):
    patients = tables.scoring_patients(spark, small)
    readings = tables.vitals(spark, small).join(patients.select("patient_no"), "patient_no", "left_semi")
    landed, table, checkpoint = (str(tmp_path / name) for name in ("landed", "table", "checkpoint"))
    # The later half of the rows is read first.
    middle = dt.datetime(2025, 10, 1)
    for side in (F.col("loaded_at") >= middle, F.col("loaded_at") < middle):
        readings.where(side).repartition(3).write.mode("append").parquet(landed)
        risk.stream_arrival_sums(stream.read_stream(spark, landed), patients, table, checkpoint)
    got = {(r.patient_no, r.day): r for r in risk.score_days(spark, patients, table, job).collect()}

    seen = {}
    for r in readings.orderBy("loaded_at").collect():
        seen.setdefault(r.patient_no, {}).setdefault(r.loaded_at.date(), []).append(r)
    want = {}
    for patient, days in seen.items():
        so_far = []
        for day, rows in sorted(days.items()):
            so_far += rows
            if all(any((v := r[m]) is not None and v == v for r in so_far) for m in risk.MEASURES):
                want[patient, day] = len(so_far)
    assert {key: r.readings for key, r in got.items()} == want

    last = {patient: r for (patient, _), r in sorted(got.items())}
    whole = converged.score(prepare.scoring_frame(spark, small), job).collect()
    assert len(whole) == len(last)
    for r in whole:
        assert last[r.patient_no].probability == pytest.approx(r.probability, abs=1e-9)
