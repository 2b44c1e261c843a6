"""Comparison, ensemble and merge jobs over the small and the dirty tables: reference SQL and laws."""

import math
import os

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from wardline.plans import  incremental, reference
from wardline.sources import tables


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_patient_means_upsert_matches_reference(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = incremental.patient_means_upsert(spark, folder)
    assert_same_rows(got, duck(folder, reference.statement("patient_means_upsert")), key=["patient_no"], rel=1e-9)
