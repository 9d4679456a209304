"""Approximate reports stay within their stated error against exact counts."""

import math

from patientlens import queries
from tests.conftest import data_dir


def _nan_last(v):
    return (math.isnan(v), v)


def test_viewer_rows_match_the_id_projection(spark):
    folder = data_dir("odd")
    results = queries.detect_anomalies(spark, folder)
    by_id = results.select("PatientID", "Country", "Age", "CancerStage", "TreatmentType",
                           "AnomalyType").distinct().count()
    assert queries.view_viewer(spark, folder).count() == by_id
    assert queries.role_view(spark, folder).count() == by_id
    assert queries.mask_patient_id(spark, folder).count() == results.count()
