"""Plan shape: scans, pruning, no Python UDFs, role view columns, ordering."""

import re

from patientlens import queries
from patientlens.operators import access, rules
from patientlens.sources.intake import read_intake
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_reads_the_intake_twice_with_pruned_columns(spark):
    df = rules.detect_anomalies(read_intake(spark, data_dir("sf0.001")))
    df.collect()
    plan = _plan(df)
    # The plan text repeats subqueries; the distinct scans are the flags and the thresholds.
    scans = set(re.findall(r"FileScan parquet \[([^\]]*)\]", plan))
    assert len(scans) == 2
    assert "ReusedSubquery" in plan
    assert "Tobacco_Use" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_role_views_show_only_their_columns(spark):
    results = rules.detect_anomalies(read_intake(spark, data_dir("sf0.001")))
    views = access.role_views(results, "test-secret")
    assert views["admin"].columns == access.ADMIN_COLUMNS
    assert views["analyst"].columns == access.ANALYST_COLUMNS
    assert views["viewer"].columns == access.VIEWER_COLUMNS
    for role in (None, "", "Admin", " admin", "auditor"):
        assert access.role_view(results, role, "s").columns == access.VIEWER_COLUMNS
