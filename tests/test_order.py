"""Reports whose row order is part of their definition."""

from patientlens import queries
from tests.conftest import data_dir


def _rows(spark, name):
    return getattr(queries, name)(spark, data_dir("odd")).collect()


def _text_key(value):
    return (value is not None, (value or "").encode())


def test_filter_options_list_stages_numerically(spark):
    rows = _rows(spark, "report_filter_options")
    for role in ("admin", "analyst", "viewer"):
        stages = [r.Value for r in rows if r.Role == role and r.Field == "CancerStage"]
        numbers = [int(v) for v in stages if v is not None]
        assert numbers == sorted(numbers)


def test_audit_reports_are_newest_first(spark):
    rows = _rows(spark, "audit_recent")
    assert len(rows) == 100
    keys = [(r.ActionDate, r.LogID) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert len({r.LogID for r in rows}) == 100
    rows = _rows(spark, "bulk_change_alert")
    dates = [r.ChangeDate for r in rows]
    assert dates == sorted(dates, reverse=True)
    assert all(r.ChangeCount > 10 for r in rows)


def test_newest_entries_survive_many_copies(spark):
    from patientlens.operators import audit
    import datetime as dt
    base = dt.datetime(2024, 5, 1)
    # The newest entry is copied 500 times; the next ones once each.
    rows = [(1000, "UPDATE", "Tumor", 1, "svc", base)] * 500
    rows += [(i, "INSERT", "Patient", i, "ann", base - dt.timedelta(minutes=i)) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "LogID long, ActionType string, TableName string, "
                                     "PatientKey long, ActionBy string, ActionDate timestamp_ntz")
    got = [r.LogID for r in audit.audit_recent(df, 100).collect()]
    assert got == [1000] + list(range(1, 100))
    few = [r.LogID for r in audit.audit_recent(df.filter("LogID <= 5 OR LogID = 1000"), 100).collect()]
    assert few == [1000, 1, 2, 3, 4, 5]
