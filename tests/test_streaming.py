"""Streaming monitors give the batch results and survive a restart."""

import os
import shutil

import pytest
from patientlens import queries
from patientlens.operators import activity, audit, rules
from patientlens.schemas import STAGING_SCHEMA
from patientlens.sources.intake import read_activity, read_audit, read_intake
from patientlens.streaming import monitors
from tests.compare import bag
from tests.conftest import data_dir


def _arrive(src_dir, name, folder):
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def test_flags_stream_survives_restart(spark, scratch_dir):
    work = os.path.join(scratch_dir, "stream_flags")
    incoming = os.path.join(work, "incoming")
    _arrive(data_dir("sf0.001"), "patient_records", incoming)
    source = monitors.stream_table(spark, incoming, STAGING_SCHEMA)
    monitors.stream_anomaly_flags(source, f"{work}/sink", f"{work}/ck")
    # Restart with a second file arriving: nothing from the first file is repeated.
    shutil.copy(os.path.join(data_dir("odd"), "patient_records.parquet"),
                os.path.join(incoming, "more.parquet"))
    source = monitors.stream_table(spark, incoming, STAGING_SCHEMA)
    monitors.stream_anomaly_flags(source, f"{work}/sink", f"{work}/ck")
    got = spark.read.parquet(f"{work}/sink")
    both = read_intake(spark, data_dir("sf0.001")).unionByName(read_intake(spark, data_dir("odd")))
    assert bag(got.collect()) == bag(rules.detect_anomalies(both, rules.FIXED_RULES).collect())


def test_audit_and_activity_streams_match_batch(spark, scratch_dir):
    folder = data_dir("odd")
    work = os.path.join(scratch_dir, "stream_audit")
    monitors.stream_bulk_change_counts(
        monitors.audit_stream(spark, folder, "audit_trail.parquet"), f"{work}/sink", f"{work}/ck")
    got = monitors.read_bulk_change_alert(spark, f"{work}/sink")
    assert bag(got.collect()) == bag(audit.bulk_change_alert(read_audit(spark, folder)).collect())

    work = os.path.join(scratch_dir, "stream_activity")
    stream = monitors.activity_stream(spark, folder, "user_activity.parquet")
    monitors.stream_activity_sessions(stream, f"{work}/log", f"{work}/sink", f"{work}/ck")
    # A second run over the same checkpoint finds nothing new and changes nothing.
    stream = monitors.activity_stream(spark, folder, "user_activity.parquet")
    monitors.stream_activity_sessions(stream, f"{work}/log", f"{work}/sink", f"{work}/ck")
    sessions = monitors.read_activity_sessions(spark, f"{work}/sink")
    expected = activity.activity_sessions(read_activity(spark, folder))
    assert bag(sessions.collect()) == bag(expected.collect())

    work = os.path.join(scratch_dir, "stream_lockouts")
    stream = monitors.activity_stream(spark, folder, "user_activity.parquet")
    monitors.stream_login_lockouts(stream, f"{work}/log", f"{work}/sink", f"{work}/ck")
    locks = monitors.read_login_lockouts(spark, f"{work}/sink")
    assert bag(locks.collect()) == bag(activity.login_lockouts(read_activity(spark, folder)).collect())


def _split_into_files(spark, table, target, parts=6):
    # Rows arrive in random order across several files; copies may land in different files.
    from pyspark.sql import functions as F
    table.withColumn("_r", F.rand(5)).repartition(parts, "_r").drop("_r").write.parquet(target)


def test_activity_streams_over_many_batches(spark, scratch_dir):
    folder = data_dir("odd")
    work = os.path.join(scratch_dir, "stream_many")
    incoming = os.path.join(work, "incoming")
    _split_into_files(spark, read_activity(spark, folder), incoming)
    stream = monitors.activity_stream(spark, incoming, max_files_per_trigger=1)
    monitors.stream_activity_sessions(stream, f"{work}/log", f"{work}/sink", f"{work}/ck")
    sessions = monitors.read_activity_sessions(spark, f"{work}/sink")
    expected = activity.activity_sessions(read_activity(spark, folder))
    assert bag(sessions.collect()) == bag(expected.collect())

    stream = monitors.activity_stream(spark, incoming, max_files_per_trigger=1)
    monitors.stream_login_lockouts(stream, f"{work}/llog", f"{work}/lsink", f"{work}/lck")
    locks = monitors.read_login_lockouts(spark, f"{work}/lsink")
    assert bag(locks.collect()) == bag(activity.login_lockouts(read_activity(spark, folder)).collect())


def test_bulk_change_stream_over_many_batches(spark, scratch_dir):
    folder = data_dir("odd")
    work = os.path.join(scratch_dir, "stream_bulk_many")
    incoming = os.path.join(work, "incoming")
    _split_into_files(spark, read_audit(spark, folder), incoming)
    monitors.stream_bulk_change_counts(monitors.audit_stream(spark, incoming, max_files_per_trigger=1),
                                       f"{work}/sink", f"{work}/ck")
    got = monitors.read_bulk_change_alert(spark, f"{work}/sink")
    assert bag(got.collect()) == bag(audit.bulk_change_alert(read_audit(spark, folder)).collect())


def test_late_events_merge_sessions_and_move_locks(spark, scratch_dir):
    import datetime as dt
    base = dt.datetime(2024, 6, 1, 10, 0, 0)
    schema = ("EventID long, UserName string, EventTime timestamp_ntz, Action string, "
              "Success boolean, Page string")
    batches = [
        # Two sessions 1700 s apart, and two failed sign-ins.
        [(1, "u", base, "view", True, "Overview Dashboard"),
         (2, "u", base + dt.timedelta(seconds=1700), "view", True, "Overview Dashboard"),
         (10, "v", base, "login", False, None),
         (11, "v", base + dt.timedelta(seconds=60), "login", False, None)],
        # A late event in between joins both sessions; a late failure before the
        # others completes three in a row.
        [(3, "u", base + dt.timedelta(seconds=850), "filter", True, "Anomaly Analysis"),
         (12, "v", base - dt.timedelta(seconds=60), "login", False, None)],
        # A later success and a copy of an earlier event change nothing.
        [(13, "v", base + dt.timedelta(seconds=120), "login", True, None),
         (1, "u", base, "view", True, "Overview Dashboard")],
    ]
    work = os.path.join(scratch_dir, "stream_late")
    incoming = os.path.join(work, "incoming")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(incoming, f"b{i}"))
    stream = monitors.activity_stream(spark, incoming + "/*", max_files_per_trigger=1)
    monitors.stream_activity_sessions(stream, f"{work}/log", f"{work}/sink", f"{work}/ck")
    sessions = [tuple(r) for r in monitors.read_activity_sessions(spark, f"{work}/sink").collect()]
    assert [s for s in sessions if s[0] == "u"] == [("u", base, base + dt.timedelta(seconds=1700), 3)]
    assert spark.read.parquet(f"{work}/sink").select("epoch").distinct().count() == 3
    stream = monitors.activity_stream(spark, incoming + "/*", max_files_per_trigger=1)
    monitors.stream_login_lockouts(stream, f"{work}/llog", f"{work}/lsink", f"{work}/lck")
    locks = [tuple(r) for r in monitors.read_login_lockouts(spark, f"{work}/lsink").collect()]
    assert locks == [("v", base + dt.timedelta(seconds=60), 11)]


@pytest.mark.parametrize("name", ["stream_bulk_change_alert", "stream_login_lockouts"])
def test_a_table_of_many_files_is_streamed_in_full(spark, scratch_dir, name):
    """A large table is a folder of part files."""
    source = data_dir("sf0.001")
    folder = f"{scratch_dir}/{name}_parts"
    for table in ("audit_trail", "user_activity"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    run = getattr(queries, name)
    assert bag(run(spark, folder).collect()) == bag(run(spark, source).collect())
