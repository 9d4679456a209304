"""The streaming load of the normalised tables equals one load of everything that arrived."""

import os
from patientlens.schemas import CANONICAL_COLUMNS, STAGING_SCHEMA
from patientlens.streaming import monitors, source_load


def record(spark, **values):
    """A made-up intake row in which everything else is plain."""
    row = dict.fromkeys(CANONICAL_COLUMNS, "No") | {
        "ID": 1, "Age": 50, "TumorSize": 1.125, "CancerStage": 1, "SurvivalRate": 80.0, "CostUSD": 10.0, "EconomicBurden": 5}
    return tuple((row | values).values())


def load(spark, incoming, work):
    """Stream what has arrived since the last call, one file at a time."""
    source_load.stream_source_tables(monitors.stream_table(spark, incoming, STAGING_SCHEMA, max_files_per_trigger=1), f"{work}/source", f"{work}/ck1")
    source_load.stream_staged_rows(monitors.stream_table(spark, incoming, STAGING_SCHEMA, max_files_per_trigger=1), f"{work}/staged", f"{work}/ck2")
    return source_load.read_source_tables(spark, f"{work}/source")


def arrive(spark, incoming, name, rows):
    spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.parquet(f"{incoming}/{name}")


def test_late_conflicts_withdraw_patients_from_all_tables(spark, scratch_dir):
    work = os.path.join(scratch_dir, "withdrawals")
    incoming = f"{work}/incoming"
    arrive(spark, incoming, "a", [record(spark, ID=k) for k in (1, 2, 3, 4)] + [record(spark, ID=None), record(spark, ID=9, CostUSD=float("nan"))])
    first = load(spark, f"{incoming}/*", work)
    assert all({r["PatientID"] for r in t.collect()} == {1, 2, 3, 4} for t in first.values())
    # A copy changes nothing; another age and a row that itself can't be loaded both make a conflict.
    arrive(spark, incoming, "b", [record(spark, ID=1), record(spark, ID=2, Age=51), record(spark, ID=5)])
    arrive(spark, incoming, "c", [record(spark, ID=3, Gender="x" * 11), record(spark, ID=2), record(spark, ID=5)])
    second = load(spark, f"{incoming}/*", work)
    assert all({r["PatientID"] for r in t.collect()} == {1, 4, 5} for t in second.values())
    # A reader that has begun before keeps what it saw.
    assert {r["PatientID"] for r in first["Tumor"].collect()} == {1, 2, 3, 4}
    assert {str(r["TumorSize"]) for r in second["Tumor"].collect()} == {"1.13"}
    quarantine = source_load.refresh_quarantine(spark, f"{work}/staged", f"{work}/quarantine")
    found = {(r["ID"], r["Age"], r["Copies"], *r["Reasons"]) for r in quarantine.collect()}
    assert found == {(None, 50, 1, "null_key"), (9, 50, 1, "not_a_number"), (2, 50, 2, "conflicting_key"), (2, 51, 1, "conflicting_key"),
                     (3, 50, 1, "conflicting_key"), (3, 50, 1, "conflicting_key", "too_long")}
    # Merged batches hold the same, and the stream goes on behind them.
    source_load.compact(spark, f"{work}/source")
    arrive(spark, incoming, "d", [record(spark, ID=4, Country="Elsewhere"), record(spark, ID=6)])
    third = load(spark, f"{incoming}/*", work)
    assert all({r["PatientID"] for r in t.collect()} == {1, 5, 6} for t in third.values())
