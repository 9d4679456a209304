"""Patients over time on small made-up deliveries, in any order of arrival, and the release of masked data."""

import datetime as dt
import os

from patientlens.operators import access, history
from patientlens.schemas import CANONICAL_COLUMNS, INTAKE_SCHEMA
from patientlens.streaming import current_anomalies, monitors

DAY = dt.datetime(2024, 1, 31, 12)
PLAIN = dict.fromkeys(CANONICAL_COLUMNS, "No") | {
    "ID": 1, "Age": 50, "TumorSize": 1.0, "CancerStage": 3, "SurvivalRate": 80.0, "CostUSD": 10.0, "EconomicBurden": 5}


def load(load_id, day, **values):
    """A made-up record, delivered so many days after the first."""
    return (load_id, DAY + dt.timedelta(days=day), *(PLAIN | values).values())


def table(spark, rows):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INTAKE_SCHEMA.fields)
    return spark.createDataFrame(rows, f"LoadID long, LoadedAt timestamp_ntz, {columns}")


YOUNG = {"Age": 20}  # advanced cancer at that age is an anomaly
LOADS = [load(1, 0), load(2, 1, **YOUNG), load(3, 1, **YOUNG), load(4, 2, **YOUNG), load(5, 3), load(6, 60, **YOUNG),
         load(7, 0, ID=2, CostUSD=float("nan")), load(8, 1, ID=2, CostUSD=float("nan")), load(9, 1, ID=None), load(2, 1, **YOUNG)]


def test_versions_and_episodes(spark):
    for rows in (LOADS, LOADS[::-1]):
        records = history.dated_records(table(spark, rows))
        versions = {(r.PatientID, r.ValidFrom, r.ValidTo, r.Age) for r in history.patient_history(records).collect()}
        at = [DAY + dt.timedelta(days=d) for d in range(61)]
        assert versions == {(1, at[0], at[1], 50), (1, at[1], at[3], 20), (1, at[3], at[60], 50), (1, at[60], None, 20), (2, at[0], None, 50)}
        episodes = history.anomaly_lifecycle(records)
        assert {tuple(r)[2:] for r in episodes.collect()} == {(at[1], at[3], 2), (at[60], None, 1)}
        trend = history.anomaly_trend(episodes, table(spark, rows)).filter("AnomalyType LIKE 'Young%'").orderBy("Month")
        # Months from January to March: opened, cleared, open at the end.
        assert [tuple(r)[2:] for r in trend.collect()] == [(0, 0, 0), (1, 1, 0), (1, 0, 1)]


def test_late_and_repeated_deliveries_leave_the_newest_flags(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "current_anomalies")

    def arrive(name, rows):
        table(spark, rows).toDF(*current_anomalies.DELIVERY_SCHEMA.names).coalesce(1).write.parquet(f"{folder}/incoming/{name}")
        source = monitors.stream_table(spark, f"{folder}/incoming/*", current_anomalies.DELIVERY_SCHEMA)
        current_anomalies.stream_current_anomalies(source, f"{folder}/results", f"{folder}/checkpoint")
        return {r.PatientID for r in current_anomalies.read_current_anomalies(spark, f"{folder}/results").collect()}

    assert arrive("a", [load(1, 5, **YOUNG), load(2, 5, ID=2, **YOUNG), load(3, 5, ID=None, **YOUNG)]) == {1, 2}
    assert arrive("b", [load(4, 6), load(5, 4, ID=2)]) == {2}  # a newer record clears, an older one doesn't
    assert arrive("c", [load(1, 5, **YOUNG), load(6, 5, ID=2)]) == set()  # a copy, and a tie by load time


def test_released_rows_are_shared_by_enough_patients(spark):
    rows = [(n, "Chad", 40 + n % 3, 1, "Surgery", "a") for n in range(5)] + [(0, "Chad", 41, 1, "Surgery", "b"), (None, "Chad", 41, 1, "Surgery", "c")]
    rows += [(n, None, 70, None, None, "a") for n in range(5)]  # NULL is a value of its own
    rows += [(n % 4, "Mali", 40, 1, "Surgery", t) for n, t in enumerate("abcdefgh")]  # many rows of few patients
    results = spark.createDataFrame(rows, "PatientID long, Country string, Age int, CancerStage int, TreatmentType string, AnomalyType string")
    released = access.safe_release(results, "made up for the test").collect()
    assert len(released) == 12 and {r.Country for r in released} == {"Chad", None}
    assert {r.AgeGroup for r in released} == {"30-44", "60+"}
