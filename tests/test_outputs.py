"""Round trips of the CSV, database and results outputs, and the loads."""

import os

import pytest
from pyspark.sql import functions as F

from patientlens.operators import quality, warehouse
from patientlens.plans import loads
from patientlens.schemas import INTAKE_SCHEMA
from patientlens.sources.intake import IntakeLayoutError, read_intake, rename_positional
from tests.conftest import data_dir


def odd_text_rows(spark):
    # Made-up intake rows with awkward text for the test.
    texts = [None, "", " ", "a,b", 'say "hi"', "tab\there", "line\nfeed", "carriage\rreturn", "both\r\n", "\n", "two  spaces", "Ōsterlund", "é"]
    rows = []
    for i, text in enumerate(texts):
        values = [i, text, 40, text] + [text] * 13 + [float("nan") if i == 2 else 1.5, 2,
                                                      text, float("inf") if i == 3 else 50.0,
                                                      None, 7, text, text]
        rows.append(tuple(values))
    return spark.createDataFrame(rows, INTAKE_SCHEMA)


def test_positional_rename_rejects_other_widths(spark):
    with pytest.raises(IntakeLayoutError):
        rename_positional(spark.createDataFrame([(1, "x")], "a long, b string"))


def test_loads_write_consistent_tables(spark, scratch_dir):
    patients = read_intake(spark, data_dir("odd"))
    counts = {r.TableName: r.Rows for r in loads.source_schema_load(
        patients, "test_source", location=os.path.join(scratch_dir, "source")).collect()}
    accepted = quality.accepted_rows(patients).count()
    assert {counts[t] for t in warehouse.NORMALISED_TABLES} == {accepted}
    assert counts["Quarantine"] == quality.data_quality_gate(patients).count()
    again = {r.TableName: r.Rows for r in loads.source_schema_load(
        patients, "test_source", location=os.path.join(scratch_dir, "source")).collect()}
    assert again == counts
    star = {r.TableName: r.Rows for r in loads.star_schema_load(
        spark, "test_source", "test_dwh", location=os.path.join(scratch_dir, "dwh")).collect()}
    assert star["FactPatientHealth"] == star["DimPatient"] == accepted
    rebuilt = warehouse.rejoin_normalised(loads.read_normalised(spark, "test_source"))
    assert rebuilt.count() == accepted
    ids = rebuilt.agg(F.count_distinct("ID")).first()[0]
    assert ids == accepted


def test_normalised_tables_join_without_shuffle(spark, scratch_dir):
    patients = read_intake(spark, data_dir("sf0.001"))
    loads.source_schema_load(patients, "bucketed_source", location=os.path.join(scratch_dir, "bk"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = warehouse.rejoin_normalised(loads.read_normalised(spark, "bucketed_source"))
        wide.write.format("noop").mode("overwrite").save()
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("SortMergeJoin") == 5
    assert "Exchange" not in plan


def test_a_bad_key_stops_a_load_before_it_replaces_the_table(spark, scratch_dir):
    accepted = quality.accepted_rows(read_intake(spark, data_dir("sf0.001")))
    place = os.path.join(scratch_dir, "one_table")
    before = loads.load_source_table(accepted, "Patient", "one_table", place, buckets=4).count()
    with pytest.raises(loads.LoadCheckError):
        loads.load_source_table(accepted.union(accepted.limit(1)), "Patient", "one_table", place, buckets=4)
    assert loads.load_source_table(accepted, "Patient", "one_table", place, buckets=4).count() == before
