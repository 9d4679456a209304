"""Loads sort ids or narrow rows, and move whole patient rows no more than once."""

from patientlens import queries
from patientlens.operators import quality, warehouse
from patientlens.plans import loads
from patientlens.schemas import INTAKE_SCHEMA
from tests.test_gate import patient


def numbered_columns(monkeypatch):
    seen, number = [], warehouse.dense_number
    monkeypatch.setattr(warehouse, "dense_number", lambda rows, *a, **b: seen.append(rows.columns) or number(rows, *a, **b))
    return seen


def accepted(spark):
    return quality.accepted_rows(spark.createDataFrame([patient(ID=k, Country=f"made up {k}") for k in (7, 3, 5)], INTAKE_SCHEMA))


def test_only_ids_are_sorted_for_the_normalised_tables(spark, monkeypatch):
    seen = numbered_columns(monkeypatch)
    tables = warehouse.normalised_tables(accepted(spark), buckets=2)
    assert seen == [["ID"]]
    assert {(r.TumorID, r.PatientID) for r in tables["Tumor"].collect()} == {(1, 3), (2, 5), (3, 7)}


def test_patients_are_numbered_without_their_flags(spark, monkeypatch):
    seen = numbered_columns(monkeypatch)
    star = warehouse.star_schema(accepted(spark))
    assert not {*warehouse.DIM_RISK_COLUMNS, *warehouse.DIM_SYMPTOM_COLUMNS, "Diet"} & set(seen[-1])
    assert {(r.PatientKey, r.PatientID, r.Country) for r in star["DimPatient"].collect()} == {
        (1, 3, "made up 3"), (2, 5, "made up 5"), (3, 7, "made up 7")}
    assert warehouse.fact_orphans(star).isEmpty()


def test_wide_rows_are_rebuilt_from_stored_buckets(spark, tmp_path):
    spark.createDataFrame([patient(ID=k) for k in (1, 2, 2, 3)], INTAKE_SCHEMA).write.parquet(f"{tmp_path}/patient_records.parquet")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = queries.rejoin_normalised(spark, str(tmp_path))
        assert sorted(r.ID for r in wide.collect()) == [1, 2, 3]
        assert "Exchange" not in wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_a_bucket_is_written_to_few_files(spark, scratch_dir):
    rows = spark.createDataFrame([patient(ID=k) for k in range(200)], INTAKE_SCHEMA)
    loads.source_schema_load(rows, "few_files", f"{scratch_dir}/few_files", buckets=4)
    assert len(spark.table("few_files.Outcome").inputFiles()) <= 8
