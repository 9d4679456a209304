"""The quality gate compares whole rows only where ids repeat."""

from pyspark.sql import functions as F

from patientlens.operators import quality
from patientlens.schemas import CANONICAL_COLUMNS, INTAKE_SCHEMA


def patient(**values):
    """A made-up intake row in which everything else is plain."""
    row = dict.fromkeys(CANONICAL_COLUMNS, "No") | {
        "ID": 1, "Age": 50, "TumorSize": 1.0, "CancerStage": 1, "SurvivalRate": 80.0, "CostUSD": 10.0, "EconomicBurden": 5}
    return tuple((row | values).values())


def test_rows_with_an_id_of_their_own_are_not_compared(spark, monkeypatch):
    rows = [patient(ID=k) for k in (1, 2, 2, 3, 3)] + [patient(ID=3, Age=51), patient(ID=4, CostUSD=float("nan"))] + [patient(ID=None)] * 2
    intake, compared = spark.createDataFrame(rows, INTAKE_SCHEMA), []
    distinct = quality.distinct_rows
    monkeypatch.setattr(quality, "distinct_rows", lambda others: compared.append(others) or distinct(others))
    for sent in (quality.SENT_IDS, 0):
        monkeypatch.setattr(quality, "SENT_IDS", sent)
        found = {(r.ID, r.Age, r.Copies, *r.Reasons) for r in quality.quality_gate(intake).collect()}
        assert found == {(1, 50, 1), (2, 50, 2), (3, 50, 2, "conflicting_key"), (3, 51, 1, "conflicting_key"),
                         (4, 50, 1, "not_a_number"), (None, 50, 2, "null_key")}
        assert compared[-1].filter(F.col("ID").isin(1, 4)).isEmpty()
