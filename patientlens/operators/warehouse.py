"""Normalised patient tables, the star schema and warehouse reports.

The six normalised tables each hold one row per accepted intake row (see
``quality.accepted_rows``); identity keys are dense numbers from 1.  The star
schema keeps four dimensions and one fact with one row per accepted patient.

Dimension keys come from ``ordered.dense_number``, which numbers rows over a
global order without moving the table into one task.  The fact carries its
patient key from the same numbering, so only the three small attribute
dimensions are joined; adaptive execution turns those joins into broadcasts
once their measured size is below the broadcast threshold, and keeps a shuffle
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.functions.scalars import to_decimal
from patientlens.operators.ordered import dense_number
from patientlens.session import materialize
from patientlens.schemas import CANONICAL_COLUMNS, RISK_FACTOR_COLUMNS, SYMPTOM_COLUMNS

DIM_RISK_COLUMNS = ["TobaccoUse", "AlcoholConsumption", "HPVInfection", "BetelQuidUse"]
DIM_SYMPTOM_COLUMNS = list(SYMPTOM_COLUMNS)
DIM_TREATMENT_COLUMNS = ["TreatmentType"]

NORMALISED_TABLES = ("Patient", "RiskFactors", "Symptoms", "Tumor", "Treatment", "Outcome")
STAR_TABLES = ("DimPatient", "DimRiskFactors", "DimSymptoms", "DimTreatment", "FactPatientHealth")


def _pid() -> F.Column:
    return F.col("ID").cast("bigint").alias("PatientID")


def load_patient(accepted: DataFrame) -> DataFrame:
    return accepted.select(_pid(), "Country", "Age", "Gender")


def _with_identity(table: DataFrame, key: str) -> DataFrame:
    numbered = dense_number(table, ["PatientID"], out_col=key)
    return numbered.select(key, *table.columns)


def load_risk_factors(accepted: DataFrame) -> DataFrame:
    return _with_identity(accepted.select(_pid(), *RISK_FACTOR_COLUMNS), "RiskID")


def load_symptoms(accepted: DataFrame) -> DataFrame:
    return _with_identity(accepted.select(_pid(), *SYMPTOM_COLUMNS), "SymptomID")


def load_tumor(accepted: DataFrame) -> DataFrame:
    return _with_identity(accepted.select(
        _pid(), to_decimal("TumorSize", 5, 2).alias("TumorSize"), "CancerStage"), "TumorID")


def load_treatment(accepted: DataFrame) -> DataFrame:
    return _with_identity(accepted.select(
        _pid(), "TreatmentType", to_decimal("CostUSD", 10, 2).alias("CostUSD")), "TreatmentID")


def load_outcome(accepted: DataFrame) -> DataFrame:
    return _with_identity(accepted.select(
        _pid(), to_decimal("SurvivalRate", 5, 2).alias("SurvivalRate"), "EconomicBurden",
        "EarlyDiagnosis", F.col("OralCancerDiagnosis").alias("Diagnosis")), "OutcomeID")


def normalised_tables(accepted: DataFrame, buckets: int = 64) -> dict[str, DataFrame]:
    """The six normalised tables of the accepted rows.

    The five child tables number the same rows in the same order, so one
    numbering by patient id serves as every child's identity key.  Only the ids
    are sorted for it.  Whole rows move once, into files that hold one bucket
    each, so tables with as many buckets are written without moving them again.
    """
    numbers = dense_number(accepted.select("ID"), ["ID"], out_col="_row_key")
    # Hashing the numbers spares Spark sorting the wide rows.
    keyed = materialize(accepted.repartition(buckets, "ID").join(numbers.hint("shuffle_hash"), "ID"), "keyed_patients")
    return {
        "Patient": load_patient(keyed),
        "RiskFactors": keyed.select(F.col("_row_key").alias("RiskID"), _pid(),
                                    *RISK_FACTOR_COLUMNS),
        "Symptoms": keyed.select(F.col("_row_key").alias("SymptomID"), _pid(),
                                 *SYMPTOM_COLUMNS),
        "Tumor": keyed.select(F.col("_row_key").alias("TumorID"), _pid(),
                              to_decimal("TumorSize", 5, 2).alias("TumorSize"), "CancerStage"),
        "Treatment": keyed.select(F.col("_row_key").alias("TreatmentID"), _pid(),
                                  "TreatmentType", to_decimal("CostUSD", 10, 2).alias("CostUSD")),
        "Outcome": keyed.select(F.col("_row_key").alias("OutcomeID"), _pid(),
                                to_decimal("SurvivalRate", 5, 2).alias("SurvivalRate"),
                                "EconomicBurden", "EarlyDiagnosis",
                                F.col("OralCancerDiagnosis").alias("Diagnosis")),
    }


def rejoin_normalised(tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the wide table from the six normalised tables, joined on ``PatientID``."""
    wide = tables["Patient"]
    for name, key in (("RiskFactors", "RiskID"), ("Symptoms", "SymptomID"),
                      ("Tumor", "TumorID"), ("Treatment", "TreatmentID"),
                      ("Outcome", "OutcomeID")):
        wide = wide.join(tables[name].drop(key), "PatientID", "left")
    wide = wide.withColumnsRenamed({"PatientID": "ID", "Diagnosis": "OralCancerDiagnosis"})
    return wide.select(*CANONICAL_COLUMNS)


def dim_patient(patient: DataFrame) -> DataFrame:
    """One row per patient; ``PatientKey`` is the rank of ``PatientID`` (1 = smallest)."""
    numbered = dense_number(patient, ["PatientID"], out_col="PatientKey")
    return numbered.select("PatientKey", "PatientID", "Age", "Gender", "Country")


def _combination_dimension(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    combos = rows.select(*columns).distinct()
    numbered = dense_number(combos, columns, out_col=key)
    return numbered.select(key, *columns)


def dim_risk_factors(risk_factors: DataFrame) -> DataFrame:
    """One row per observed (tobacco, alcohol, HPV, betel quid) combination."""
    return _combination_dimension(risk_factors, DIM_RISK_COLUMNS, "RiskKey")


def dim_symptoms(symptoms: DataFrame) -> DataFrame:
    """One row per observed combination of the four symptom flags."""
    return _combination_dimension(symptoms, DIM_SYMPTOM_COLUMNS, "SymptomKey")


def dim_treatment(treatment: DataFrame) -> DataFrame:
    """One row per observed treatment type."""
    return _combination_dimension(treatment, DIM_TREATMENT_COLUMNS, "TreatmentKey")


def _null_safe_join(left: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(dim[c])
        cond = term if cond is None else cond & term
    joined = left.join(dim, cond, "left")
    return joined.select(left["*"], *[dim[c] for c in dim.columns if c not in columns])


_DIMENSIONS = (("DimRiskFactors", "RiskKey", DIM_RISK_COLUMNS),
               ("DimSymptoms", "SymptomKey", DIM_SYMPTOM_COLUMNS),
               ("DimTreatment", "TreatmentKey", DIM_TREATMENT_COLUMNS))


def star_schema(accepted: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact table built from the accepted rows.

    Each dimension is stored before the fact is joined to it.  Its size is then
    known, so Spark broadcasts a small one from the start instead of shuffling
    patients on a few flags.  Patients are numbered last: by then three keys
    stand for their flags, and far less has to be sorted.
    """
    dims = {name: materialize(_combination_dimension(accepted, columns, key), "dimensions")
            for name, key, columns in _DIMENSIONS}
    rows = accepted
    for name, _, columns in _DIMENSIONS:
        rows = _null_safe_join(rows, dims[name], columns)
    measures = [to_decimal("TumorSize", 5, 2).alias("TumorSize"), "CancerStage",
                to_decimal("SurvivalRate", 5, 2).alias("SurvivalRate"), "EconomicBurden"]
    keys = [key for _, key, _ in _DIMENSIONS]
    keyed = dense_number(rows.select("ID", "Age", "Gender", "Country", *keys, *measures), ["ID"], out_col="PatientKey")
    patients = keyed.select("PatientKey", _pid(), "Age", "Gender", "Country")
    fact = keyed.select(F.col("PatientKey").alias("FactID"), "PatientKey", *keys,
                        "TumorSize", "CancerStage", "SurvivalRate", "EconomicBurden")
    return {"DimPatient": patients, **dims, "FactPatientHealth": fact}


def fact_orphans(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose dimension keys have no parent (empty when consistent)."""
    fact = star["FactPatientHealth"]
    missing = None
    for dim, key in (("DimPatient", "PatientKey"), ("DimRiskFactors", "RiskKey"),
                     ("DimSymptoms", "SymptomKey"), ("DimTreatment", "TreatmentKey")):
        orphan = (fact.select("FactID", key)
                  .join(star[dim].select(key), key, "left_anti")
                  .select("FactID", F.lit(key).alias("Key")))
        missing = orphan if missing is None else missing.unionByName(orphan)
    return missing


def star_survival_by_treatment(fact: DataFrame, treatment_dim: DataFrame) -> DataFrame:
    """Patients, mean survival and mean burden per treatment type and stage."""
    joined = fact.join(treatment_dim, "TreatmentKey", "left")
    return (joined.groupBy("TreatmentType", "CancerStage")
            .agg(F.count(F.lit(1)).alias("Patients"),
                 F.avg(F.col("SurvivalRate").cast("double")).alias("AvgSurvival"),
                 F.avg(F.col("EconomicBurden").cast("double")).alias("AvgBurden"))
            .select("TreatmentType", "CancerStage",
                    F.col("Patients").cast("bigint").alias("Patients"),
                    "AvgSurvival", "AvgBurden"))


LOADERS = {"Patient": load_patient, "RiskFactors": load_risk_factors, "Symptoms": load_symptoms,
           "Tumor": load_tumor, "Treatment": load_treatment, "Outcome": load_outcome}
DIMENSION_LOADERS = {"DimPatient": lambda accepted: dim_patient(load_patient(accepted)),
                     "DimRiskFactors": dim_risk_factors, "DimSymptoms": dim_symptoms,
                     "DimTreatment": dim_treatment}
