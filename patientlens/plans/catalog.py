"""Namespaces and table definitions of the normalised schema and the star schema.

Spark's session catalog keeps the definitions; data lives as Parquet files
under the namespace location.  Identity keys and primary/foreign keys are not
enforced by Parquet tables, so the loads number rows themselves and check the
keys before they publish (see ``operators.quality`` and ``plans.loads``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Column definitions of the six normalised tables (identity key first).
SOURCE_TABLES = {
    "Patient": "PatientID BIGINT, Country STRING, Age INT, Gender STRING",
    "RiskFactors": ("RiskID BIGINT, PatientID BIGINT, TobaccoUse STRING, AlcoholConsumption STRING, "
                    "HPVInfection STRING, BetelQuidUse STRING, ChronicSunExposure STRING, "
                    "PoorOralHygiene STRING, Diet STRING, FamilyHistory STRING, ImmuneSystem STRING"),
    "Symptoms": ("SymptomID BIGINT, PatientID BIGINT, OralLesions STRING, UnexplainedBleeding STRING, "
                 "DifficultySwallowing STRING, WhiteRedPatches STRING"),
    "Tumor": "TumorID BIGINT, PatientID BIGINT, TumorSize DECIMAL(5,2), CancerStage INT",
    "Treatment": "TreatmentID BIGINT, PatientID BIGINT, TreatmentType STRING, CostUSD DECIMAL(10,2)",
    "Outcome": ("OutcomeID BIGINT, PatientID BIGINT, SurvivalRate DECIMAL(5,2), EconomicBurden INT, "
                "EarlyDiagnosis STRING, Diagnosis STRING"),
}

# Column definitions of the star schema (surrogate key first).
STAR_TABLES = {
    "DimPatient": "PatientKey BIGINT, PatientID BIGINT, Age INT, Gender STRING, Country STRING",
    "DimRiskFactors": ("RiskKey BIGINT, TobaccoUse STRING, AlcoholConsumption STRING, "
                       "HPVInfection STRING, BetelQuidUse STRING"),
    "DimSymptoms": ("SymptomKey BIGINT, OralLesions STRING, UnexplainedBleeding STRING, "
                    "DifficultySwallowing STRING, WhiteRedPatches STRING"),
    "DimTreatment": "TreatmentKey BIGINT, TreatmentType STRING",
    "FactPatientHealth": ("FactID BIGINT, PatientKey BIGINT, RiskKey BIGINT, SymptomKey BIGINT, "
                          "TreatmentKey BIGINT, TumorSize DECIMAL(5,2), CancerStage INT, "
                          "SurvivalRate DECIMAL(5,2), EconomicBurden INT"),
}

# Rejected intake rows with their reasons.
QUARANTINE_TABLE = {
    "Quarantine": ("ID BIGINT, Country STRING, Age INT, Gender STRING, TobaccoUse STRING, "
                   "AlcoholConsumption STRING, HPVInfection STRING, BetelQuidUse STRING, "
                   "ChronicSunExposure STRING, PoorOralHygiene STRING, Diet STRING, "
                   "FamilyHistory STRING, ImmuneSystem STRING, OralLesions STRING, "
                   "UnexplainedBleeding STRING, DifficultySwallowing STRING, "
                   "WhiteRedPatches STRING, TumorSize DOUBLE, CancerStage INT, "
                   "TreatmentType STRING, SurvivalRate DOUBLE, CostUSD DOUBLE, "
                   "EconomicBurden INT, EarlyDiagnosis STRING, OralCancerDiagnosis STRING, "
                   "Copies BIGINT, Reasons ARRAY<STRING>"),
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Default number of buckets of the normalised tables; size it so one bucket of
# the largest table is a few hundred MB.
DEFAULT_BUCKETS = 64


def create_namespace(spark: SparkSession, namespace: str, tables: dict[str, str],
                     location: str | None = None,
                     clustering: dict[str, str] | None = None) -> list[str]:
    """Create the namespace and its tables if absent; return qualified table names.

    ``clustering`` maps a table to a ``CLUSTERED BY`` clause for bucketed tables.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")
    names = []
    for table, columns in tables.items():
        qualified = f"{_quote(namespace)}.{_quote(table)}"
        bucketing = (clustering or {}).get(table, "")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet {bucketing}")
        names.append(qualified)
    return names


def create_source_schema(spark: SparkSession, namespace: str, location: str | None = None,
                         buckets: int = DEFAULT_BUCKETS):
    """The six normalised tables, bucketed and sorted by ``PatientID``.

    All six share the bucket count, so rebuilding the wide table joins them
    bucket by bucket without shuffling any of them.
    """
    clause = f"CLUSTERED BY (PatientID) SORTED BY (PatientID) INTO {int(buckets)} BUCKETS"
    return create_namespace(spark, namespace, {**SOURCE_TABLES, **QUARANTINE_TABLE}, location,
                            {t: clause for t in SOURCE_TABLES})


def create_star_schema(spark: SparkSession, namespace: str, location: str | None = None):
    return create_namespace(spark, namespace, STAR_TABLES, location)


def table_columns(spark: SparkSession, namespace: str, table: str) -> list[str]:
    return spark.table(f"{_quote(namespace)}.{_quote(table)}").columns


def qualified(namespace: str, table: str) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"
