"""Table layouts, name maps and storage limits of the patient-record model.

Everything that must match the stored data model (canonical column order,
staging names, text length limits, decimal ranges, rule labels) lives here as
plain data so the operators can stay generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical names of the 25 intake columns, in their delivered position.
CANONICAL_COLUMNS = [
    "ID", "Country", "Age", "Gender",
    "TobaccoUse", "AlcoholConsumption", "HPVInfection",
    "BetelQuidUse", "ChronicSunExposure", "PoorOralHygiene",
    "Diet", "FamilyHistory", "ImmuneSystem",
    "OralLesions", "UnexplainedBleeding", "DifficultySwallowing",
    "WhiteRedPatches", "TumorSize", "CancerStage",
    "TreatmentType", "SurvivalRate", "CostUSD",
    "EconomicBurden", "EarlyDiagnosis", "OralCancerDiagnosis",
]

_LONG = {"ID"}
_INT = {"Age", "CancerStage", "EconomicBurden"}
_DOUBLE = {"TumorSize", "SurvivalRate", "CostUSD"}


def _type_of(name: str) -> T.DataType:
    if name in _LONG:
        return T.LongType()
    if name in _INT:
        return T.IntegerType()
    if name in _DOUBLE:
        return T.DoubleType()
    return T.StringType()


# Explicit schema of the intake under canonical names (no inference).
INTAKE_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c), True) for c in CANONICAL_COLUMNS]
)

# Staging (underscore) names mapped to canonical names; ID, Country, Age and
# Gender keep their names.
STAGING_TO_CANONICAL = {
    "Tobacco_Use": "TobaccoUse",
    "Alcohol_Consumption": "AlcoholConsumption",
    "HPV_Infection": "HPVInfection",
    "Betel_Quid_Use": "BetelQuidUse",
    "Chronic_Sun_Exposure": "ChronicSunExposure",
    "Poor_Oral_Hygiene": "PoorOralHygiene",
    "Diet_Fruits_Vegetables_Intake": "Diet",
    "Family_History_of_Cancer": "FamilyHistory",
    "Compromised_Immune_System": "ImmuneSystem",
    "Oral_Lesions": "OralLesions",
    "Unexplained_Bleeding": "UnexplainedBleeding",
    "Difficulty_Swallowing": "DifficultySwallowing",
    "White_or_Red_Patches_in_Mouth": "WhiteRedPatches",
    "Tumor_Size_cm": "TumorSize",
    "Cancer_Stage": "CancerStage",
    "Treatment_Type": "TreatmentType",
    "Survival_Rate": "SurvivalRate",
    "Cost_of_Treatment_USD": "CostUSD",
    "Economic_Burden": "EconomicBurden",
    "Early_Diagnosis": "EarlyDiagnosis",
    "Oral_Cancer_Diagnosis": "OralCancerDiagnosis",
}

RISK_FACTOR_COLUMNS = [
    "TobaccoUse", "AlcoholConsumption", "HPVInfection", "BetelQuidUse",
    "ChronicSunExposure", "PoorOralHygiene", "Diet", "FamilyHistory",
    "ImmuneSystem",
]
SYMPTOM_COLUMNS = [
    "OralLesions", "UnexplainedBleeding", "DifficultySwallowing", "WhiteRedPatches",
]

# Stored text limits (VARCHAR lengths) of the normalised tables, in characters.
TEXT_LIMITS = {
    "Country": 50,
    "Gender": 10,
    **{c: 5 for c in RISK_FACTOR_COLUMNS if c != "Diet"},
    "Diet": 20,
    **{c: 5 for c in SYMPTOM_COLUMNS},
    "TreatmentType": 50,
    "EarlyDiagnosis": 5,
    "OralCancerDiagnosis": 5,
}

# Stored decimal types of the measures: (precision, scale).
DECIMAL_TYPES = {
    "TumorSize": (5, 2),
    "SurvivalRate": (5, 2),
    "CostUSD": (10, 2),
}

# The 13-column anomaly result layout, in stored order.
RESULT_COLUMNS = [
    "PatientID", "Country", "Age", "Gender", "CancerStage", "TumorSize",
    "SurvivalRate", "TreatmentType", "CostUSD", "EconomicBurden",
    "OralCancerDiagnosis", "EarlyDiagnosis", "AnomalyType",
]

RESULT_SCHEMA = T.StructType(
    [T.StructField("PatientID", T.LongType(), True)]
    + [T.StructField(c, _type_of(c), True) for c in RESULT_COLUMNS[1:-1]]
    + [T.StructField("AnomalyType", T.StringType(), True)]
)

AUDIT_COLUMNS = ["LogID", "ActionType", "TableName", "PatientKey", "ActionBy", "ActionDate"]
ACTIVITY_COLUMNS = ["EventID", "UserName", "EventTime", "Action", "Success", "Page"]

AUDIT_SCHEMA = T.StructType([
    T.StructField("LogID", T.LongType(), True),
    T.StructField("ActionType", T.StringType(), True),
    T.StructField("TableName", T.StringType(), True),
    T.StructField("PatientKey", T.LongType(), True),
    T.StructField("ActionBy", T.StringType(), True),
    T.StructField("ActionDate", T.TimestampNTZType(), True),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("EventID", T.LongType(), True),
    T.StructField("UserName", T.StringType(), True),
    T.StructField("EventTime", T.TimestampNTZType(), True),
    T.StructField("Action", T.StringType(), True),
    T.StructField("Success", T.BooleanType(), True),
    T.StructField("Page", T.StringType(), True),
])

# The intake as delivered: canonical positions under their staging names.
_CANONICAL_TO_STAGING = {v: k for k, v in STAGING_TO_CANONICAL.items()}
STAGING_SCHEMA = T.StructType(
    [T.StructField(_CANONICAL_TO_STAGING.get(f.name, f.name), f.dataType, True)
     for f in INTAKE_SCHEMA.fields]
)
