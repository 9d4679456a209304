p AS (
  SELECT ID, Country, Age, Gender,
         Tobacco_Use AS TobaccoUse, Alcohol_Consumption AS AlcoholConsumption,
         HPV_Infection AS HPVInfection, Betel_Quid_Use AS BetelQuidUse,
         Chronic_Sun_Exposure AS ChronicSunExposure, Poor_Oral_Hygiene AS PoorOralHygiene,
         Diet_Fruits_Vegetables_Intake AS Diet, Family_History_of_Cancer AS FamilyHistory,
         Compromised_Immune_System AS ImmuneSystem, Oral_Lesions AS OralLesions,
         Unexplained_Bleeding AS UnexplainedBleeding, Difficulty_Swallowing AS DifficultySwallowing,
         White_or_Red_Patches_in_Mouth AS WhiteRedPatches, Tumor_Size_cm AS TumorSize,
         Cancer_Stage AS CancerStage, Treatment_Type AS TreatmentType,
         Survival_Rate AS SurvivalRate, Cost_of_Treatment_USD AS CostUSD,
         Economic_Burden AS EconomicBurden, Early_Diagnosis AS EarlyDiagnosis,
         Oral_Cancer_Diagnosis AS OralCancerDiagnosis
  FROM patient_records
)
