vers AS (SELECT * FROM rec QUALIFY lag(row(Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis)) OVER (PARTITION BY ID ORDER BY LoadedAt) IS DISTINCT FROM row(Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis)),
history AS (
  SELECT ID AS PatientID, LoadedAt AS ValidFrom, lead(LoadedAt) OVER (PARTITION BY ID ORDER BY LoadedAt) AS ValidTo,
         Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis
  FROM vers
)
