loads AS (SELECT DISTINCT ON (LoadID) * FROM patient_deliveries AS t(LoadID, LoadedAt, ID, Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis)),
rec AS (SELECT * FROM loads WHERE ID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID, LoadedAt ORDER BY LoadID DESC) = 1)
