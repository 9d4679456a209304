-- The intake rows as read back from CSV.
WITH {patients}
SELECT ID, Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis FROM p
