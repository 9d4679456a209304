-- The wide table rebuilt from the normalised tables.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT ID, Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, CAST(CAST(TumorSize AS VARCHAR) AS DECIMAL(5,2)) AS TumorSize, CancerStage, TreatmentType, CAST(CAST(SurvivalRate AS VARCHAR) AS DECIMAL(5,2)) AS SurvivalRate, CAST(CAST(CostUSD AS VARCHAR) AS DECIMAL(10,2)) AS CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis FROM acc
