-- Repeated ids with their copies and distinct versions.
WITH {patients},
d AS (SELECT ID, Country, Age, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TumorSize, CancerStage, TreatmentType, SurvivalRate, CostUSD, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis, count(*) AS c FROM p WHERE ID IS NOT NULL GROUP BY ALL)
SELECT ID, CAST(sum(c) AS BIGINT) AS Copies, CAST(count(*) AS BIGINT) AS Versions, count(*) > 1 AS Conflicting
FROM d GROUP BY ID HAVING sum(c) > 1
