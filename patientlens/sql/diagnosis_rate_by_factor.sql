-- Diagnosed share per factor and value of the accepted rows.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT Factor, Value, count(*) AS Patients, count(*) FILTER (OralCancerDiagnosis = 'Yes') AS Diagnosed,
       100.0 * Diagnosed / Patients AS RatePct
FROM (SELECT TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, OralCancerDiagnosis FROM acc) UNPIVOT INCLUDE NULLS (Value FOR Factor IN (TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches))
GROUP BY Factor, Value
