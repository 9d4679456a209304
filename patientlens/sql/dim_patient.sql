-- The patient dimension.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted},
dp AS (SELECT row_number() OVER (ORDER BY ID) AS PatientKey, * FROM acc),
dr AS (SELECT row_number() OVER (ORDER BY TobaccoUse NULLS FIRST, AlcoholConsumption NULLS FIRST, HPVInfection NULLS FIRST, BetelQuidUse NULLS FIRST) AS RiskKey, *
       FROM (SELECT DISTINCT TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse FROM acc)),
ds AS (SELECT row_number() OVER (ORDER BY OralLesions NULLS FIRST, UnexplainedBleeding NULLS FIRST, DifficultySwallowing NULLS FIRST, WhiteRedPatches NULLS FIRST) AS SymptomKey, *
       FROM (SELECT DISTINCT OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches FROM acc)),
dt AS (SELECT row_number() OVER (ORDER BY TreatmentType NULLS FIRST) AS TreatmentKey, *
       FROM (SELECT DISTINCT TreatmentType FROM acc)),
fact AS (
  SELECT dp.PatientKey AS FactID, dp.PatientKey, dr.RiskKey, ds.SymptomKey, dt.TreatmentKey,
         CAST(CAST(dp.TumorSize AS VARCHAR) AS DECIMAL(5,2)) AS TumorSize, dp.CancerStage,
         CAST(CAST(dp.SurvivalRate AS VARCHAR) AS DECIMAL(5,2)) AS SurvivalRate, dp.EconomicBurden
  FROM dp
  LEFT JOIN dr ON dp.TobaccoUse IS NOT DISTINCT FROM dr.TobaccoUse
   AND dp.AlcoholConsumption IS NOT DISTINCT FROM dr.AlcoholConsumption
   AND dp.HPVInfection IS NOT DISTINCT FROM dr.HPVInfection
   AND dp.BetelQuidUse IS NOT DISTINCT FROM dr.BetelQuidUse
  LEFT JOIN ds ON dp.OralLesions IS NOT DISTINCT FROM ds.OralLesions
   AND dp.UnexplainedBleeding IS NOT DISTINCT FROM ds.UnexplainedBleeding
   AND dp.DifficultySwallowing IS NOT DISTINCT FROM ds.DifficultySwallowing
   AND dp.WhiteRedPatches IS NOT DISTINCT FROM ds.WhiteRedPatches
  LEFT JOIN dt ON dp.TreatmentType IS NOT DISTINCT FROM dt.TreatmentType
)
SELECT CAST(PatientKey AS BIGINT) AS PatientKey, ID AS PatientID, Age, Gender, Country FROM dp
