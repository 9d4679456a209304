-- The intake with the most used spelling of every text value.
WITH {patients},
v AS (
  SELECT "Column", "Value", count(*) AS "Rows",
         lower(regexp_replace(trim("Value", E' \t\n\r'), '[ \t\n\r]+', ' ', 'g')) AS plain
  FROM (UNPIVOT (SELECT Country, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TreatmentType, EarlyDiagnosis, OralCancerDiagnosis FROM p)
        ON COLUMNS(*) INTO NAME "Column" VALUE "Value")
  GROUP BY ALL
),
main AS (
  SELECT "Column", "Value", "Rows",
         first_value("Value") OVER (PARTITION BY "Column", plain ORDER BY "Rows" DESC, "Value") AS MainSpelling
  FROM v QUALIFY count(*) OVER (PARTITION BY "Column", plain) > 1
)
SELECT ID,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'Country' AND m."Value" = p.Country), Country) AS Country,
       Age,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'Gender' AND m."Value" = p.Gender), Gender) AS Gender,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'TobaccoUse' AND m."Value" = p.TobaccoUse), TobaccoUse) AS TobaccoUse,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'AlcoholConsumption' AND m."Value" = p.AlcoholConsumption), AlcoholConsumption) AS AlcoholConsumption,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'HPVInfection' AND m."Value" = p.HPVInfection), HPVInfection) AS HPVInfection,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'BetelQuidUse' AND m."Value" = p.BetelQuidUse), BetelQuidUse) AS BetelQuidUse,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'ChronicSunExposure' AND m."Value" = p.ChronicSunExposure), ChronicSunExposure) AS ChronicSunExposure,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'PoorOralHygiene' AND m."Value" = p.PoorOralHygiene), PoorOralHygiene) AS PoorOralHygiene,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'Diet' AND m."Value" = p.Diet), Diet) AS Diet,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'FamilyHistory' AND m."Value" = p.FamilyHistory), FamilyHistory) AS FamilyHistory,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'ImmuneSystem' AND m."Value" = p.ImmuneSystem), ImmuneSystem) AS ImmuneSystem,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'OralLesions' AND m."Value" = p.OralLesions), OralLesions) AS OralLesions,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'UnexplainedBleeding' AND m."Value" = p.UnexplainedBleeding), UnexplainedBleeding) AS UnexplainedBleeding,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'DifficultySwallowing' AND m."Value" = p.DifficultySwallowing), DifficultySwallowing) AS DifficultySwallowing,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'WhiteRedPatches' AND m."Value" = p.WhiteRedPatches), WhiteRedPatches) AS WhiteRedPatches,
       TumorSize,
       CancerStage,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'TreatmentType' AND m."Value" = p.TreatmentType), TreatmentType) AS TreatmentType,
       SurvivalRate,
       CostUSD,
       EconomicBurden,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'EarlyDiagnosis' AND m."Value" = p.EarlyDiagnosis), EarlyDiagnosis) AS EarlyDiagnosis,
       coalesce((SELECT MainSpelling FROM main m WHERE m."Column" = 'OralCancerDiagnosis' AND m."Value" = p.OralCancerDiagnosis), OralCancerDiagnosis) AS OralCancerDiagnosis
FROM p
