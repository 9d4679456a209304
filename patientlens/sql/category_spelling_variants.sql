-- Text values with another spelling in their column, and the most used one.
WITH {patients},
v AS (
  SELECT "Column", "Value", count(*) AS "Rows",
         lower(regexp_replace(trim("Value", E' \t\n\r'), '[ \t\n\r]+', ' ', 'g')) AS plain
  FROM (UNPIVOT (SELECT Country, Gender, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches, TreatmentType, EarlyDiagnosis, OralCancerDiagnosis FROM p)
        ON COLUMNS(*) INTO NAME "Column" VALUE "Value")
  GROUP BY ALL
)
SELECT "Column", "Value", "Rows",
       first_value("Value") OVER (PARTITION BY "Column", plain ORDER BY "Rows" DESC, "Value") AS MainSpelling
FROM v QUALIFY count(*) OVER (PARTITION BY "Column", plain) > 1
