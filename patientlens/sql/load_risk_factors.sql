-- The RiskFactors table (identity numbered by patient id).
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS RiskID, ID AS PatientID, TobaccoUse, AlcoholConsumption, HPVInfection, BetelQuidUse, ChronicSunExposure, PoorOralHygiene, Diet, FamilyHistory, ImmuneSystem FROM acc
