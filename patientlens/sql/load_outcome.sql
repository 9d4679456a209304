-- The Outcome table (identity numbered by patient id).
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS OutcomeID, ID AS PatientID, CAST(CAST(SurvivalRate AS VARCHAR) AS DECIMAL(5,2)) AS SurvivalRate, EconomicBurden, EarlyDiagnosis, OralCancerDiagnosis AS Diagnosis FROM acc
