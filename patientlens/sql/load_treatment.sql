-- The Treatment table (identity numbered by patient id).
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS TreatmentID, ID AS PatientID, TreatmentType, CAST(CAST(CostUSD AS VARCHAR) AS DECIMAL(10,2)) AS CostUSD FROM acc
