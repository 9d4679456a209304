-- The Tumor table (identity numbered by patient id).
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS TumorID, ID AS PatientID, CAST(CAST(TumorSize AS VARCHAR) AS DECIMAL(5,2)) AS TumorSize, CancerStage FROM acc
