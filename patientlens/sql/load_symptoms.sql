-- The Symptoms table (identity numbered by patient id).
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted}
SELECT CAST(row_number() OVER (ORDER BY ID) AS BIGINT) AS SymptomID, ID AS PatientID, OralLesions, UnexplainedBleeding, DifficultySwallowing, WhiteRedPatches FROM acc
