-- Rows removed and left per stored table once patients logged as deleted are gone.
WITH {patients},
{distinct_rows},
{versions},
{gate},
{accepted},
{thresholds},
{results},
last AS (
  SELECT PatientKey, ActionType FROM audit_trail WHERE TableName = 'Patient' AND PatientKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PatientKey ORDER BY ActionDate DESC, LogID DESC) = 1
),
stored AS (
  SELECT 'accepted' AS Part, ID FROM acc
  UNION ALL SELECT 'rejected', ID FROM gate WHERE len(Reasons) > 0
  UNION ALL SELECT 'flagged', PatientID FROM res
),
counts AS (
  SELECT Part, count(*) FILTER (WHERE ID IN (SELECT PatientKey FROM last WHERE ActionType = 'DELETE')) AS Removed, count(*) AS Rows
  FROM stored GROUP BY Part
)
SELECT TableName, coalesce(Removed, 0) AS Removed, coalesce(Rows - Removed, 0) AS Remaining
FROM (VALUES ('Patient', 'accepted'), ('RiskFactors', 'accepted'), ('Symptoms', 'accepted'), ('Tumor', 'accepted'),
             ('Treatment', 'accepted'), ('Outcome', 'accepted'), ('DimPatient', 'accepted'), ('FactPatientHealth', 'accepted'),
             ('Quarantine', 'rejected'), ('SparkAnomalyResults', 'flagged')) t(TableName, Part)
LEFT JOIN counts USING (Part)
