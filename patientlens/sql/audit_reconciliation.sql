-- Patients whose last logged change disagrees with the intake.
WITH last AS (
  SELECT *, PatientKey IN (SELECT ID FROM patient_records WHERE ID IS NOT NULL) AS present
  FROM audit_trail WHERE TableName = 'Patient' AND PatientKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PatientKey ORDER BY ActionDate DESC, LogID DESC) = 1
)
SELECT PatientKey, CASE WHEN present THEN 'deleted_but_present' ELSE 'logged_but_missing' END AS Finding,
       ActionType AS LastAction, ActionDate AS LastChange, LogID AS LastLogID
FROM last WHERE (ActionType = 'DELETE') = present
