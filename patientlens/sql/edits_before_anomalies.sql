-- The last audit entry about a patient before each of its anomalies.
WITH {records},
{episodes}
SELECT PatientID, AnomalyType, OpenedAt, LogID AS EditLogID, ActionDate AS EditedAt, ActionBy AS EditedBy, TableName AS EditedTable, ActionType AS EditAction
FROM episodes LEFT JOIN (SELECT DISTINCT ON (LogID) * FROM audit_trail) ON PatientKey = PatientID AND ActionDate <= OpenedAt
QUALIFY row_number() OVER (PARTITION BY PatientID, AnomalyType, OpenedAt ORDER BY ActionDate DESC, LogID DESC) = 1
