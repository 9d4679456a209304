-- The 100 newest audit entries.
WITH a AS (SELECT DISTINCT ON (LogID) * FROM audit_trail)
SELECT LogID, ActionType, TableName, PatientKey, ActionBy, ActionDate FROM a ORDER BY ActionDate DESC, LogID DESC LIMIT 100
