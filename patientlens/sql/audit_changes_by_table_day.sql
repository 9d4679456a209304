-- Daily change volume per table and action.
WITH a AS (SELECT DISTINCT ON (LogID) * FROM audit_trail)
SELECT CAST(ActionDate AS DATE) AS ChangeDate, TableName, ActionType, CAST(count(*) AS BIGINT) AS Changes,
       CAST(count(DISTINCT ActionBy) AS BIGINT) AS Actors, CAST(count(DISTINCT PatientKey) AS BIGINT) AS PatientsTouched
FROM a GROUP BY ALL ORDER BY ChangeDate, TableName, ActionType
