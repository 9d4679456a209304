-- Change history per patient key.
WITH a AS (SELECT DISTINCT ON (LogID) * FROM audit_trail),
ids AS (SELECT DISTINCT ID FROM patient_records WHERE ID IS NOT NULL)
SELECT PatientKey, CAST(count(*) AS BIGINT) AS Changes, CAST(count(*) FILTER (WHERE ActionType = 'DELETE') AS BIGINT) AS Deletes,
       CAST(count(DISTINCT ActionBy) AS BIGINT) AS Actors, min(ActionDate) AS FirstChange, max(ActionDate) AS LastChange,
       PatientKey IN (SELECT ID FROM ids) AS KnownPatient
FROM a WHERE PatientKey IS NOT NULL GROUP BY PatientKey
