-- Flagged patients with their recorded changes.
WITH {patients},
{thresholds},
{results},
a AS (SELECT DISTINCT ON (LogID) * FROM audit_trail),
f AS (SELECT PatientID, count(DISTINCT AnomalyType) AS RuleCount FROM res WHERE PatientID IS NOT NULL GROUP BY PatientID),
c AS (SELECT PatientKey, count(*) AS Changes, count(DISTINCT ActionBy) AS Actors, max(ActionDate) AS LastChange FROM a WHERE PatientKey IS NOT NULL GROUP BY PatientKey)
SELECT f.PatientID, CAST(f.RuleCount AS INTEGER) AS RuleCount, CAST(coalesce(c.Changes, 0) AS BIGINT) AS Changes,
       CAST(coalesce(c.Actors, 0) AS BIGINT) AS Actors, c.LastChange
FROM f LEFT JOIN c ON f.PatientID = c.PatientKey
