-- Administrator's security panel headline.
WITH {patients},
{thresholds},
{results},
va AS (SELECT DISTINCT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, AnomalyType FROM res),
a AS (SELECT DISTINCT ON (LogID) * FROM audit_trail),
dup AS (SELECT ID FROM p WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1),
bulk AS (SELECT ActionBy FROM audit_trail GROUP BY ActionBy, TableName, ActionType, CAST(ActionDate AS DATE) HAVING count(DISTINCT LogID) > 10)
SELECT CAST((SELECT count(*) FROM va) AS BIGINT) AS TotalAnomalies,
       round(100.0 * (SELECT count(*) FROM va) / (SELECT count(*) FROM p), 1) AS RatePct,
       CAST((SELECT count(DISTINCT Country) FROM va) AS BIGINT) AS Countries,
       CAST((SELECT count(*) FROM dup) AS BIGINT) AS DuplicateIds,
       CAST((SELECT count(*) FROM bulk) AS BIGINT) AS BulkChangeGroups,
       CAST(least(100, (SELECT count(*) FROM a)) AS BIGINT) AS RecentEntries
