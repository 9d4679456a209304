-- Per flagged patient: result rows and distinct anomaly types.
WITH {patients},
{thresholds},
{results}
SELECT PatientID, CAST(count(*) AS BIGINT) AS ResultRows,
       CAST(len(list_distinct(list(AnomalyType))) AS INTEGER) AS RuleCount,
       list_sort(list_distinct(list(AnomalyType))) AS AnomalyTypes
FROM res WHERE PatientID IS NOT NULL GROUP BY PatientID
