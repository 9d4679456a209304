-- Anomalies opened, cleared and open at the end of every month.
WITH {records},
{episodes},
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(LoadedAt)), date_trunc('month', max(LoadedAt)), INTERVAL 1 MONTH)) AS DATE) AS "Month"
  FROM patient_deliveries
),
types AS (SELECT unnest(['Cancer Diagnosed but No Treatment', 'Early Stage with Low Survival Rate', 'No Treatment but High Cost',
                         'Stage 4 with High Survival Rate', 'Statistical Cost Outlier', 'Young Patient with Advanced Cancer',
                         'High Economic Burden with No Treatment']) AS AnomalyType)
SELECT "Month", t.AnomalyType,
       count(*) FILTER (date_trunc('month', OpenedAt) = "Month") AS Opened,
       count(*) FILTER (date_trunc('month', ClearedAt) = "Month") AS Cleared,
       count(*) FILTER (OpenedAt < "Month" + INTERVAL 1 MONTH AND (ClearedAt IS NULL OR ClearedAt >= "Month" + INTERVAL 1 MONTH)) AS OpenAtEnd
FROM months, types t LEFT JOIN episodes e ON e.AnomalyType = t.AnomalyType
GROUP BY ALL
