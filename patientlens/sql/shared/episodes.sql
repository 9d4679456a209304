lim AS (
  SELECT avg(CostUSD) + 2 * stddev_samp(CostUSD) AS ct,
         avg(CAST(EconomicBurden AS DOUBLE)) + 2 * stddev_samp(CAST(EconomicBurden AS DOUBLE)) AS bt
  FROM rec
),
num AS (
  SELECT *, row_number() OVER w AS n, lead(LoadedAt) OVER w AS NextAt
  FROM rec, lim WINDOW w AS (PARTITION BY ID ORDER BY LoadedAt)
),
hit AS (
  SELECT ID, LoadedAt, NextAt, n, unnest(list_filter([
      CASE WHEN OralCancerDiagnosis = 'Yes' AND TreatmentType = 'No Treatment' THEN 'Cancer Diagnosed but No Treatment' END,
      CASE WHEN CancerStage IN (1, 2) AND SurvivalRate < 70 THEN 'Early Stage with Low Survival Rate' END,
      CASE WHEN TreatmentType = 'No Treatment' AND CostUSD > 50000 THEN 'No Treatment but High Cost' END,
      CASE WHEN CancerStage = 4 AND SurvivalRate > 25 THEN 'Stage 4 with High Survival Rate' END,
      CASE WHEN CostUSD > ct THEN 'Statistical Cost Outlier' END,
      CASE WHEN Age < 30 AND CancerStage >= 3 THEN 'Young Patient with Advanced Cancer' END,
      CASE WHEN TreatmentType = 'No Treatment' AND EconomicBurden > bt THEN 'High Economic Burden with No Treatment' END],
      lambda x: x IS NOT NULL)) AS AnomalyType
  FROM num
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY ID, AnomalyType ORDER BY n) AS run FROM hit),
episodes AS (
  SELECT ID AS PatientID, AnomalyType, min(LoadedAt) AS OpenedAt, last(NextAt ORDER BY n) AS ClearedAt, count(*) AS Records
  FROM runs GROUP BY ID, AnomalyType, run
)
