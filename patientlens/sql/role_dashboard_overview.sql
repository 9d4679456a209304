-- Overview numbers per role.
WITH {patients},
{thresholds},
{results},
va AS (SELECT DISTINCT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, AnomalyType FROM res),
vn AS (SELECT DISTINCT PatientID, Country, Age, CancerStage, TumorSize, SurvivalRate, TreatmentType, AnomalyType FROM res),
vv AS (SELECT DISTINCT PatientID, Country, Age, CancerStage, TreatmentType, AnomalyType FROM res),
views AS (
  SELECT 'admin' AS Role, Country, Age, CancerStage, AnomalyType FROM va
  UNION ALL SELECT 'analyst', Country, Age, CancerStage, AnomalyType FROM vn
  UNION ALL SELECT 'viewer', Country, Age, CancerStage, AnomalyType FROM vv
)
SELECT Role, CAST(count(*) AS BIGINT) AS TotalAnomalies, CAST(count(DISTINCT AnomalyType) AS BIGINT) AS AnomalyTypes,
       CAST(count(DISTINCT Country) AS BIGINT) AS Countries,
       CASE WHEN Role = 'admin' THEN round(100.0 * count(*) / (SELECT count(*) FROM p), 1) END AS RatePct
FROM views GROUP BY Role
