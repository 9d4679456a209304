-- Five-year age histogram per anomaly type in each role's view.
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
SELECT Role, CAST(floor(Age / 5) * 5 AS INTEGER) AS BinStart, AnomalyType, CAST(count(*) AS BIGINT) AS Count FROM views WHERE Age IS NOT NULL AND AnomalyType IS NOT NULL GROUP BY ALL
