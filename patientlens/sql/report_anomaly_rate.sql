-- Administrator's rate: view rows per hundred intake rows.
WITH {patients},
{thresholds},
{results},
va AS (SELECT DISTINCT PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, AnomalyType FROM res)
SELECT CAST((SELECT count(*) FROM va) AS BIGINT) AS AdminRows, CAST((SELECT count(*) FROM p) AS BIGINT) AS Population,
       round(100.0 * (SELECT count(*) FROM va) / (SELECT count(*) FROM p), 1) AS RatePct
