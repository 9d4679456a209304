-- Administrator's and analyst's views.
WITH {patients},
{thresholds},
{results}
SELECT DISTINCT 'admin' AS Role, PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType,
       CostUSD, EconomicBurden, OralCancerDiagnosis, AnomalyType FROM res
UNION ALL
SELECT DISTINCT 'analyst', PatientID, Country, Age, NULL, CancerStage, TumorSize, SurvivalRate, TreatmentType,
       NULL, NULL, NULL, AnomalyType FROM res
