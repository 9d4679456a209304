-- Rows matched by rule 5: Statistical Cost Outlier.
WITH {patients},
{thresholds}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Statistical Cost Outlier' AS AnomalyType FROM p WHERE CostUSD > (SELECT ct FROM thr)
