-- Rows matched by rule 7: High Economic Burden with No Treatment.
WITH {patients},
{thresholds}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'High Economic Burden with No Treatment' AS AnomalyType FROM p WHERE TreatmentType = 'No Treatment' AND EconomicBurden > (SELECT bt FROM thr)
