-- Rows matched by rule 1: Cancer Diagnosed but No Treatment.
WITH {patients}
SELECT ID AS PatientID, Country, Age, Gender, CancerStage, TumorSize, SurvivalRate, TreatmentType, CostUSD, EconomicBurden, OralCancerDiagnosis, EarlyDiagnosis, 'Cancer Diagnosed but No Treatment' AS AnomalyType FROM p WHERE OralCancerDiagnosis = 'Yes' AND TreatmentType = 'No Treatment'
